"""App log routing, launch detection, daily first launches and device counts."""

from datetime import date

from martflow.plans import log_queries as logq
from martflow.plans import sink_queries as sinkq


def _log(mid, ts, start=..., **common):
    value = {"common": {"mid": mid, "uid": common.get("uid", "u1"), "ch": common.get("ch", "store")}, "ts": ts}
    if start is not ...:
        value["start"] = start
    return value


# Made-up app log records for the test, one device unless stated.
T0 = 1773046800000  # 2026-03-09 09:00:00 UTC


def test_start_member_decides_launch(spark, topics):
    topics.write("app_log", [
        (0, 0, "2026-03-09 09:00:00", _log("m1", T0, {"entry": "icon"})),
        (0, 1, "2026-03-09 09:00:01", _log("m2", T0, {})),
        (0, 2, "2026-03-09 09:00:02", _log("m3", T0, "")),
        (0, 3, "2026-03-09 09:00:03", _log("m4", T0, None)),
        (0, 4, "2026-03-09 09:00:04", _log("m5", T0)),
        (0, 5, "2026-03-09 09:00:05", '{"common":{"mid":"m6"},"start":{},"ts":17'),
        (0, 6, "2026-03-09 09:00:06", "GET /health"),
        (0, 7, "2026-03-09 09:00:07", ""),
    ])
    kinds = {r["offset"]: r["kind"] for r in logq.log_split(spark, topics.root).collect()}
    assert kinds == {0: "startup", 1: "startup", 2: "event", 3: "event", 4: "event"}
    mids = sorted(r["mid"] for r in logq.startup_flatten(spark, topics.root).collect())
    assert mids == ["m1", "m2"]


def test_daily_first_launch_and_hourly_counts(spark, topics):
    hour = 3_600_000
    topics.write("app_log", [
        (0, 0, "2026-03-09 09:05:00", _log("m1", T0 + 5 * 60_000, {})),
        (0, 1, "2026-03-09 09:40:00", _log("m1", T0 + 40 * 60_000, {})),
        (1, 0, "2026-03-09 17:00:00", _log("m1", T0 + 8 * hour, {})),
        (1, 1, "2026-03-10 00:10:00", _log("m1", str(T0 + 15 * hour + 10 * 60_000), {})),
        (1, 2, "2026-03-10 00:10:00", _log("m1", str(T0 + 15 * hour + 10 * 60_000), {})),
    ])
    first = sorted((r["log_date"], r["log_hour"]) for r in logq.dau_dedup(spark, topics.root).collect())
    assert first == [(date(2026, 3, 9), "09"), (date(2026, 3, 10), "00")]
    by_hour = {r["log_hour"]: r["dau"] for r in logq.dau_by_hour(spark, topics.root).collect()}
    assert by_hour == {"09": 1}
    assert logq.dau_total(spark, topics.root).collect()[0]["dau"] == 1
    assert logq.new_devices(spark, topics.root, day="2026-03-10").collect()[0]["new_mid"] == 0


def test_ties_break_by_partition_and_offset(spark, topics):
    topics.write("app_log", [
        (1, 5, "2026-03-09 09:00:00", _log("m1", T0, {}, uid="late")),
        (0, 9, "2026-03-09 09:00:00", _log("m1", T0, {}, uid="early")),
    ])
    assert [r["uid"] for r in logq.dau_dedup(spark, topics.root).collect()] == ["early"]


def test_empty_day_counts_zero_and_fills_24_hours(spark, topics):
    assert logq.dau_total(spark, topics.root).collect()[0]["dau"] == 0
    series = logq.hour_series_filled(spark, topics.root).collect()
    assert [r["hour"] for r in series] == [f"{h:02d}" for h in range(24)]
    assert all(r["today"] == 0 and r["yesterday"] == 0 for r in series)


def test_hourly_counts_sum_to_daily_count(spark, sf001):
    for day in ("2026-03-05", "2026-03-09", "2026-03-14"):
        total = logq.dau_total(spark, sf001, day=day).collect()[0]["dau"]
        hourly = sum(r["dau"] for r in logq.dau_by_hour(spark, sf001, day=day).collect())
        filled = sum(r["today"] for r in logq.hour_series_filled(spark, sf001, day=day).collect())
        assert total == hourly == filled


def test_raw_archive_keeps_every_record_once(spark, sf001):
    raw = sorted((r["timestamp"], r["value"]) for r in logq.src_topic(spark, sf001).collect())
    archived = sinkq.raw_log_archive(spark, sf001)
    assert sorted((r["timestamp"], r["value"]) for r in archived.collect()) == raw
    assert archived.where("ingest_date <> to_date(timestamp)").count() == 0


def test_saved_positions_skip_consumed_records(spark, sf001):
    everything = logq.src_topic(spark, sf001)
    resumed = logq.src_topic(spark, sf001, positions={0: 500, 1: 0})
    expected = everything.where("NOT (`partition` = 0 AND `offset` < 500)").count()
    assert resumed.count() == expected < everything.count()
