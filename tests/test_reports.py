"""Reports over the wide order table and the launch table, checked against brute force."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import metrics
from martflow.plans import layers
from martflow.plans import report_queries as reportq


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return layers.Warehouse(spark, sf001).wide_rows().collect()


def test_top_brands_match_brute_force(spark, sf001, wide):
    start, end = reportq.RANGE_START, reportq.RANGE_END
    deltas = {}
    for r in wide:
        stamp = r["create_time"].replace(microsecond=0)
        stamp = stamp.replace(second=stamp.second - stamp.second % 3)
        if start <= stamp.isoformat(sep=" ") <= end:
            key = (r["tm_id"], r["tm_name"])
            deltas[key] = deltas.get(key, 0) + r["final_detail_amount"]
    expected = sorted(deltas.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:10]
    got = reportq.top_brands(spark, sf001).orderBy("rank").collect()
    assert [(r["tm_id"], r["tm_name"], r["amount"]) for r in got] == [(k[0], k[1], v) for k, v in expected]
    chart = reportq.brand_chart_series(spark, sf001).orderBy("rank").collect()
    assert [(r["x"], r["y"], r["s"]) for r in chart] == [(k[1], v, 1) for k, v in expected]


def test_hours_sum_to_day_and_kpis(spark, sf001, wide):
    day = "2026-03-05"
    total = reportq.order_amount_total(spark, sf001, day=day).collect()[0]["order_amount"]
    hours = reportq.order_amount_by_hour(spark, sf001, day=day).collect()
    assert sum(r["order_amount"] for r in hours) == total
    assert total == sum(r["final_detail_amount"] for r in wide if r["create_date"].isoformat() == day)
    kpi = {r["id"]: r["value"] for r in reportq.kpi_summary(spark, sf001, day=day).collect()}
    assert kpi["order_amount"] == total and set(kpi) == {"dau", "new_mid", "order_amount"}


def test_unknown_metric_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        reportq.today_vs_yesterday(spark, sf001, metric="clicks")


def test_search_page_total_and_shares(spark, sf001, wide):
    day, keyword = "2026-03-05", "a"
    matches = sorted((r for r in wide if r["create_date"].isoformat() == day
                      and all(t.lower() in (r["sku_name"] or "").lower() for t in keyword.split())),
                     key=lambda r: (r["create_time"], r["order_detail_id"]))
    page = reportq.sale_detail_search(spark, sf001, day=day, keyword=keyword, page=2, size=5).collect()
    assert [r["order_detail_id"] for r in page] == [r["order_detail_id"] for r in matches[5:10]]
    assert all(r["total"] == len(matches) for r in page)
    shares = reportq.sale_share_by_gender(spark, sf001, day=day, keyword=keyword).collect()
    assert sum(r["cnt"] for r in shares) == len(matches)
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9


def test_province_sales_and_range_sums(spark, sf001, wide):
    got = {(r["province_id"]): (r["units"], r["amount"]) for r in reportq.province_sales(spark, sf001).collect()}
    expected = {}
    for r in wide:
        u, a = expected.get(r["province_id"], (0, 0))
        expected[r["province_id"]] = (u + r["sku_num"], a + r["final_detail_amount"])
    assert got == expected
    deltas = reportq.brand_amount_per_batch(spark, sf001)
    assert deltas.agg(F.sum("amount")).collect()[0][0] == sum(r["final_detail_amount"] for r in wide)
    assert deltas.where(F.unix_micros("stat_time") % 3_000_000 != 0).count() == 0


def test_today_vs_yesterday_keeps_missing_hours_null(spark, sf001, wide):
    hours = {}
    for r in wide:
        side = {"2026-03-05": 0, "2026-03-04": 1}.get(r["create_date"].isoformat())
        if side is not None:
            pair = hours.setdefault(r["create_hour"], [None, None])
            pair[side] = (pair[side] or 0) + r["final_detail_amount"]
    side_by_side = reportq.today_vs_yesterday(spark, sf001, day="2026-03-05")
    assert {r["hour"]: [r["today"], r["yesterday"]] for r in side_by_side.collect()} == hours
    filled = metrics.hour_series_filled(spark, side_by_side).collect()
    assert {r["hour"]: [r["today"], r["yesterday"]] for r in filled} == {
        f"{h:02}": [v or 0 for v in hours.get(f"{h:02}", [0, 0])] for h in range(24)}


def test_channels_ignore_case_and_outer_space(spark):
    rows = [("d1", "Web ", "1"), ("d2", "\tweb", "1"), ("d3", None, "1"), ("d4", "", "1"), ("d5", "web", None)]
    launches = spark.createDataFrame(rows, "mid string, ch string, vc string").withColumn(
        "log_date", F.lit("2026-03-09").cast("date"))
    got = {(r["channel"], r["app_version"]): r["dau"] for r in metrics.dau_by_channel(launches).collect()}
    assert got == {("web", "1"): 2, (None, "1"): 1, ("", "1"): 1, ("web", None): 1}


def test_range_bounds_do_not_depend_on_session_zone(spark, sf001):
    utc_rows = sorted(tuple(r) for r in reportq.brand_amount_range(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in reportq.brand_amount_range(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc_rows
