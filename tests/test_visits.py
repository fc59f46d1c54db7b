"""Visits of the app, against a plain walk over each device's records."""

import json
import random
from itertools import groupby

from martflow.operators.visits import PAUSE_MS, VISIT_COLUMNS
from martflow.streaming import jobs
from martflow.streaming.jobs import JobPaths


def _expected(records):
    first = {}
    for partition, offset, _, value in sorted(records, key=lambda r: r[:2]):
        first.setdefault(json.dumps(value), (value["ts"], partition, offset, value))
    rows = sorted(first.values(), key=lambda r: (r[3]["common"]["mid"], *r[:3]))
    out = []
    for mid, own in groupby(rows, key=lambda r: r[3]["common"]["mid"]):
        visits = []
        for row in own:
            if not visits or row[0] - visits[-1][-1][0] > PAUSE_MS:
                visits.append([])
            visits[-1].append(row)
        for visit in visits:
            pages = [r[3]["page"]["page_id"] for r in visit if "page" in r[3]]
            out.append((mid, visit[0][0], visit[-1][0], sum("start" in r[3] for r in visit), len(pages),
                        pages[0] if pages else None, pages[-1] if pages else None))
    return sorted(out, key=str)


def test_visits_do_not_depend_on_batches_and_late_records_join_them(spark, topics, tmp_path):
    rng = random.Random(5)
    values = []
    for n in range(400):  # made-up records of a few devices, around 1970 so that some times are negative
        value = {"common": {"mid": f"m{rng.choice([1, 1, 1, 2, 3])}"}, "ts": rng.randrange(-60, 240) * PAUSE_MS // 2}
        value |= rng.choice([{"start": {}}, {"page": {"page_id": f"p{n}"}}, {"page": {"page_id": None}}, {"actions": []}])
        values.append(value)
    values += rng.choices(values, k=60)
    records = [(rng.randrange(2), n, "2026-03-09 10:00:00", value) for n, value in enumerate(values)]
    landed, paths = str(tmp_path / "landed"), JobPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"), files_per_batch=1)
    for part in (records[1::3], records[::3], records[2::3] + [(0, 900, "2026-03-09 10:00:00", "plain text")]):
        spark.read.parquet(topics.write("app_log", part)).write.mode("append").parquet(landed)
        found = jobs.session_job(spark, landed, paths)
    assert found.columns == VISIT_COLUMNS
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(records)


def test_a_pause_of_thirty_minutes_is_within_a_visit(spark, topics, tmp_path):
    times = [0, PAUSE_MS, 2 * PAUSE_MS + 1, 2**63 - 1, -2**63]
    path = topics.write("app_log", [(0, n, "2026-03-09 10:00:00", {"common": {"mid": "m"}, "ts": str(ts)}) for n, ts in enumerate(times)])
    found = jobs.session_job(spark, path, JobPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    assert sorted((r["start_ts"], r["end_ts"]) for r in found.collect()) == [
        (-2**63, -2**63), (0, PAUSE_MS), (2 * PAUSE_MS + 1, 2 * PAUSE_MS + 1), (2**63 - 1, 2**63 - 1)]
