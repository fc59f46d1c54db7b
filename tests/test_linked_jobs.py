"""Linked jobs that run at the same time, are stopped, and go on with input that came in between."""

import json
import time
from datetime import datetime
from threading import Event, Thread

import pytest

from martflow.schemas import TOPIC_RECORD
from martflow.streaming import jobs
from martflow.streaming.jobs import JobPaths
from martflow.streaming.runner import run_together


def _land(spark, path, offset, mid, kind="start"):
    value = json.dumps({"common": {"mid": mid}, kind: {"entry": "icon"}, "ts": 1773050400000 + offset})
    spark.createDataFrame([("app_log", 0, offset, datetime(2026, 3, 9, 10), value)], TOPIC_RECORD).coalesce(1) \
        .write.mode("append").parquet(path)


def _run_until(spark, source, routed, daily, devices):
    """Run the chain until it has published ``devices``, then stop it."""
    stop, failed = Event(), []

    def chain():
        try:
            jobs.launch_chain(spark, source, routed, daily, stop)
        except Exception as error:
            failed.append(error)

    thread = Thread(target=chain)
    thread.start()
    end = time.time() + 120
    found = set()
    try:
        while found != devices and time.time() < end and not failed:
            time.sleep(1)
            found = {r["mid"] for r in jobs.dau_table(spark, daily.output).collect()}
    finally:
        stop.set()
        thread.join()
    assert not failed and found == devices


def test_input_between_stop_and_start_passes_the_chain_once(spark, tmp_path):
    source = str(tmp_path / "app_log")
    routed = JobPaths(str(tmp_path / "routed"), str(tmp_path / "routed-checkpoint"), processing_time="1 second")
    daily = JobPaths(str(tmp_path / "daily"), str(tmp_path / "daily-checkpoint"), processing_time="1 second")
    _land(spark, source, 0, "a")
    _land(spark, source, 1, "page-only", kind="page")
    _run_until(spark, source, routed, daily, {"a"})
    _land(spark, source, 2, "b")
    _land(spark, source, 3, "a")
    _run_until(spark, source, routed, daily, {"a", "b"})
    topic = spark.read.parquet(routed.output)
    assert sorted((r["offset"], r["kind"]) for r in topic.collect()) == [(0, "startup"), (1, "event"), (2, "startup"), (3, "startup")]
    rows = {r["mid"]: r["ts"] - 1773050400000 for r in jobs.launch_chain(spark, source, routed, daily).collect()}
    assert rows == {"a": 0, "b": 2}


def test_a_failed_job_stops_the_others(spark, tmp_path):
    source = str(tmp_path / "app_log")
    _land(spark, source, 0, "a")
    paths = JobPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"), processing_time="1 second")

    def broken():
        time.sleep(3)
        raise ValueError("broken")

    with pytest.raises(ValueError, match="broken"):
        run_together([lambda: jobs.raw_log_archive_job(spark, source, paths), broken], Event())
    assert not spark.streams.active
