"""Streaming jobs: batch equals stream, restarts lose and double nothing, replays change nothing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from martflow.plans import change_queries as changeq
from martflow.plans import layers
from martflow.plans import log_queries as logq
from martflow.plans import sink_queries as sinkq
from martflow.schemas import TOPIC_RECORD
from martflow.sinks.files import KeyedTable
from martflow.streaming import jobs
from martflow.streaming.jobs import HeaderPaths, JobPaths


def _split_by_arrival(spark, source: str, target: str, cuts: list[str]) -> list[str]:
    """Land one topic as several files in arrival order, one folder per part."""
    df = spark.read.schema(TOPIC_RECORD).parquet(source)
    bounds = [None, *cuts, None]
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("timestamp") >= F.to_timestamp(F.lit(lo)))
        if hi:
            cond = cond & (F.col("timestamp") < F.to_timestamp(F.lit(hi)))
        part = f"{target}/part-{i}"
        df.where(cond).coalesce(1).write.parquet(part)
        parts.append(part)
    return parts


def _land(spark, parts: list[str], folder: str) -> None:
    """Move the files of the given parts into one watched folder, in order."""
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(folder)


def test_dau_stream_equals_batch_across_batches_and_restart(spark, sf001, tmp_path):
    parts = _split_by_arrival(spark, layers.topic_path(sf001, "app_log"), str(tmp_path / "parts"),
                              ["2026-03-06 00:00:00", "2026-03-11 00:00:00"])
    landed = str(tmp_path / "landed")
    paths = JobPaths(str(tmp_path / "dau"), str(tmp_path / "ckpt"), files_per_batch=1)
    _land(spark, parts[:2], landed)
    jobs.dau_job(spark, landed, paths)
    _land(spark, parts[2:], landed)
    resumed = jobs.dau_job(spark, landed, paths)
    again = jobs.dau_job(spark, landed, paths)
    batch = logq.dau_dedup(spark, sf001)
    cols = ["log_date", "mid", "log_hour", "ts", "uid"]
    expected = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert sorted(tuple(r) for r in resumed.select(*cols).collect()) == expected
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == expected


def test_route_jobs_publish_each_row_once(spark, sf001):
    routed = sinkq.canal_route_job(spark, sf001)
    batch = layers.Warehouse(spark, sf001).trade_routed
    published = routed.select("topic", "payload", "partition", "offset", "pos")
    expected = batch.select("topic", "payload", "partition", "offset", "pos")
    assert published.exceptAll(expected).count() == 0 and expected.exceptAll(published).count() == 0
    by_topic = {r["topic"]: r["count"] for r in routed.groupBy("topic").count().collect()}
    assert by_topic == {r["topic"]: r["count"] for r in batch.groupBy("topic").count().collect()}


def test_first_order_across_batches(spark, topics, tmp_path):
    def header(order_id, create_time):
        # Made-up header for the test.
        return {"id": str(order_id), "user_id": "11", "province_id": "1", "order_status": "1001",
                "final_total_amount": "1.00", "benefit_reduce_amount": "0.00", "original_total_amount": "1.00",
                "feight_fee": "0.00", "create_time": create_time, "expire_time": create_time}

    landed = str(tmp_path / "trade")
    topics.write("trade_binlog", [(0, 0, "2026-03-09 10:00:00", {"data": [header(1, "2026-03-09 10:00:00")],
                                                                   "table": "order_info", "type": "INSERT"})])
    spark.read.parquet(f"{topics.root}/trade_binlog.parquet").write.parquet(landed)
    topics.write("trade_binlog", [(0, 1, "2026-03-09 11:00:00", {"data": [header(2, "2026-03-09 09:00:00")],
                                                                   "table": "order_info", "type": "INSERT"})])
    spark.read.parquet(f"{topics.root}/trade_binlog.parquet").write.mode("append").parquet(landed)
    # The first header is delivered again, in a batch of its own.
    topics.write("trade_binlog", [(0, 2, "2026-03-09 12:00:00", {"data": [header(1, "2026-03-09 10:00:00")],
                                                                   "table": "order_info", "type": "INSERT"})])
    spark.read.parquet(f"{topics.root}/trade_binlog.parquet").write.mode("append").parquet(landed)
    root = str(tmp_path / "hdr")
    paths = HeaderPaths(f"{root}/pub", f"{root}/status", f"{root}/rej", f"{root}/ckpt", f"{root}/flags",
                        files_per_batch=1)
    empty = spark.createDataFrame([], "id long, name string, area_code string, iso_code string")
    users = spark.createDataFrame([], "id long, age_group string, gender_name string")
    jobs.order_header_job(spark, landed, paths, lambda: empty, lambda: users)
    from martflow.sinks.files import KeyedTable
    flags = {r["id"]: r["is_first_order"] for r in KeyedTable(paths.flags, ["id"]).read(spark).collect()}
    assert flags == {1: True, 2: False}


def test_wide_stream_equals_batch(spark, sf001):
    streamed = sinkq.order_wide_job(spark, sf001)
    batch = layers.Warehouse(spark, sf001).wide_rows()
    key = ["order_detail_id", "order_id", "final_detail_amount", "tm_id", "province_name", "is_first_order"]
    assert sorted(tuple(r) for r in streamed.select(*key).collect()) == \
        sorted(tuple(r) for r in batch.select(*key).collect())


def test_brand_deltas_committed_once(spark, sf001):
    streamed = sinkq.brand_amount_job(spark, sf001)
    replayed = sinkq.sink_exactly_once(spark, sf001)
    from martflow.plans import report_queries as reportq
    batch = reportq.brand_amount_per_batch(spark, sf001)
    expected = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == expected
    assert sorted(tuple(r) for r in replayed.collect()) == expected


def test_join_dedup_keeps_each_pair_once(spark, sf001):
    pairs = sinkq.stream_join_dedup(spark, sf001)
    batch = changeq.order_window_join(spark, sf001).select("order_id", "order_detail_id")
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, batch.collect())) != []


def test_jobs_accept_empty_topics(spark, topics):
    for job in (sinkq.sink_topic_routed, sinkq.sink_daily_append, sinkq.sink_jdbc_append, sinkq.log_route_job,
                sinkq.canal_route_job, sinkq.maxwell_route_job, sinkq.order_wide_job, sinkq.brand_amount_job,
                sinkq.stream_allocation):
        assert job(spark, topics.root).count() == 0, job.__name__


def test_stateful_allocation_equals_batch(spark, sf001):
    streamed = sinkq.stream_allocation(spark, sf001)
    batch = layers.Warehouse(spark, sf001).wide_rows().select("order_detail_id", "order_id", "final_detail_amount")
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
