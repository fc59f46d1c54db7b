"""Queries that write through a sink or a streaming job and return what was committed.

Each run writes to fresh folders under the session's checkpoint root, so a
run never reads or overwrites another run's output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cdc, dimensions, metrics, orders
from martflow.operators.cdc import CHANGE_ORDER, DIMENSION_TABLES
from martflow.plans import layers
from martflow.schemas import WIDE_COLUMNS, WIDE_DDL
from martflow.session import fresh_path
from martflow.sinks.files import (ExactlyOnceTable, KeyedTable, offset_ranges, read_json_topic, write_json_topic,
                                  write_partitioned, write_routed_topics)
from martflow.sources.topics import rows_from
from martflow.streaming import jobs, wide
from martflow.streaming.jobs import HeaderPaths, JobPaths


def _job_paths(spark: SparkSession, name: str) -> JobPaths:
    root = fresh_path(spark, name)
    return JobPaths(output=f"{root}/out", checkpoint=f"{root}/checkpoint")


def sink_topic_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish wide rows as JSON to ``dwd_order_wide`` and parse them back with the wide schema."""
    wh = layers.Warehouse(spark, folder)
    root = fresh_path(spark, "topics")
    write_json_topic(wh.wide_rows(), root, "dwd_order_wide")
    return read_json_topic(spark, root, "dwd_order_wide", WIDE_DDL)


def sink_topic_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Write routed rows to one folder per ``ods_<table>`` topic and read all topics back."""
    wh = layers.Warehouse(spark, folder)
    root = fresh_path(spark, "ods")
    write_routed_topics(wh.routed_all.select("topic", "payload"), root)
    return spark.read.schema("payload string, topic string").parquet(root).select("topic", "payload")


def _dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh = layers.Warehouse(spark, folder)
    r = wh.routed_all.where(F.col("table").isin(list(DIMENSION_TABLES)))
    return (r.withColumn("id", F.get_json_object("payload", "$.id"))
            .select("table", "id", "payload", *CHANGE_ORDER))


def sink_keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every routed dimension row by (table, id), in two batches, then the same changes again."""
    from martflow.functions.json import lenient_long
    changes = _dimension_changes(spark, folder).withColumn("id", lenient_long(F.col("id"))) \
        .where(F.col("id").isNotNull())
    table = KeyedTable(fresh_path(spark, "dimensions"), ["table", "id"], CHANGE_ORDER)
    early = F.col("source_ms") < F.lit(1772668800000)
    table.write(changes.where(early), 0)
    table.write(changes.where(~early), 1)
    table.write(changes, 2)
    return table.read(spark).select("table", "id", "payload")


def dim_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the dimension change log into a fresh latest-row-per-key snapshot."""
    from martflow.functions.json import lenient_long
    changes = _dimension_changes(spark, folder).withColumn("id", lenient_long(F.col("id"))) \
        .where(F.col("id").isNotNull())
    table = KeyedTable(fresh_path(spark, "dimension-log"), ["table", "id"], CHANGE_ORDER)
    table.write(changes, 0)
    target = fresh_path(spark, "dimension-snapshot")
    table.compact(spark, target)
    return spark.read.parquet(target).select("table", "id", "payload")


def sink_daily_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append daily first launches to a table partitioned by their event date and read it back."""
    wh = layers.Warehouse(spark, folder)
    path = fresh_path(spark, "dau")
    first = wh.daily_first_launch.select("log_date", "mid", "log_hour", "ts")
    write_partitioned(first, path, ["log_date"])
    return spark.read.schema(first.schema).parquet(path).select(*first.columns)


def sink_daily_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily first launches keyed by (log_date, mid) twice; the replay overwrites by key."""
    wh = layers.Warehouse(spark, folder)
    first = wh.daily_first_launch.select("log_date", "mid", "log_hour", "ts")
    table = KeyedTable(fresh_path(spark, "dau-keyed"), ["log_date", "mid"])
    table.write(first, 0, partition_by=["log_date"])
    table.write(first, 0, partition_by=["log_date"])
    table.write(first, 1, partition_by=["log_date"])
    return table.read(spark).select("log_date", "mid", "log_hour", "ts")


def sink_jdbc_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append wide rows to the analytic order table partitioned by create_date and read it back."""
    wh = layers.Warehouse(spark, folder)
    path = fresh_path(spark, "order-wide")
    rows = wh.wide_rows().select(*WIDE_COLUMNS)
    write_partitioned(rows, path, ["create_date"])
    return spark.read.schema(rows.schema).parquet(path).select(*WIDE_COLUMNS)


def sink_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    """Commit brand deltas with the source offsets that they cover, restart from these, and write one batch again."""
    wh = layers.Warehouse(spark, folder)
    root = fresh_path(spark, "tm-amount")
    source = wh.lines.select(F.col("id").alias("order_detail_id"), F.col("partition").alias("source_partition"),
                             F.col("offset").alias("source_offset"))
    wh.wide_rows().join(source, "order_detail_id").write.parquet(f"{root}/wide")
    rows = spark.read.parquet(f"{root}/wide")
    table = ExactlyOnceTable(f"{root}/amounts", wide.BRAND_DDL)

    def commit(batch: DataFrame, batch_id: int) -> None:
        table.commit(metrics.brand_window_deltas(batch), offset_ranges(batch), batch_id)

    middle = rows.groupBy("source_partition").agg(F.avg("source_offset").alias("middle"))  # one row per partition
    commit(rows.join(F.broadcast(middle), "source_partition").where("source_offset <= middle").drop("middle"), 0)
    rest = rows_from(rows, table.next_offsets(spark), "source_partition", "source_offset")
    commit(rest, 1)
    commit(rest, 1)
    return _brand_amounts(spark, table)


def _brand_amounts(spark: SparkSession, table: ExactlyOnceTable) -> DataFrame:
    return (table.rows(spark).groupBy("stat_time", "tm_id", "tm_name")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("amount")))


def src_jdbc_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the maintained SKU table, then scan it in parallel splits."""
    wh = layers.Warehouse(spark, folder)
    path = fresh_path(spark, "sku-table")
    dimensions.skus(wh.dimensions).write.parquet(path)
    return spark.read.parquet(path).select("id", "spu_id", "tm_id", "category3_id", "price", "sku_name")


def src_jdbc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed lookup against the maintained user status table for the users of all headers."""
    wh = layers.Warehouse(spark, folder)
    path = fresh_path(spark, "user-status")
    h = wh.headers
    orders.user_status_rows(orders.first_order_flags(h)).write.parquet(path)
    status = spark.read.parquet(path)
    return status.join(h.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "is_consumed")


# Streaming jobs -------------------------------------------------------------------------------------------

def raw_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw app log record, unchanged, filed under its UTC arrival date; a rerun adds nothing."""
    paths = _job_paths(spark, "archive")
    source = layers.topic_path(folder, layers.APP_LOG)
    jobs.raw_log_archive_job(spark, source, paths)
    return jobs.raw_log_archive_job(spark, source, paths)


def log_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Startup and event topics from the raw app log stream."""
    return jobs.log_route_job(spark, layers.topic_path(folder, layers.APP_LOG), _job_paths(spark, "log-route"))


def event_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, user actions, displayed items and errors of the event log stream."""
    return jobs.event_log_job(spark, layers.topic_path(folder, layers.APP_LOG), _job_paths(spark, "event-log"))


def session_job(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each device, from the app log stream."""
    return jobs.session_job(spark, layers.topic_path(folder, layers.APP_LOG), _job_paths(spark, "visits"))


def dau_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming daily first launches per device, partitioned by event date."""
    paths = _job_paths(spark, "dau-job")
    source = layers.topic_path(folder, layers.APP_LOG)
    jobs.dau_job(spark, source, paths)
    return jobs.dau_job(spark, source, paths)


def canal_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Array envelopes of the order database routed to ``ods_<table>`` topics."""
    out = jobs.change_route_job(spark, layers.topic_path(folder, layers.TRADE), _job_paths(spark, "canal"), True)
    return out.select("topic", "op", "payload", "partition", "offset", "pos")


def maxwell_route_job(spark: SparkSession, folder: str) -> DataFrame:
    """Single-object records of the catalog database routed to ``ods_<table>`` topics."""
    out = jobs.change_route_job(spark, layers.topic_path(folder, layers.CATALOG), _job_paths(spark, "maxwell"),
                                False)
    return out.select("topic", "op", "payload", "partition", "offset")


def dim_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog dimensions kept current by key, and the denormalized SKU view published from them."""
    paths = _job_paths(spark, "dim-refresh")
    return jobs.dim_refresh_job(spark, layers.topic_path(folder, layers.CATALOG), paths,
                                fresh_path(spark, "sku-view"))


def province_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.province_dim_job(spark, layers.topic_path(folder, layers.CATALOG),
                                 _job_paths(spark, "province-dim"))


def user_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.user_dim_job(spark, layers.topic_path(folder, layers.CATALOG), _job_paths(spark, "user-dim"))


def _header_paths(spark: SparkSession, name: str) -> HeaderPaths:
    root = fresh_path(spark, name)
    return HeaderPaths(f"{root}/published", f"{root}/status", f"{root}/rejects", f"{root}/checkpoint",
                       f"{root}/flags", topics=f"{root}/topics")


def _run_dimensions(spark: SparkSession, folder: str) -> Callable[[], DataFrame]:
    """One streaming upsert of all six dimensions; the result reads the rows as they are when it is called."""
    table = jobs.dimension_job(spark, layers.topic_path(folder, layers.CATALOG), _job_paths(spark, "dimensions"),
                               DIMENSION_TABLES)
    return lambda: dimensions.resolve(jobs.dimension_rows(spark, table))


def _run_headers(spark: SparkSession, folder: str, resolved: Callable[[], DataFrame] | None = None
                 ) -> tuple[DataFrame, HeaderPaths]:
    resolved = resolved if resolved is not None else _run_dimensions(spark, folder)
    paths = _header_paths(spark, "order-header")
    out = jobs.order_header_job(spark, layers.topic_path(folder, layers.TRADE), paths,
                                lambda: dimensions.provinces(resolved()), lambda: dimensions.users(resolved()))
    return out, paths


def _run_lines(spark: SparkSession, folder: str, resolved: Callable[[], DataFrame] | None = None
               ) -> tuple[DataFrame, HeaderPaths]:
    resolved = resolved if resolved is not None else _run_dimensions(spark, folder)
    paths = _header_paths(spark, "order-line")
    out = jobs.order_line_job(spark, layers.topic_path(folder, layers.TRADE), paths,
                              lambda: dimensions.sku_view(resolved(), "left"))
    return out, paths


HEADER_JOB_COLUMNS = ["id", "user_id", "province_id", "order_status", "final_total_amount", "benefit_reduce_amount",
                      "original_total_amount", "freight_fee", "create_time", "create_date", "create_hour",
                      "is_first_order", "province_name", "province_area_code", "province_iso_code",
                      "user_age_group", "user_gender"]
LINE_JOB_COLUMNS = ["id", "order_id", "sku_id", "sku_num", "order_price", "sku_name", "create_time", "spu_id",
                    "tm_id", "category3_id", "spu_name", "tm_name", "category3_name"]


def order_header_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched order headers with first-order flags, published by the streaming header job."""
    return _run_headers(spark, folder)[0].select(*HEADER_JOB_COLUMNS)


def stream_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """First-order flags computed across micro-batches from the recorded user status."""
    resolved = _run_dimensions(spark, folder)
    paths = _header_paths(spark, "first-order")
    jobs.order_header_job(spark, layers.topic_path(folder, layers.TRADE), paths,
                          lambda: dimensions.provinces(resolved()), lambda: dimensions.users(resolved()))
    return KeyedTable(paths.flags, ["id"]).read(spark).select("id", "user_id", "is_first_order")


def order_line_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched order lines published by the streaming line job."""
    return _run_lines(spark, folder)[0].select(*LINE_JOB_COLUMNS)


def _run_wide(spark: SparkSession, folder: str, tolerance_seconds: int, root: str | None = None) -> DataFrame:
    resolved = _run_dimensions(spark, folder)
    _, hp = _run_headers(spark, folder, resolved)
    _, lp = _run_lines(spark, folder, resolved)
    root = root or fresh_path(spark, f"order-wide-{tolerance_seconds}")
    return wide.order_wide_job(spark, hp.published, lp.published, f"{root}/table", f"{root}/topics",
                               f"{root}/checkpoint", tolerance_seconds=tolerance_seconds)


def order_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows of headers and lines that arrived within 21 s, allocated across micro-batches."""
    return _run_wide(spark, folder, layers.WINDOW_JOIN_SECONDS)


def order_wide_buffered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide rows of headers and lines that arrived within 600 s of each other."""
    return _run_wide(spark, folder, layers.BUFFERED_JOIN_SECONDS)


def payment_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with the wide rows of its order, joined as streams."""
    root, paid = fresh_path(spark, "payment-wide"), _job_paths(spark, "payments")
    _run_wide(spark, folder, layers.WINDOW_JOIN_SECONDS, root)
    jobs.payment_job(spark, layers.topic_path(folder, layers.TRADE), paid)
    return wide.payment_wide_job(spark, paid.output, f"{root}/table", _job_paths(spark, "payment-pairs"))


def late_line_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """What it takes to bring the streamed wide table up to all lines, however late they came; stores the repairs."""
    root, resolved = fresh_path(spark, "late-lines"), _run_dimensions(spark, folder)
    headers, hp = _run_headers(spark, folder, resolved)
    lines, lp = _run_lines(spark, folder, resolved)
    wide.order_wide_job(spark, hp.published, lp.published, f"{root}/table", f"{root}/topics", f"{root}/checkpoint",
                        tolerance_seconds=layers.WINDOW_JOIN_SECONDS)
    return wide.repair_wide_table(spark, f"{root}/table", headers, lines)


def stream_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated amounts from per-order streaming state with an event-time timeout."""
    resolved = _run_dimensions(spark, folder)
    _, hp = _run_headers(spark, folder, resolved)
    _, lp = _run_lines(spark, folder, resolved)
    root = fresh_path(spark, "stream-allocation")
    out = wide.stateful_allocation_job(spark, hp.published, lp.published, f"{root}/table", f"{root}/checkpoint",
                                       tolerance_seconds=layers.WINDOW_JOIN_SECONDS)
    return out.select("order_detail_id", "order_id", "final_detail_amount")


def brand_amount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-brand 3-second window deltas of the streamed wide table, committed with their source offsets."""
    root = fresh_path(spark, "brand-amount")
    _run_wide(spark, folder, layers.WINDOW_JOIN_SECONDS, root)
    return _brand_amounts(spark, wide.brand_amount_job(spark, f"{root}/table", f"{root}/tm_amount",
                                                       f"{root}/brand-checkpoint"))


def stream_join_dedup(spark: SparkSession, folder: str, length: str = "24 seconds", slide: str = "3 seconds",
                      retention: str = "60 seconds") -> DataFrame:
    """Header-line pairs of a windowed stream-stream join, each (order_id, order_detail_id) kept once.

    Every delivered copy of a header and a line is placed in all sliding
    windows covering its arrival, so a pair is produced once per shared
    window and copy; ``dropDuplicatesWithinWatermark`` keeps the first and
    forgets a pair ``retention`` after the watermark passes it.
    """
    from martflow.operators import decode
    from martflow.sources.topics import stream_topic
    from martflow.streaming.runner import run
    trade = cdc.routed(cdc.array_envelope_rows(stream_topic(spark, layers.topic_path(folder, layers.TRADE))))
    h = (decode.parse_headers(trade).where(F.col("reason").isNull())
         .select(F.col("id").alias("order_id"), F.col("timestamp").alias("h_arrival"))
         .withWatermark("h_arrival", retention)
         .select("order_id", F.unix_micros("h_arrival").alias("h_at"),
                 F.window("h_arrival", length, slide).alias("h_window")))
    ln = (decode.parse_lines(trade).where(F.col("reason").isNull())
          .select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
                  F.col("timestamp").alias("l_arrival"))
          .withWatermark("l_arrival", retention)
          .select("order_detail_id", "l_order_id", F.unix_micros("l_arrival").alias("l_at"),
                  F.window("l_arrival", length, slide).alias("l_window")))
    near = F.abs(F.col("h_at") - F.col("l_at")) <= layers.WINDOW_JOIN_SECONDS * 1_000_000
    pairs = h.join(ln, (F.col("order_id") == F.col("l_order_id")) & (F.col("h_window") == F.col("l_window")) & near)
    unique = pairs.select("order_id", "order_detail_id", "l_window").dropDuplicatesWithinWatermark(
        ["order_id", "order_detail_id"])
    paths = _job_paths(spark, "join-dedup")
    run(unique.writeStream.format("parquet"), paths.checkpoint, path=paths.output)
    return spark.read.parquet(paths.output).select("order_id", "order_detail_id")


def stream_unmatched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Headers and lines that found no partner within the buffered join's reach, as the stream gives them up."""
    return jobs.buffered_join_job(spark, layers.topic_path(folder, layers.TRADE), _job_paths(spark, "buffered-join"),
                                  layers.BUFFERED_JOIN_SECONDS)
