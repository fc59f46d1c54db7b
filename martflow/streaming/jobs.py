"""The warehouse's streaming jobs.

Each job reads landed topics as a stream, applies the same operators as the
batch queries and writes replay-safe outputs:

* file sinks (routing, archive) are exactly-once through the sink's own log
  and the checkpoint;
* ``foreachBatch`` sinks write one ``_batch=N`` partition per micro-batch, so a
  replayed batch id overwrites itself, and maintained tables are resolved by
  key when read.

All paths are arguments: a job owns its output and checkpoint folders.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.time import utc_date
from martflow.operators import cdc, decode, dimensions, events, logs, orders, sales, visits
from martflow.operators.cdc import CHANGE_ORDER
from martflow.schemas import COMMON_FIELDS
from martflow.sinks.files import BATCH, KeyedTable, Snapshots, write_json_topic
from martflow.sources.topics import stream_topic
from martflow.streaming.runner import for_each_batch, run, run_together

#: Maintained tables are compacted after so many micro-batches.
COMPACT_EVERY = 20
USER_BUCKETS = 64
CHANGE_LOG_COLUMNS = ["table", "op", "payload", "partition", "offset", "pos", "source_ms", "timestamp", "topic"]


@dataclass
class JobPaths:
    """Output folder and checkpoint of one job; ``files_per_batch`` caps the landed files per micro-batch.

    With ``processing_time`` (say ``"3 seconds"``) the job keeps running until it is stopped; without it,
    the job ends with the available input.
    """
    output: str
    checkpoint: str
    files_per_batch: int | None = None
    processing_time: str | None = None


def raw_log_archive_job(spark: SparkSession, source: str, paths: JobPaths) -> DataFrame:
    """Keep every raw record unchanged, filed under its UTC arrival date (JSON lines, text files)."""
    s = stream_topic(spark, source, paths.files_per_batch).select(utc_date(F.col("timestamp")).alias("ingest_date"), "timestamp", "value")
    run(s.writeStream.format("json").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                  .partitionBy("ingest_date"), paths.checkpoint, path=paths.output,
        processing_time=paths.processing_time)
    return spark.read.schema("timestamp timestamp, value string, ingest_date date") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(paths.output) \
        .select("ingest_date", "timestamp", "value")


def log_route_job(spark: SparkSession, source: str, paths: JobPaths) -> DataFrame:
    """Split the app log into a startup topic and an event topic (one folder per kind)."""
    routed = logs.route_kind(logs.parse_app_log(stream_topic(spark, source, paths.files_per_batch))).select(
        "kind", "partition", "offset", "timestamp", "value")
    run(routed.writeStream.format("parquet").partitionBy("kind"), paths.checkpoint, path=paths.output,
        processing_time=paths.processing_time)
    return spark.read.schema(routed.schema).parquet(paths.output).select("partition", "offset", "kind", "value")


def event_log_job(spark: SparkSession, source: str, paths: JobPaths) -> DataFrame:
    """Page views, actions, displays and errors of the event log, each kind in a table of its own.

    Records of equal text are copies.  A copy has the keys of the first one, so it adds nothing however late it comes.
    """
    parsed = logs.parse_app_log(stream_topic(spark, source, paths.files_per_batch))
    records = logs.route_kind(parsed).where("kind = 'event'").select("value")
    tables = {kind: KeyedTable(f"{paths.output}/{kind}", ["record", "pos"]) for kind in events.ITEM_KINDS}

    def commit(batch: DataFrame, batch_id: int) -> None:
        items = events.event_items(batch).dropDuplicates(["record", "kind", "pos"]).persist()
        try:
            for kind, table in tables.items():
                table.write(items.where(F.col("kind") == kind), batch_id)
        finally:
            items.unpersist()

    run(for_each_batch(records, commit), paths.checkpoint, processing_time=paths.processing_time)
    return reduce(DataFrame.unionByName, [table.read(spark) for table in tables.values()]).select(*events.ITEM_COLUMNS)


def session_job(spark: SparkSession, source: str, paths: JobPaths) -> DataFrame:
    """Visits of each device: launches, page views, entry and exit page.

    Records are kept by UTC day.  A batch sums the slots of its own days again, so a late record or an earlier copy
    corrects them, and what it reads does not grow with the rest of the history.
    """
    rows = visits.activity(logs.parse_app_log(stream_topic(spark, source, paths.files_per_batch)))
    seen, slots = KeyedTable(f"{paths.output}/records", ["record"]), _visit_slots(paths.output)

    def commit(batch: DataFrame, batch_id: int) -> None:
        seen.write(batch, batch_id, partition_by=["day"])
        stored = seen.changes(spark, before_batch=batch_id + 1)
        new = stored.where(F.col(BATCH) == batch_id)
        days = [row[0] for row in new.select("day").distinct().collect()]  # one number per day in the batch
        touched = stored.where(F.col("day").isin(days)).join(new.select("mid", "slot").distinct(), ["mid", "slot"], "left_semi")
        slots.write(visits.slot_sums(touched), batch_id)

    run(for_each_batch(rows, commit), paths.checkpoint, processing_time=paths.processing_time)
    return visits.visits(slots.read(spark))


def _visit_slots(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/slots", ["mid", "slot"], compact_every=COMPACT_EVERY)


def payment_job(spark: SparkSession, source: str, paths: JobPaths) -> KeyedTable:
    """Keep every version of each payment from the order database's changes; the latest one counts."""
    versions = sales.payment_versions(cdc.array_envelope_rows(stream_topic(spark, source, paths.files_per_batch)))
    table = payment_table(paths.output)
    run(for_each_batch(versions, table.write), paths.checkpoint, processing_time=paths.processing_time)
    return table


def payment_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["payment_id"], CHANGE_ORDER)


def change_route_job(spark: SparkSession, source: str, paths: JobPaths, array_envelopes: bool) -> DataFrame:
    """Unwrap change envelopes, keep the warehouse rows and publish each to ``ods_<table>``."""
    records = stream_topic(spark, source, paths.files_per_batch)
    rows = cdc.array_envelope_rows(records) if array_envelopes else cdc.object_record_rows(records)
    out = cdc.routed(rows).select(*CHANGE_LOG_COLUMNS)
    run(out.writeStream.format("parquet").partitionBy("topic"), paths.checkpoint, path=paths.output,
        processing_time=paths.processing_time)
    return spark.read.schema(out.schema).parquet(paths.output)


def dau_job(spark: SparkSession, source: str, paths: JobPaths, lateness: str = "36 hours",
            kind: str | None = None) -> DataFrame:
    """Daily active devices: each device's first launch per UTC day, filed under that day.

    ``source`` is the raw app log or, with ``kind="startup"``, the output of ``log_route_job``.

    The dedup state is a streaming aggregate keyed by device, event day and
    arrival day.  It expires by arrival time, once the watermark passes the end
    of the arrival day plus ``lateness``, so a device whose clock is days ahead
    makes no other launch late.  Every micro-batch's changed minima go to a
    keyed table partitioned by ``log_date``; reading resolves the smallest
    ``(ts, partition, offset)`` per key, so replays, batch splits and arrival
    days change nothing.
    """
    launch = logs.launches(logs.parse_app_log(stream_topic(spark, source, paths.files_per_batch, kind=kind)))
    first = F.min(F.struct("ts", "partition", "offset", *[c for c in COMMON_FIELDS if c != "mid"], "log_hour"))
    agg = (launch.withWatermark("timestamp", lateness)
           .groupBy(F.window("timestamp", "1 day").alias("arrived"), "log_date", "mid").agg(first.alias("f"))
           .select("log_date", "mid", "f.*"))
    table = _dau_changes(paths.output)

    def commit(batch: DataFrame, batch_id: int) -> None:
        keyed = (batch.withColumn("_neg_ts", -F.col("ts")).withColumn("_neg_partition", -F.col("partition"))
                 .withColumn("_neg_offset", -F.col("offset")))
        table.write(keyed, batch_id, partition_by=["log_date"])

    run(for_each_batch(agg.writeStream.outputMode("update"), commit), paths.checkpoint, processing_time=paths.processing_time)
    return dau_table(spark, paths.output)


def _dau_changes(path: str) -> KeyedTable:
    return KeyedTable(path, ["log_date", "mid"], ["_neg_ts", "_neg_partition", "_neg_offset"])


def dau_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily first launches that ``dau_job`` has written so far; empty if there was no input yet."""
    table, common = _dau_changes(path), [c for c in COMMON_FIELDS if c != "mid"]
    if not table.exists(spark):
        return spark.createDataFrame([], f"log_date date, mid string, log_hour string, {' string, '.join(common)} string, ts long")
    return table.read(spark).select("log_date", "mid", "log_hour", *common, "ts")


def launch_chain(spark: SparkSession, source: str, routed: JobPaths, daily: JobPaths, stop: Event | None = None) -> DataFrame:
    """Daily first launches by two linked jobs: one splits the app log, the other reads the startup topic it publishes.

    Without ``stop``, both run to the end of the available input, one after the other.  With it, they then run on at the
    same time, by the ``processing_time`` of their paths, until it is set.  A later call goes on where this one ended.
    """
    ahead = replace(routed, processing_time=None)
    log_route_job(spark, source, ahead)
    if stop:
        run_together([lambda: log_route_job(spark, source, routed),
                      lambda: dau_job(spark, routed.output, daily, kind="startup")], stop)
        return dau_table(spark, daily.output)
    return dau_job(spark, routed.output, replace(daily, processing_time=None), kind="startup")


def dimension_job(spark: SparkSession, source: str, paths: JobPaths, tables: tuple[str, ...],
                  after_batch: Callable[[KeyedTable, int], None] | None = None) -> KeyedTable:
    """Upsert the chosen dimension tables by id from the catalog change stream.

    Changes are kept as a keyed change log ordered by source commit time and
    feed position, so the resolved table does not depend on batch splits.
    ``after_batch`` is called with the table and the batch id when the changes of a batch are stored.
    """
    rows = cdc.routed(cdc.object_record_rows(stream_topic(spark, source, paths.files_per_batch)))
    rows = rows.where(F.col("table").isin(list(tables))).select(*CHANGE_LOG_COLUMNS)
    table = KeyedTable(paths.output, ["table", "payload_id"], CHANGE_ORDER, compact_every=COMPACT_EVERY)

    def commit(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("payload_id", F.get_json_object("payload", "$.id"))
        table.write(keyed, batch_id)
        if after_batch:
            after_batch(table, batch_id)

    run(for_each_batch(rows.writeStream, commit), paths.checkpoint, processing_time=paths.processing_time)
    return table


def dimension_rows(spark: SparkSession, table: KeyedTable, before_batch: int | None = None) -> DataFrame:
    """Stored dimension changes in the routed-row shape the dimension operators take."""
    return table.changes(spark, before_batch).drop(BATCH, "payload_id")


def dim_refresh_job(spark: SparkSession, source: str, paths: JobPaths, view_path: str) -> DataFrame:
    """Keep the five catalog dimensions current and publish the denormalized SKU view after every micro-batch.

    Each view is a new version below ``view_path``.  Readers take the newest finished one with
    ``Snapshots(view_path).read(spark)``, so they never see half of a view.
    """
    views = Snapshots(view_path)

    def publish(table: KeyedTable, batch_id: int) -> None:
        rows = dimension_rows(spark, table, batch_id + 1)
        views.publish(dimensions.sku_view(dimensions.resolve(rows), "left"), batch_id)

    dimension_job(spark, source, paths,
                  ("spu_info", "base_trademark", "base_category3", "base_province", "sku_info"), publish)
    return views.read(spark)


def province_dim_job(spark: SparkSession, source: str, paths: JobPaths) -> DataFrame:
    table = dimension_job(spark, source, paths, ("base_province",))
    return dimensions.provinces(dimensions.resolve(dimension_rows(spark, table)))


def user_dim_job(spark: SparkSession, source: str, paths: JobPaths, as_of: str = dimensions.DEFAULT_AS_OF
                 ) -> DataFrame:
    table = dimension_job(spark, source, paths, ("user_info",))
    return dimensions.users(dimensions.resolve(dimension_rows(spark, table)), as_of)


@dataclass
class HeaderPaths:
    """Outputs of the header and line jobs: published rows, user status, flags, rejects, checkpoint.

    ``topics`` is the folder of the JSON topics ``dwd_order_info`` and ``dwd_order_detail``; without it none is written.
    """
    published: str
    status: str
    rejects: str
    checkpoint: str
    flags: str | None = None
    files_per_batch: int | None = None
    processing_time: str | None = None
    topics: str | None = None

    def publish(self, rows: DataFrame, topic: str, batch_id: int) -> None:
        """Write a batch to its own folder of a topic, where a replay takes its place."""
        if self.topics:
            write_json_topic(rows, self.topics, f"{topic}/{BATCH}={batch_id}", mode="overwrite")


def order_header_job(spark: SparkSession, source: str, paths: HeaderPaths,
                     province: Callable[[], DataFrame], user: Callable[[], DataFrame]) -> DataFrame:
    """Decode new orders, flag first orders across batches, enrich and publish ``dwd_order_info``.

    A header is first when its user's status row from a lower batch id names
    it or, without such a row, when it has the smallest (create_time, id) of
    its user in its batch; a header that is delivered again keeps its flag.
    ``province`` and ``user`` are called in every batch, so new entries are found.
    Status rows are recorded before enrichment, in the batch's own partition,
    so a replay reads the same history and gives the same flags.  They lie in
    buckets by user, and a batch reads only the buckets of its own users.
    """
    trade = cdc.routed(cdc.array_envelope_rows(stream_topic(spark, source, paths.files_per_batch)))
    parsed = decode.parse_headers(trade)
    status = KeyedTable(paths.status, ["user_id"], compact_every=COMPACT_EVERY)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")
    published = KeyedTable(paths.published, ["id", "arrival"])
    rejects = KeyedTable(paths.rejects, ["partition", "offset", "pos"])

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects.write(batch.where(F.col("reason").isNotNull()).select(
                F.lit("trade_binlog").alias("source"), "partition", "offset", "pos", "payload",
                F.concat(F.lit("order_info: "), "reason").alias("reason")), batch_id)
            good = batch.where(F.col("reason").isNull()).drop("reason", "payload")
            arrivals = good.select("id", F.col("timestamp").alias("arrival")).distinct()
            headers = cdc.latest_by_key(good, ["id"])
            flagged = orders.first_order_flags(headers)
            if status.exists(spark):
                own = [row[0] for row in flagged.select(bucket).distinct().collect()]  # USER_BUCKETS numbers at most
                seen = status.changes(spark, before_batch=batch_id).where(F.col("bucket").isin(own)) \
                    .groupBy("user_id").agg(F.min_by("order_id", BATCH).alias("_first_id"))
                flagged = (flagged.join(seen, "user_id", "left")
                           .withColumn("is_first_order", F.when(F.col("_first_id").isNull(), F.col("is_first_order"))
                                       .otherwise(F.col("id") == F.col("_first_id")))
                           .drop("_first_id"))
            flagged = flagged.persist()
            status.write(flagged.where("is_first_order").select(
                "user_id", F.lit(True).alias("is_consumed"), F.col("id").alias("order_id"), bucket.alias("bucket")),
                batch_id, partition_by=["bucket"])
            if paths.flags:
                KeyedTable(paths.flags, ["id"]).write(flagged.select("id", "user_id", "is_first_order"), batch_id)
            enriched = orders.with_user(orders.with_province(flagged, province()), user())
            published.write(enriched.join(arrivals, "id"), batch_id)
            paths.publish(enriched, "dwd_order_info", batch_id)
            flagged.unpersist()
        finally:
            batch.unpersist()

    run(for_each_batch(parsed.writeStream, commit), paths.checkpoint, processing_time=paths.processing_time)
    return published_headers(spark, paths.published)


def buffered_join_job(spark: SparkSession, source: str, paths: JobPaths, tolerance_seconds: int = 600,
                      watermark: str = "10 minutes") -> DataFrame:
    """Match headers and lines that arrive within ``tolerance_seconds``, and report the rest: (side, id, order_id).

    A full outer join of two streams keeps each row until the watermark shows that no partner can arrive any more; then
    it comes out alone.  Rows that are still waiting when the job stops stay in its checkpoint.  A row that was
    delivered several times counts as matched if any copy is.
    """
    trade = cdc.routed(cdc.array_envelope_rows(stream_topic(spark, source, paths.files_per_batch)))
    h = decode.parse_headers(trade).where(F.col("reason").isNull()) \
        .select(F.col("id").alias("header_id"), F.col("timestamp").alias("h_arrival")).withWatermark("h_arrival", watermark)
    ln = decode.parse_lines(trade).where(F.col("reason").isNull()) \
        .select(F.col("id").alias("line_id"), "order_id", F.col("timestamp").alias("l_arrival")) \
        .withWatermark("l_arrival", watermark)
    reach = F.expr(f"INTERVAL {tolerance_seconds} SECONDS")
    near = (F.col("l_arrival") >= F.col("h_arrival") - reach) & (F.col("l_arrival") <= F.col("h_arrival") + reach)
    pairs = h.join(ln, (F.col("header_id") == F.col("order_id")) & near, "full_outer").select("header_id", "line_id", "order_id")
    run(pairs.writeStream.format("parquet"), paths.checkpoint, path=paths.output, processing_time=paths.processing_time)
    found = spark.read.schema(pairs.schema).parquet(paths.output)
    matched = found.where("header_id is not null and line_id is not null")
    alone_headers = found.where("line_id is null").join(matched, "header_id", "left_anti") \
        .select(F.lit("header").alias("side"), F.col("header_id").alias("id"), F.col("header_id").alias("order_id"))
    alone_lines = found.where("header_id is null").join(matched, "line_id", "left_anti") \
        .select(F.lit("line").alias("side"), F.col("line_id").alias("id"), "order_id")
    return alone_headers.union(alone_lines).distinct()


def published_headers(spark: SparkSession, path: str) -> DataFrame:
    """Enriched headers as published, one row per id."""
    return cdc.latest_by_key(KeyedTable(path, ["id"]).changes(spark).drop(BATCH, "arrival"), ["id"], [])


def order_line_job(spark: SparkSession, source: str, paths: HeaderPaths,
                   sku: Callable[[], DataFrame]) -> DataFrame:
    """Decode order lines, attach the SKU view and publish ``dwd_order_detail``; bad rows to rejects.

    ``sku`` is called in every batch, so new SKUs are found.  A line whose latest version is bad counts as bad.
    """
    trade = cdc.routed(cdc.array_envelope_rows(stream_topic(spark, source, paths.files_per_batch)))
    parsed = decode.parse_lines(trade)
    published = KeyedTable(paths.published, ["id", "arrival"])
    rejects = KeyedTable(paths.rejects, ["partition", "offset", "pos"])

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects.write(batch.where(F.col("reason").isNotNull()).select(
                F.lit("trade_binlog").alias("source"), "partition", "offset", "pos", "payload",
                F.concat(F.lit("order_detail: "), "reason").alias("reason"), "source_ms", "id"), batch_id)
            good = batch.where(F.col("reason").isNull()).drop("reason", "payload")
            enriched = orders.with_sku(good, sku()).withColumn("arrival", F.col("timestamp"))
            published.write(enriched, batch_id)
            paths.publish(enriched, "dwd_order_detail", batch_id)
        finally:
            batch.unpersist()

    run(for_each_batch(parsed.writeStream, commit), paths.checkpoint, processing_time=paths.processing_time)
    return published_lines(spark, paths.published, paths.rejects)


def published_lines(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Enriched lines as published: the latest version of each id, unless a later one was rejected."""
    rows = KeyedTable(path, ["id"]).changes(spark).drop(BATCH, "arrival")
    latest = cdc.latest_by_key(rows, ["id"], CHANGE_ORDER)
    bad = KeyedTable(rejects_path, ["id"]).changes(spark).where(F.col("id").isNotNull()) \
        .groupBy("id").agg(F.max(F.struct(*CHANGE_ORDER)).alias("_bad"))
    kept = latest.join(bad, "id", "left").where(F.col("_bad").isNull() | (F.col("_bad") < F.struct(*CHANGE_ORDER)))
    return kept.drop("_bad", *CHANGE_ORDER)
