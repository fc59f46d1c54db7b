"""File-backed topics and tables.

A topic is a folder of JSON-lines text files; routed topics are one
sub-folder per topic.  Maintained tables are change logs written one
micro-batch per ``_batch=N`` partition: a replayed batch id overwrites its own
partition (dynamic partition overwrite), and readers resolve rows by key, so
a replay never doubles anything and no path is overwritten while it is read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators.cdc import latest_by_key

BATCH = "_batch"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def write_json_topic(df: DataFrame, root: str, topic: str, mode: str = "append") -> str:
    """Publish each row as one compact, keyless JSON object under ``root/topic``.

    Timestamps are written as ISO text with their offset; decimals as JSON
    numbers; null columns are omitted.
    """
    path = f"{root.rstrip('/')}/{topic}"
    df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS).alias("value")) \
        .write.mode(mode).text(path)
    return path


def read_json_topic(spark: SparkSession, root: str, topic: str, ddl: str) -> DataFrame:
    """Parse a JSON topic back with a known schema; omitted members read as null."""
    raw = spark.read.text(f"{root.rstrip('/')}/{topic}")
    return raw.select(F.from_json("value", ddl, JSON_OPTIONS).alias("r")).select("r.*")


def write_routed_topics(df: DataFrame, root: str, topic_column: str = "topic", mode: str = "append") -> str:
    """Write rows so each lands in the folder of the topic named by ``topic_column``."""
    df.write.mode(mode).partitionBy(topic_column).parquet(root)
    return root


def read_routed_topics(spark: SparkSession, root: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Read routed topics back; a topic filter prunes to those folders only."""
    df = spark.read.parquet(root)
    return df.where(F.col("topic").isin(list(topics))) if topics else df


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "append") -> str:
    """Append to a table partitioned by ``columns`` (dates, so date filters prune folders)."""
    df.write.mode(mode).partitionBy(*columns).parquet(path)
    return path


class Version(NamedTuple):
    """One finished snapshot: the number it was published under, and its folder."""
    number: int
    folder: str


class Snapshots:
    """Whole versions of a table.  Readers see the newest finished version, never half of one.

    Each version has a folder of its own.  When it is complete, its number and folder are appended to a list, and only
    listed versions are read.  Publishing a number again adds a version that takes the place of the earlier one.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def publish(self, df: DataFrame, number: int, partition_by: Sequence[str] = ()) -> str:
        """Write a version and make it the current one unless a higher number is listed."""
        spark, folder = df.sparkSession, f"{self.path}/data/{number}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(folder)
        entry = spark.range(1).select(F.lit(int(number)).alias("number"), F.lit(folder).alias("folder"),
                                      F.lit(df.schema.json()).alias("schema"), F.current_timestamp().alias("at"))
        entry.coalesce(1).write.mode("append").json(f"{self.path}/versions")
        return folder

    def newest(self, spark: SparkSession, before: int | None = None) -> Version | None:
        """The listed version with the highest number, optionally below a bound; None if there is none."""
        try:
            listed = spark.read.schema("number long, folder string, at timestamp").json(f"{self.path}/versions")
        except AnalysisException:
            return None
        if before is not None:
            listed = listed.where(F.col("number") < before)
        row = listed.orderBy(F.desc("number"), F.desc("at")).first()
        return Version(row["number"], row["folder"]) if row else None

    def read(self, spark: SparkSession, version: Version | None = None) -> DataFrame:
        """One version, by default the newest."""
        version = version or self.newest(spark)
        if version is None:
            raise ValueError(f"no version has been published under {self.path}")
        listed = spark.read.schema("folder string, schema string").json(f"{self.path}/versions")
        schema = listed.where(F.col("folder") == version.folder).first()["schema"]
        return spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(version.folder)


class KeyedTable:
    """Insert-or-replace rows by key, stored as a change log of micro-batches.

    ``order`` decides which change of a key wins when the table is read: the
    greatest tuple of those columns.  The default, the batch id, makes the
    last write win; a source order (commit time, position) makes the result
    independent of how changes were split into batches.

    With ``compact_every``, the winning changes are written as a new snapshot after every so many batches.  Readers take
    the newest finished snapshot and the batches after it, so what they read grows with the keys, not with history.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = (BATCH,), compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.compact_every = compact_every
        self.snapshots = Snapshots(f"{self.path}/_snapshots")

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Replace the contents of one batch id (a replay of the same id rewrites it).

        The row schema is kept beside the data (in ``_schema``, which readers
        skip), so a table whose batches were all empty still reads back.
        """
        out = df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, BATCH).parquet(self.path))
        if not getattr(self, "_schema_kept", False):
            spark = df.sparkSession
            spark.createDataFrame([(out.schema.json(),)], "v string").coalesce(1).write.mode("overwrite") \
                .text(f"{self.path}/_schema")
            self._schema_kept = True
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = df.sparkSession
            winners = latest_by_key(self.changes(spark, batch_id + 1), self.keys, self.order)
            self.snapshots.publish(winners, batch_id, partition_by)

    def changes(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Stored changes, optionally only those of lower batch ids.

        Changes that lost before the newest snapshot are left out.
        """
        try:
            df = spark.read.parquet(self.path)
        except AnalysisException:
            kept = spark.read.text(f"{self.path}/_schema").first()
            if kept is None:  # the first batch is being written
                raise
            df = spark.createDataFrame([], T.StructType.fromJson(json.loads(kept[0])))
        if before_batch is not None:
            df = df.where(F.col(BATCH) < before_batch)
        version = self.snapshots.newest(spark, before_batch) if self.compact_every else None
        if version is None:
            return df
        later = df.where(F.col(BATCH) > version.number)
        return self.snapshots.read(spark, version).select(*df.columns).unionByName(later)

    def exists(self, spark: SparkSession) -> bool:
        try:
            self.changes(spark).schema
            return True
        except AnalysisException:
            return False

    def read(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The table as of now: one row per key, the winning change."""
        return latest_by_key(self.changes(spark, before_batch), self.keys, self.order).drop(BATCH)

    def compact(self, spark: SparkSession, target: str) -> str:
        """Write the resolved table as a fresh snapshot at ``target`` (never over the log being read)."""
        if target.rstrip("/") == self.path:
            raise ValueError("a snapshot must go to a new path, not over the change log")
        self.read(spark).write.mode("errorifexists").parquet(target)
        return target


class ExactlyOnceTable:
    """Aggregate rows committed together with the source position they cover.

    Each batch is one write of its rows plus one position row into partition
    ``_batch=N``: the data and the offsets land in the same commit, and a
    replayed batch id replaces its partition instead of adding to it.
    """

    def __init__(self, path: str, row_ddl: str | None = None):
        """``row_ddl`` declares the rows, so that a table without any reads back as empty."""
        self.path = path.rstrip("/")
        self.schema = f"{row_ddl}, _kind string, _position string, {BATCH} long" if row_ddl else None

    def commit(self, rows: DataFrame, positions: DataFrame, batch_id: int) -> None:
        data = rows.withColumn("_kind", F.lit("row")).withColumn("_position", F.lit(None).cast("string"))
        pos = positions.select(F.to_json(F.struct(*positions.columns)).alias("_position"))
        for c in rows.columns:
            pos = pos.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
        pos = pos.withColumn("_kind", F.lit("position")).select(*data.columns)
        (data.unionByName(pos).withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path))

    def rows(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).where(F.col("_kind") == "row").drop("_kind", "_position", BATCH)

    def _stored(self, spark: SparkSession) -> DataFrame:
        if not self.schema:
            return spark.read.parquet(self.path)
        try:
            return spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:  # nothing was committed yet
            return spark.createDataFrame([], self.schema)

    def positions(self, spark: SparkSession) -> DataFrame:
        return (self._stored(spark).where(F.col("_kind") == "position")
                .select(BATCH, "_position"))

    def next_offsets(self, spark: SparkSession) -> dict[int, int]:
        """For each source partition, the first offset that no committed batch covers: where a restart reads on.

        Takes positions as :func:`offset_ranges` makes them; there is one entry per partition of the topic.
        """
        try:
            stored = self.positions(spark)
        except AnalysisException:  # nothing was committed yet
            return {}
        ranges = stored.select(F.from_json("_position", "partition int, last_offset long").alias("p"))
        ends = ranges.groupBy("p.partition").agg(F.max("p.last_offset").alias("last")).collect()
        return {row["partition"]: row["last"] + 1 for row in ends}


def offset_ranges(rows: DataFrame, partition: str = "source_partition", offset: str = "source_offset") -> DataFrame:
    """The first and last source offset of a batch in each partition, to be committed with what the batch gives."""
    return rows.groupBy(F.col(partition).alias("partition")).agg(
        F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"))
