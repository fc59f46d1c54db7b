"""Topic readers.

A topic is a set of records ``(topic, partition, offset, timestamp, value)``.
Offline the records are parquet files with exactly those columns; online the
same reader shape comes from ``readStream.format("kafka")``.  Every function
returns a DataFrame with the five record columns, so downstream operators do
not care which one produced it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.schemas import RECORD_COLUMNS, TOPIC_RECORD


def _records(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast(TOPIC_RECORD[c].dataType).alias(c) for c in RECORD_COLUMNS])


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of one landed topic, read with the record schema (no footer inference)."""
    return _records(spark.read.schema(TOPIC_RECORD).parquet(path))


def read_topic_from(spark: SparkSession, path: str, positions: Mapping[int, int] | None = None) -> DataFrame:
    """Records at or after the saved position of their partition.

    ``positions`` maps partition to the first offset to read; partitions
    without a saved position, or no positions at all, start from the earliest
    record.  The filter is a plain predicate, so parquet min/max statistics on
    ``offset`` prune row groups.
    """
    return rows_from(read_topic(spark, path), positions)


def rows_from(records: DataFrame, positions: Mapping[int, int] | None, partition: str = "partition",
              offset: str = "offset") -> DataFrame:
    """Rows whose source record is at or after the saved position of its partition."""
    if not positions:
        return records
    keep = F.lit(False)
    for number, start in positions.items():
        keep = keep | ((F.col(partition) == int(number)) & (F.col(offset) >= int(start)))
    known = F.col(partition).isin([int(p) for p in positions])
    return records.where(keep | ~known)


def read_topics(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Several topics as one data set; the ``topic`` column tells them apart."""
    return reduce(DataFrame.unionByName, [read_topic(spark, p) for p in paths])


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 kafka_options: Mapping[str, str] | None = None, kind: str | None = None) -> DataFrame:
    """A topic as a stream.

    ``kind`` chooses one folder of a log that :func:`martflow.streaming.jobs.log_route_job` has split.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` ...)
    the Kafka source is used; otherwise new parquet files under ``path`` are
    read as they land.  Either way the rows have the record columns.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return _records(raw.withColumn("value", F.col("value").cast("string")))
    reader = spark.readStream.schema(TOPIC_RECORD if kind is None else T.StructType([*TOPIC_RECORD, T.StructField("kind", T.StringType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _stream_location(spark, path)
    if name:
        reader = reader.option("pathGlobFilter", name)
    records = reader.parquet(folder)
    return _records(records if kind is None else records.where(F.col("kind") == kind))


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder: a single landed file becomes its folder plus a name filter."""
    files = spark.read.schema(TOPIC_RECORD).parquet(path).inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        folder, _, name = clean.rpartition("/")
        return folder, name
    return path, None


def stream_topics(spark: SparkSession, paths: Sequence[str], **kwargs) -> DataFrame:
    """Several topics as one stream, each record tagged with its topic."""
    return reduce(DataFrame.unionByName, [stream_topic(spark, p, **kwargs) for p in paths])


def demux(df: DataFrame, topics: Sequence[str], column: str = "topic") -> dict[str, DataFrame]:
    """One data set per topic, each a filter of the same input."""
    return {t: df.where(F.col(column) == t) for t in topics}
