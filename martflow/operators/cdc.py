"""Change-feed unwrapping, filtering and routing (the ODS layer).

Two envelope formats arrive.  The order database sends array envelopes
(``data`` is an array of rows, ``type`` is upper case, ``es`` is the commit
time in ms); the user and catalog database sends one object per record
(``data`` is an object, ``type`` is lower case, ``ts`` is in seconds).  Both
become *change rows* ``(table, type, op, payload, partition, offset, pos,
source_ms, timestamp)`` where ``payload`` is the changed row as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import lenient_long, parse_object
from martflow.functions.labels import operation, topic_for_table
from martflow.schemas import ARRAY_ENVELOPE_DDL, OBJECT_RECORD_DDL

# The eight source tables that the warehouse consumes.
WAREHOUSE_TABLES = ("order_info", "order_detail", "user_info", "base_province", "base_category3",
                    "sku_info", "spu_info", "base_trademark")
# Dimension tables among them, kept current by key.
DIMENSION_TABLES = ("user_info", "base_province", "base_category3", "sku_info", "spu_info", "base_trademark")

CHANGE_COLUMNS = ["table", "type", "op", "payload", "partition", "offset", "pos", "source_ms", "timestamp"]
# Order of changes to one key: source commit time, then position in the feed.
CHANGE_ORDER = ["source_ms", "partition", "offset", "pos"]


def array_envelope_rows(records: DataFrame) -> DataFrame:
    """One change row per element of ``data``; null or missing ``data`` gives none."""
    env = records.select("partition", "offset", "timestamp",
                         parse_object(F.col("value"), ARRAY_ENVELOPE_DDL).alias("e"))
    return (env.select("partition", "offset", "timestamp", F.col("e.table").alias("table"),
                       F.col("e.type").alias("type"), lenient_long(F.col("e.es")).alias("source_ms"),
                       F.posexplode("e.data").alias("pos", "payload"))
            .select(*_change_select()))


def object_record_rows(records: DataFrame) -> DataFrame:
    """One change row per record that has a ``data`` member, which is kept as compact JSON."""
    env = records.select("partition", "offset", "timestamp",
                         parse_object(F.col("value"), OBJECT_RECORD_DDL).alias("e"))
    return (env.where(F.col("e.data").isNotNull())
            .select("partition", "offset", "timestamp", F.col("e.table").alias("table"),
                    F.col("e.type").alias("type"), (lenient_long(F.col("e.ts")) * 1000).alias("source_ms"),
                    F.lit(0).alias("pos"), F.col("e.data").alias("payload"))
            .select(*_change_select()))


def _change_select() -> list[Column]:
    return [F.col("table"), F.col("type"), operation(F.col("type")).alias("op"), F.col("payload"),
            F.col("partition"), F.col("offset"), F.col("pos").cast("int").alias("pos"),
            F.col("source_ms"), F.col("timestamp")]


def change_rows(array_records: DataFrame | None = None, object_records: DataFrame | None = None) -> DataFrame:
    """Change rows of both feeds, unfiltered."""
    parts = []
    if array_records is not None:
        parts.append(array_envelope_rows(array_records))
    if object_records is not None:
        parts.append(object_record_rows(object_records))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_condition(tables: tuple[str, ...] = WAREHOUSE_TABLES) -> Column:
    """Rows of the warehouse tables that are not deletes and carry a non-empty payload."""
    return (F.col("table").isin(list(tables))
            & (F.coalesce(F.col("op"), F.lit("")) != "delete")
            & (F.length(F.col("payload")) > 2))


def insert_only_condition() -> Column:
    """Order headers pass only as inserts; other tables also pass updates and other kept types."""
    return (F.col("table") != "order_info") | (F.col("op") == "insert")


def cdc_filter(changes: DataFrame) -> DataFrame:
    return changes.where(keep_condition())


def routed(changes: DataFrame) -> DataFrame:
    """Kept change rows labelled with their target topic ``ods_<table>``."""
    return (changes.where(keep_condition() & insert_only_condition())
            .withColumn("topic", topic_for_table(F.col("table"))))


def latest_by_key(df: DataFrame, keys: list[str], order: list[str] = CHANGE_ORDER) -> DataFrame:
    """Latest row per key: the greatest ``order`` tuple wins.

    A single aggregate (with map-side partial aggregation), so a hot key is
    combined before the shuffle rather than collected into one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(f"`{c}`") for c in rest if c not in order])
    return (df.groupBy(*keys).agg(F.max(ordered).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.`{c}`").alias(c) for c in rest]))
