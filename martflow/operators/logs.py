"""App log operators: split, flatten, calendar parts and daily first launches.

A record is *routable* when its value is a JSON object.  It is a *launch*
when it also has a non-empty ``common.mid``, an integer ``ts`` (epoch ms,
as a number or a digit string) and a ``start`` member whose JSON text is
non-empty (``{}`` counts; ``""``, ``null`` or absent do not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import is_json_object, lenient_long, parse_object
from martflow.functions.time import utc_date_from_millis, utc_hour_from_millis
from martflow.schemas import APP_LOG_DDL, COMMON_FIELDS


def parse_app_log(records: DataFrame) -> DataFrame:
    """Record columns plus the parsed log: ``is_object``, ``start``, ``ts`` and the common fields."""
    parsed = records.withColumn("_j", parse_object(F.col("value"), APP_LOG_DDL))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "value",
        is_json_object(F.col("value")).alias("is_object"),
        F.col("_j.start").alias("start"),
        F.col("_j.ts").alias("ts_text"),
        lenient_long(F.col("_j.ts")).alias("ts"),
        *[F.col(f"_j.common.{c}").alias(c) for c in COMMON_FIELDS],
    )


def route_kind(parsed: DataFrame) -> DataFrame:
    """Routable records labelled 'startup' (non-empty start text) or 'event'."""
    return (parsed.where("is_object")
            .withColumn("kind", F.when(F.coalesce(F.length("start") > 0, F.lit(False)), "startup")
                        .otherwise("event")))


def with_log_date_hour(df: DataFrame) -> DataFrame:
    """UTC date and two-digit UTC hour of ``ts`` (epoch ms)."""
    return (df.withColumn("log_date", utc_date_from_millis(F.col("ts")))
            .withColumn("log_hour", utc_hour_from_millis(F.col("ts"))))


def timed_records(parsed: DataFrame) -> DataFrame:
    """JSON-object records with an integer ``ts``, with its UTC date and hour."""
    return with_log_date_hour(parsed.where(F.col("is_object") & F.col("ts").isNotNull()))


def launches(parsed: DataFrame) -> DataFrame:
    """Flattened launch records, repeats included: common fields, ``ts``, date and hour."""
    is_launch = (F.col("is_object") & (F.length("mid") > 0) & F.col("ts").isNotNull()
                 & (F.length("start") > 0))
    return with_log_date_hour(parsed.where(is_launch).select(
        "partition", "offset", "timestamp", *COMMON_FIELDS, "ts"))


def daily_first_launch(launch_rows: DataFrame) -> DataFrame:
    """The first launch of each ``(log_date, mid)``: smallest ts, then (partition, offset).

    One aggregate with partial aggregation, so a device that sends a large
    share of all records is combined map-side before the shuffle.
    """
    first = F.min(F.struct("ts", "partition", "offset", *[c for c in COMMON_FIELDS if c != "mid"],
                           "log_hour", "timestamp"))
    return (launch_rows.groupBy("log_date", "mid").agg(first.alias("_f"))
            .select("log_date", "mid", "_f.log_hour", "_f.ts", "_f.partition", "_f.offset",
                    *[F.col(f"_f.{c}") for c in COMMON_FIELDS if c != "mid"], "_f.timestamp"))


def first_day_per_device(launch_rows: DataFrame) -> DataFrame:
    """Each device's first active day over the whole input."""
    return launch_rows.groupBy("mid").agg(F.min("log_date").alias("first_date"))
