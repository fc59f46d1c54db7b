"""Visits of the app: runs of a device's records without a long pause.

All records of a device within one slot of ``PAUSE_MS`` belong to the same visit, so they are first summed per slot.
Only slots are put in order, and a device that sends a large part of all records has few of them like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.time import MS_PER_DAY
from martflow.operators import logs
from martflow.operators.events import EVENT_DDL

#: A longer pause between two records of a device starts a new visit.
PAUSE_MS = 30 * 60 * 1000
VISIT_COLUMNS = ["mid", "start_ts", "end_ts", "launches", "page_views", "entry_page", "exit_page"]


def _period(length: int) -> Column:
    """Number of the period of ``length`` ms that holds ``ts``, rounded down before 1970 too."""
    return F.expr(f"ts div {length} - int(ts % {length} < 0)")


def activity(parsed: DataFrame) -> DataFrame:
    """A slim row per record that has a device id and a time, from ``parse_app_log`` output.

    Records of equal text are copies and share their ``record``.
    """
    page = F.when(F.col("kind") == "event", F.from_json("value", EVENT_DDL)["page"])
    return logs.route_kind(parsed).where((F.length("mid") > 0) & F.col("ts").isNotNull()).select(
        F.md5("value").alias("record"), "partition", "offset", "mid", "ts",
        (F.col("kind") == "startup").alias("is_launch"), page.isNotNull().alias("is_page"),
        page["page_id"].alias("page_id"), _period(PAUSE_MS).alias("slot"), _period(MS_PER_DAY).alias("day"))


def slot_sums(rows: DataFrame) -> DataFrame:
    """What each device did in each slot.  Of copies, the one with the smallest (partition, offset) counts."""
    values = ["partition", "offset", "ts", "is_launch", "is_page", "page_id"]
    once = rows.groupBy("record", "mid", "slot").agg(F.min(F.struct(*values)).alias("r")).select("mid", "slot", "r.*")
    page = F.when(F.col("is_page"), F.struct("ts", "partition", "offset", "page_id"))
    return once.groupBy("mid", "slot").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count_if("is_launch").alias("launches"),
        F.count_if("is_page").alias("page_views"), F.min(page).alias("entry"), F.max(page).alias("exit"))


def visits(slots: DataFrame) -> DataFrame:
    """Join slots that follow each other without a long pause: one row per visit."""
    in_time = Window.partitionBy("mid").orderBy("slot")
    pause = F.col("start_ts").cast("decimal(20,0)") - F.lag("end_ts").over(in_time)
    numbered = (slots.withColumn("is_new", F.coalesce(pause > PAUSE_MS, F.lit(True)).cast("int"))
                .withColumn("visit", F.sum("is_new").over(in_time)))
    return (numbered.groupBy("mid", "visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("launches").alias("launches"),
                 F.sum("page_views").alias("page_views"), F.min("entry").alias("entry"), F.max("exit").alias("exit"))
            .select("mid", "start_ts", "end_ts", "launches", "page_views", F.col("entry.page_id").alias("entry_page"),
                    F.col("exit.page_id").alias("exit_page")))
