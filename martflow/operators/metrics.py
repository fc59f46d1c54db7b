"""Reports over the daily launch table and the wide order table (ADS)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.json import utc_timestamp

AMOUNT = "decimal(38,2)"


def _day(d: str):
    return F.to_date(F.lit(d))


def dau_total(launch_rows: DataFrame, day: str) -> DataFrame:
    """Distinct devices with a launch on ``day``: one row, 0 when there is none."""
    counted = launch_rows.where(F.col("log_date") == _day(day)).agg(F.countDistinct("mid").alias("dau"))
    return counted.select(_day(day).alias("dt"), F.col("dau").cast("bigint"))


def dau_by_hour(first_launch: DataFrame, day: str) -> DataFrame:
    """Devices by the hour of their first launch on ``day``; empty hours are absent."""
    return (first_launch.where(F.col("log_date") == _day(day)).groupBy("log_hour")
            .agg(F.count(F.lit(1)).alias("dau")))


def dau_by_channel(first_launch: DataFrame) -> DataFrame:
    """Active devices of every day by download channel and app version, as of each device's first launch of the day.

    Case and outer white space of a channel do not matter.  A missing channel or version is a group of its own.
    """
    channel = F.lower(F.regexp_replace("ch", r"(?U)^\s+|\s+$", ""))
    return (first_launch.groupBy("log_date", channel.alias("channel"), F.col("vc").alias("app_version"))
            .agg(F.count(F.lit(1)).alias("dau")))


def new_devices(first_days: DataFrame, day: str) -> DataFrame:
    """Devices whose first active day is ``day``: one row, 0 when none."""
    n = first_days.where(F.col("first_date") == _day(day)).agg(F.count(F.lit(1)).alias("new_mid"))
    return n.select(_day(day).alias("dt"), F.col("new_mid").cast("bigint"))


def device_retention(launch_rows: DataFrame) -> DataFrame:
    """How many devices of each first-launch day have a launch so many days later; day 0 is the first day itself."""
    days = launch_rows.select("log_date", "mid").distinct()
    cohort_date = F.min("log_date").over(Window.partitionBy("mid"))
    active = (days.select("log_date", cohort_date.alias("cohort_date"))
              .groupBy("cohort_date", F.date_diff("log_date", "cohort_date").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("active")))
    # The whole cohort is active on its first day, and never more than that later.
    size = F.max("active").over(Window.partitionBy("cohort_date"))
    return (active.withColumn("cohort_size", size).withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort_date", "day_no", "cohort_size", "active", "retention"))


def order_amount_total(wide: DataFrame, day: str, measure: str = "final_detail_amount") -> DataFrame:
    """Paid amount of a day.  ``measure="final_total_amount"`` sums the header total once per line."""
    s = wide.where(F.col("create_date") == _day(day)).agg(F.sum(measure).alias("order_amount"))
    return s.select(_day(day).alias("dt"),
                    F.coalesce(F.col("order_amount"), F.lit(0)).cast(AMOUNT).alias("order_amount"))


def order_amount_by_hour(wide: DataFrame, day: str, measure: str = "final_detail_amount") -> DataFrame:
    """Paid amount of a day by two-digit creation hour."""
    return (wide.where(F.col("create_date") == _day(day)).groupBy("create_hour")
            .agg(F.sum(measure).cast(AMOUNT).alias("order_amount")))


def brand_window_deltas(wide: DataFrame, window: str = "3 seconds") -> DataFrame:
    """Allocated amount per brand in each tumbling window of creation time (epoch aligned)."""
    return (wide.groupBy(F.window("create_time", window).alias("w"), "tm_id", "tm_name")
            .agg(F.sum("final_detail_amount").alias("amount"))
            .select(F.col("w.start").alias("stat_time"), "tm_id", "tm_name",
                    F.col("amount").cast(AMOUNT).alias("amount")))


def brand_amount_range(deltas: DataFrame, start: str, end: str) -> DataFrame:
    """Re-sum window deltas per (brand id, name) with ``start <= stat_time <= end`` (UTC 'yyyy-MM-dd HH:mm:ss')."""
    in_range = (F.col("stat_time") >= utc_timestamp(F.lit(start))) & \
               (F.col("stat_time") <= utc_timestamp(F.lit(end)))
    return (deltas.where(in_range).groupBy("tm_id", "tm_name")
            .agg(F.sum("amount").cast(AMOUNT).alias("amount")))


def top_brands(ranges: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best brands by amount, ties by tm_id then tm_name, numbered from 1."""
    ordered = [F.col("amount").desc(), F.col("tm_id").asc(), F.col("tm_name").asc()]
    top = ranges.orderBy(*ordered).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*ordered)).cast("int"))
            .select("rank", "tm_id", "tm_name", "amount"))


def brand_chart_series(top: DataFrame) -> DataFrame:
    """Chart points of a brand ranking: x = name, y = amount, series 1."""
    return top.select("rank", F.col("tm_name").alias("x"), F.col("amount").alias("y"),
                      F.lit(1).cast("int").alias("s"))


HOUR_METRICS = ("dau", "order_amount")


def today_vs_yesterday(metric: str, first_launch: DataFrame | None, wide: DataFrame | None,
                       day: str) -> DataFrame:
    """Hourly values of ``day`` and of the day before, side by side; null where a day lacks the hour.

    Both days come from one pass over the input.  An unknown metric is an error.
    """
    if metric == "dau":
        facts = first_launch.select(F.col("log_date").alias("date"), F.col("log_hour").alias("hour"),
                                    F.lit(1).alias("value"))
        value_type = "bigint"
    elif metric == "order_amount":
        facts = wide.select(F.col("create_date").alias("date"), F.col("create_hour").alias("hour"),
                            F.col("final_detail_amount").alias("value"))
        value_type = AMOUNT
    else:
        raise ValueError(f"unknown metric {metric!r}; expected one of {HOUR_METRICS}")
    before = F.date_sub(_day(day), 1)

    def total(date: Column) -> Column:
        return F.sum(F.when(F.col("date") == date, F.col("value"))).cast(value_type)

    return (facts.where(F.col("date").isin(_day(day), before)).groupBy("hour")
            .agg(total(_day(day)).alias("today"), total(before).alias("yesterday")))


def hour_series_filled(spark: SparkSession, side_by_side: DataFrame) -> DataFrame:
    """All 24 hours '00'..'23' of a day-over-day comparison, zeros where absent.

    The 24-row hour spine has a fixed size, so it is broadcast.
    """
    hours = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    joined = F.broadcast(hours).join(side_by_side, "hour", "left")
    today_type = side_by_side.schema["today"].dataType
    return joined.select("hour", F.coalesce("today", F.lit(0).cast(today_type)).alias("today"),
                         F.coalesce("yesterday", F.lit(0).cast(today_type)).alias("yesterday"))


def kpi_summary(dau: DataFrame, new_mid: DataFrame, amount: DataFrame) -> DataFrame:
    """Three labelled numbers of a day: active devices, new devices and order amount."""
    return (dau.select(F.lit("dau").alias("id"), F.lit("Active devices").alias("name"),
                       F.col("dau").cast(AMOUNT).alias("value"))
            .unionByName(new_mid.select(F.lit("new_mid").alias("id"), F.lit("New devices").alias("name"),
                                        F.col("new_mid").cast(AMOUNT).alias("value")))
            .unionByName(amount.select(F.lit("order_amount").alias("id"), F.lit("Order amount").alias("name"),
                                       F.col("order_amount").cast(AMOUNT).alias("value"))))


def province_sales(wide: DataFrame) -> DataFrame:
    """Units and paid amount per province, for the map view."""
    return (wide.groupBy("province_id", "province_name")
            .agg(F.sum("sku_num").cast("bigint").alias("units"),
                 F.sum("final_detail_amount").cast(AMOUNT).alias("amount")))
