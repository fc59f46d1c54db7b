"""Queries over the raw app log: routing, flattening, daily active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import logs, metrics
from martflow.plans import layers
from martflow.plans.layers import DEFAULT_DAY
from martflow.schemas import COMMON_FIELDS
from martflow.sources.topics import read_topic_from


def src_topic(spark: SparkSession, folder: str, positions: dict[int, int] | None = None) -> DataFrame:
    """App log records at or after the saved position of their partition (earliest when none)."""
    return read_topic_from(spark, layers.topic_path(folder, layers.APP_LOG), positions)


def log_split(spark: SparkSession, folder: str) -> DataFrame:
    """Routable app log records labelled 'startup' or 'event', the record unchanged."""
    wh = layers.Warehouse(spark, folder)
    return logs.route_kind(wh.parsed_app_log).select("partition", "offset", "kind", "value")


def startup_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per launch record: common fields and ts; start dropped."""
    wh = layers.Warehouse(spark, folder)
    return wh.launches.select("partition", "offset", *COMMON_FIELDS, "ts")


def log_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date and two-digit hour of every JSON-object record with an integer ts."""
    wh = layers.Warehouse(spark, folder)
    return logs.timed_records(wh.parsed_app_log).select(
        "partition", "offset", "ts", "log_date", "log_hour")


def dau_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first launch of each device on each day."""
    wh = layers.Warehouse(spark, folder)
    return wh.daily_first_launch.select("log_date", "mid", "log_hour", "ts", "uid")


def dau_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices active on ``day``."""
    wh = layers.Warehouse(spark, folder)
    return metrics.dau_total(wh.launches, day)


def dau_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """A day's devices counted by the hour in which each was first seen."""
    wh = layers.Warehouse(spark, folder)
    return metrics.dau_by_hour(wh.daily_first_launch, day)


def dau_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active devices by download channel and app version."""
    wh = layers.Warehouse(spark, folder)
    return metrics.dau_by_channel(wh.daily_first_launch)


def new_devices(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices whose first launch ever falls on ``day``."""
    wh = layers.Warehouse(spark, folder)
    return metrics.new_devices(logs.first_day_per_device(wh.launches), day)


def hour_series_filled(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                       metric: str = "dau") -> DataFrame:
    """The day-over-day hourly comparison over all 24 hours, zeros where absent."""
    wh = layers.Warehouse(spark, folder)
    first = wh.daily_first_launch if metric == "dau" else None
    wide = wh.wide_rows() if metric == "order_amount" else None
    side = metrics.today_vs_yesterday(metric, first, wide, day)
    return metrics.hour_series_filled(spark, side)
