"""Shared builders of the warehouse layers over a folder of landed topics.

A :class:`Warehouse` is built once per query: it reads each topic once (with
its declared schema, so no footer inference) and builds each layer once, so
every branch of a query plan shares the same DataFrame objects instead of
re-deriving and re-analysing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import cdc, decode, dimensions, logs, orders
from martflow.operators.allocation import allocate
from martflow.sources.topics import read_topic

APP_LOG = "app_log"
TRADE = "trade_binlog"
CATALOG = "catalog_binlog"

DEFAULT_DAY = "2026-03-09"
DEFAULT_AS_OF = dimensions.DEFAULT_AS_OF
WINDOW_JOIN_SECONDS = 21
BUFFERED_JOIN_SECONDS = 600


def topic_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Warehouse:
    """Lazily built layers (ODS, DWD, DWS) of one folder of landed topics."""

    def __init__(self, spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self._records: dict[str, DataFrame] = {}
        self._wide: dict[int | None, DataFrame] = {}
        self._matches: dict[int, DataFrame] = {}

    # ODS ---------------------------------------------------------------------------------------------------
    def records(self, name: str) -> DataFrame:
        if name not in self._records:
            self._records[name] = read_topic(self.spark, topic_path(self.folder, name))
        return self._records[name]

    @cached_property
    def parsed_app_log(self) -> DataFrame:
        return logs.parse_app_log(self.records(APP_LOG))

    @cached_property
    def launches(self) -> DataFrame:
        return logs.launches(self.parsed_app_log)

    @cached_property
    def daily_first_launch(self) -> DataFrame:
        return logs.daily_first_launch(self.launches)

    @cached_property
    def trade_changes(self) -> DataFrame:
        return cdc.array_envelope_rows(self.records(TRADE))

    @cached_property
    def catalog_changes(self) -> DataFrame:
        return cdc.object_record_rows(self.records(CATALOG))

    @cached_property
    def changes_all(self) -> DataFrame:
        """Unfiltered change rows of both feeds."""
        return self.trade_changes.unionByName(self.catalog_changes)

    @cached_property
    def trade_routed(self) -> DataFrame:
        return cdc.routed(self.trade_changes)

    @cached_property
    def catalog_routed(self) -> DataFrame:
        return cdc.routed(self.catalog_changes)

    @cached_property
    def routed_all(self) -> DataFrame:
        """Kept change rows of both feeds with their ``ods_<table>`` topic."""
        return self.trade_routed.unionByName(self.catalog_routed)

    # DWD ---------------------------------------------------------------------------------------------------
    @cached_property
    def parsed_trade(self) -> DataFrame:
        return decode.parse_trade(self.trade_routed)

    @cached_property
    def resolved_trade(self) -> DataFrame:
        return decode.resolved_trade(self.parsed_trade)

    @cached_property
    def trade_arrivals(self) -> DataFrame:
        return decode.arrivals_of(self.parsed_trade)

    @cached_property
    def headers(self) -> DataFrame:
        return decode.headers_of(self.resolved_trade)

    @cached_property
    def lines(self) -> DataFrame:
        return decode.lines_of(self.resolved_trade)

    @cached_property
    def dimensions(self) -> DataFrame:
        """The winning change per (table, id) of all dimension tables."""
        return dimensions.resolve(self.catalog_routed)

    @cached_property
    def provinces(self) -> DataFrame:
        """Provinces are few, so they are resolved apart from the large dimensions and can be broadcast."""
        return dimensions.provinces(dimensions.resolve(self.catalog_routed.where(F.col("table") == "base_province")))

    @cached_property
    def users(self) -> DataFrame:
        return dimensions.users(self.dimensions, self.as_of)

    def sku_view(self, how: str = "left") -> DataFrame:
        return dimensions.sku_view(self.dimensions, how)

    @cached_property
    def first_order_flags(self) -> DataFrame:
        return orders.first_order_flags(self.headers)

    @cached_property
    def enriched_headers(self) -> DataFrame:
        """Decoded headers with first-order flag (before any join), province and user attributes."""
        return orders.with_user(orders.with_province(self.first_order_flags, self.provinces), self.users)

    @cached_property
    def enriched_lines(self) -> DataFrame:
        """Decoded lines with SKU product family, brand and category; unknown SKUs dropped."""
        return orders.with_sku(self.lines, self.sku_view("left"))

    # DWS ---------------------------------------------------------------------------------------------------
    def arrival_matches(self, tolerance_seconds: int, line_rows: DataFrame | None = None) -> DataFrame:
        ha, la = decode.header_arrivals(self.trade_arrivals), decode.line_arrivals(self.trade_arrivals)
        if line_rows is not None:
            return orders.match_by_arrival(ha, la, line_rows, tolerance_seconds)
        if tolerance_seconds not in self._matches:
            self._matches[tolerance_seconds] = orders.match_by_arrival(ha, la, self.lines, tolerance_seconds)
        return self._matches[tolerance_seconds]

    def wide_rows(self, tolerance_seconds: int | None = WINDOW_JOIN_SECONDS) -> DataFrame:
        """Allocated wide rows: enriched headers joined to enriched lines that arrived close enough.

        ``tolerance_seconds=None`` joins with no time bound.
        """
        if tolerance_seconds not in self._wide:
            ln = self.enriched_lines
            if tolerance_seconds is not None:
                matched = self.arrival_matches(tolerance_seconds)
                ln = ln.join(matched.select(F.col("order_detail_id").alias("id")), "id", "left_semi")
            self._wide[tolerance_seconds] = allocate(orders.wide_project(self.enriched_headers, ln))
        return self._wide[tolerance_seconds]
