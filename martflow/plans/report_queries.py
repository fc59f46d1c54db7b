"""Revenue and activity reports over the wide order table and the launch table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import decode, dimensions, events, logs, metrics, orders, sales, search
from martflow.plans import layers
from martflow.plans.layers import DEFAULT_DAY
from martflow.session import fresh_path
from martflow.sinks.files import write_partitioned

RANGE_START = "2026-03-05 00:00:00"
RANGE_END = "2026-03-11 23:59:59"
SEARCH_KEYWORD = "lamp Black"


def order_amount_total(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                       measure: str = "final_detail_amount") -> DataFrame:
    """Paid amount of one day over the wide rows; each order counts once."""
    wh = layers.Warehouse(spark, folder)
    return metrics.order_amount_total(wh.wide_rows(), day, measure)


def order_amount_by_hour(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                         measure: str = "final_detail_amount") -> DataFrame:
    """Paid amount of one day by creation hour."""
    wh = layers.Warehouse(spark, folder)
    return metrics.order_amount_by_hour(wh.wide_rows(), day, measure)


def brand_amount_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated amount per brand in each 3-second window of creation time."""
    wh = layers.Warehouse(spark, folder)
    return metrics.brand_window_deltas(wh.wide_rows())


def brand_amount_range(spark: SparkSession, folder: str, start: str = RANGE_START,
                       end: str = RANGE_END) -> DataFrame:
    """Brand window deltas re-summed over an inclusive time range."""
    return metrics.brand_amount_range(brand_amount_per_batch(spark, folder), start, end)


def top_brands(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END,
               limit: int = 10) -> DataFrame:
    """The best brands by allocated revenue over a range."""
    return metrics.top_brands(brand_amount_range(spark, folder, start, end), limit)


def brand_chart_series(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END,
                       limit: int = 10) -> DataFrame:
    """The brand ranking as chart points."""
    return metrics.brand_chart_series(top_brands(spark, folder, start, end, limit))


def today_vs_yesterday(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                       metric: str = "order_amount") -> DataFrame:
    """An hourly metric of a day and of the day before, side by side."""
    wh = layers.Warehouse(spark, folder)
    first = wh.daily_first_launch if metric == "dau" else None
    wide = wh.wide_rows() if metric == "order_amount" else None
    return metrics.today_vs_yesterday(metric, first, wide, day)


def kpi_summary(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and paid amount of a day as three labelled numbers."""
    wh = layers.Warehouse(spark, folder)
    launch_rows = wh.launches
    return metrics.kpi_summary(metrics.dau_total(launch_rows, day),
                               metrics.new_devices(logs.first_day_per_device(launch_rows), day),
                               metrics.order_amount_total(wh.wide_rows(), day))


def _matches(spark: SparkSession, folder: str, day: str, keyword: str) -> DataFrame:
    wh = layers.Warehouse(spark, folder)
    return search.keyword_matches(wh.wide_rows(), day, keyword)


def sale_detail_search(spark: SparkSession, folder: str, day: str = DEFAULT_DAY, keyword: str = SEARCH_KEYWORD,
                       page: int = 2, size: int = 20) -> DataFrame:
    """One page of a day's order lines whose product name holds every keyword, with the total.

    The matches are stored once, and both the page and the total are read from there.
    """
    path = fresh_path(spark, "search")
    _matches(spark, folder, day, keyword).select(*search.DETAIL_COLUMNS).write.parquet(path)
    return search.sale_detail_page(spark.read.parquet(path), page, size)


def sale_share_by_gender(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                         keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Search matches by buyer gender, with shares."""
    return search.share_by(_matches(spark, folder, day, keyword), "user_gender")


def sale_share_by_age(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                      keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Search matches by buyer age band, with shares."""
    return search.share_by(_matches(spark, folder, day, keyword), "user_age_group")


def province_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and paid amount per province over the whole input."""
    wh = layers.Warehouse(spark, folder)
    return metrics.province_sales(wh.wide_rows())


def refund_adjusted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per province and brand, net of the orders that were cancelled later."""
    wh = layers.Warehouse(spark, folder)
    return sales.net_revenue(wh.wide_rows(), orders.status_flow(wh.headers, wh.trade_changes))


def order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines, total or payments do not add up."""
    wh = layers.Warehouse(spark, folder)
    return sales.order_audit(wh.headers, wh.lines, orders.status_flow(wh.headers, wh.trade_changes),
                             sales.payments(wh.trade_changes))


def sku_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Displays, views, cart adds, favourites, orders, units and paid amount per day and SKU."""
    wh = layers.Warehouse(spark, folder)
    records = logs.route_kind(wh.parsed_app_log).where("kind = 'event'")
    return sales.sku_stats(events.event_items(records), wh.wide_rows(), wh.sku_view())


def list_price_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines against the price and name that their SKU had when they were ordered."""
    wh = layers.Warehouse(spark, folder)
    return sales.list_price_at_sale(wh.lines, dimensions.sku_versions(wh.catalog_routed))


def user_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per registered user: orders, paid amount, favourite brand and activity."""
    wh = layers.Warehouse(spark, folder)
    return sales.user_profiles(wh.users, orders.status_flow(wh.headers, wh.trade_changes), wh.wide_rows(),
                               logs.timed_records(wh.parsed_app_log))


def device_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many devices of each first-launch day come back on each later day."""
    return metrics.device_retention(layers.Warehouse(spark, folder).launches)


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write records and change rows that cannot be parsed to a table of their own, with the reason."""
    wh = layers.Warehouse(spark, folder)
    parsed = wh.parsed_app_log
    bad_log = parsed.where(~F.col("is_object") | F.col("ts").isNull()).select(
        F.lit(layers.APP_LOG).alias("source"), "partition", "offset", F.col("value").alias("payload"),
        F.when(~F.col("is_object"), F.lit("not a JSON object")).otherwise(F.lit("ts is not an integer"))
        .alias("reason"))
    trade = wh.trade_routed
    bad_headers = decode.parse_headers(trade).where(F.col("reason").isNotNull()).select(
        F.lit(layers.TRADE).alias("source"), "partition", "offset", "payload",
        F.concat(F.lit("order_info: "), "reason").alias("reason"))
    bad_lines = decode.parse_lines(trade).where(F.col("reason").isNotNull()).select(
        F.lit(layers.TRADE).alias("source"), "partition", "offset", "payload",
        F.concat(F.lit("order_detail: "), "reason").alias("reason"))
    bad_dims = decode.dimension_rejects(wh.catalog_routed).select(
        F.lit(layers.CATALOG).alias("source"), "partition", "offset", "payload",
        F.concat(F.col("table"), F.lit(": unparsable id")).alias("reason"))
    rejects = reduce(DataFrame.unionByName, [bad_log, bad_headers, bad_lines, bad_dims])
    path = fresh_path(spark, "rejects")
    write_partitioned(rejects, path, ["source"])
    return spark.read.schema(rejects.schema).parquet(path).select(*rejects.columns)
