"""Queries over the change feeds: unwrapping, filtering, routing and decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.json import lenient_long, member_json
from martflow.operators import cdc, decode, dimensions, orders
from martflow.plans import layers
from martflow.sources.topics import read_topics


def src_multi_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Both change feeds as one data set, each record tagged with its topic."""
    return read_topics(spark, [layers.topic_path(folder, layers.TRADE), layers.topic_path(folder, layers.CATALOG)])


def src_topic_demux(spark: SparkSession, folder: str) -> DataFrame:
    """Routed change rows, each labelled with the ``ods_<table>`` topic of its table."""
    wh = layers.Warehouse(spark, folder)
    return wh.routed_all.select("topic", "payload")


def cdc_canal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of each array envelope, unfiltered."""
    wh = layers.Warehouse(spark, folder)
    return cdc.array_envelope_rows(wh.records(layers.TRADE)).select(
        "table", "type", "pos", "payload", "partition", "offset")


def cdc_maxwell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per single-object change record that has data, unfiltered."""
    wh = layers.Warehouse(spark, folder)
    return cdc.object_record_rows(wh.records(layers.CATALOG)).select(
        "table", "type", "payload", "partition", "offset")


def cdc_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of the warehouse tables that are not deletes and carry a payload."""
    wh = layers.Warehouse(spark, folder)
    return cdc.cdc_filter(wh.changes_all).select("table", "op", "payload")


def cdc_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Routed change rows: order headers only as inserts."""
    wh = layers.Warehouse(spark, folder)
    return wh.routed_all.select("table", "op", "payload")


def routing_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Target topic and case-folded operation of every change row."""
    wh = layers.Warehouse(spark, folder)
    return wh.changes_all.select("table", "type", "op", (F.concat(F.lit("ods_"), "table")).alias("topic"))


def lenient_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The ``id`` member of every routed row as raw JSON text and as an integer when it is one."""
    wh = layers.Warehouse(spark, folder)
    r = wh.routed_all
    p = F.from_json("payload", "id string")
    return r.select("table", member_json(F.col("payload"), "id").alias("raw"),
                    lenient_long(p["id"]).alias("id"))


def order_info_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers, one per id."""
    wh = layers.Warehouse(spark, folder)
    return wh.headers.select(*decode.HEADER_COLUMNS)


def order_detail_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines, the latest version of each id."""
    wh = layers.Warehouse(spark, folder)
    return wh.lines.select(*decode.LINE_COLUMNS)


def order_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Date and two-digit hour cut out of each header's creation time."""
    wh = layers.Warehouse(spark, folder)
    return wh.headers.select("id", "create_time", "create_date", "create_hour")


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded header serialized back to compact JSON."""
    wh = layers.Warehouse(spark, folder)
    h = wh.headers.select(*decode.HEADER_COLUMNS)
    return h.select("id", F.to_json(F.struct(*decode.HEADER_COLUMNS),
                                    {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("json"))


def dim_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Routed dimension rows projected to ``(entity, id, name, parent_id)``."""
    wh = layers.Warehouse(spark, folder)
    return decode.dimension_projection(wh.catalog_routed)


def user_age_group(spark: SparkSession, folder: str, as_of: str = layers.DEFAULT_AS_OF) -> DataFrame:
    """Age band of every user at ``as_of``."""
    wh = layers.Warehouse(spark, folder)
    return dimensions.users(wh.dimensions, as_of).select("id", "birthday", "age_group")


def user_gender_name(spark: SparkSession, folder: str) -> DataFrame:
    """Gender label of every user."""
    wh = layers.Warehouse(spark, folder)
    return wh.users.select("id", "gender", "gender_name")


def sku_denormalize(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs with all three parents, with their names."""
    wh = layers.Warehouse(spark, folder)
    return wh.sku_view("inner").select(
        "id", "spu_id", "tm_id", "category3_id", "price", "sku_name", "spu_name", "tm_name", "category3_name")


def sku_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each SKU, with the period in which it held."""
    return dimensions.sku_versions(layers.Warehouse(spark, folder).catalog_routed)


def dim_key_prune(spark: SparkSession, folder: str) -> DataFrame:
    """SKU view rows that occur on at least one decoded order line."""
    wh = layers.Warehouse(spark, folder)
    view = wh.sku_view("left")
    return dimensions.restrict_to_keys(view, wh.lines, "id", "sku_id").select(
        "id", "sku_name", "tm_id", "tm_name")


def first_order_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first order by creation time, ties by id."""
    wh = layers.Warehouse(spark, folder)
    return orders.first_order_flags(wh.headers).select("id", "user_id", "is_first_order")


def user_status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A consumed-status row for every user with a first order."""
    wh = layers.Warehouse(spark, folder)
    return orders.user_status_rows(orders.first_order_flags(wh.headers))


def order_status_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its latest status and the time from creation to payment."""
    wh = layers.Warehouse(spark, folder)
    return orders.status_flow(wh.headers, wh.trade_changes)


def order_history_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Headers whose user had no order on an earlier day."""
    wh = layers.Warehouse(spark, folder)
    return orders.history_probe(wh.headers).select("id", "user_id", "is_new")


def order_with_province(spark: SparkSession, folder: str) -> DataFrame:
    """Headers with the province's name, area code and ISO code."""
    wh = layers.Warehouse(spark, folder)
    p = wh.provinces
    return orders.with_province(wh.headers, p).select(
        "id", "province_id", "province_name", "province_area_code", "province_iso_code")


def order_with_user(spark: SparkSession, folder: str, as_of: str = layers.DEFAULT_AS_OF) -> DataFrame:
    """Headers with the user's age band and gender label."""
    wh = layers.Warehouse(spark, folder)
    u = dimensions.users(wh.dimensions, as_of)
    return orders.with_user(wh.headers, u).select("id", "user_id", "user_age_group",
                                                                     "user_gender")


def detail_with_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with product family, brand and category."""
    wh = layers.Warehouse(spark, folder)
    return wh.enriched_lines.select(
        "id", "order_id", "sku_id", "sku_num", "order_price", "spu_id", "tm_id", "category3_id", "spu_name",
        "tm_name", "category3_name")


def order_window_join(spark: SparkSession, folder: str,
                      tolerance_seconds: int = layers.WINDOW_JOIN_SECONDS) -> DataFrame:
    """Header-line pairs whose arrivals are within the tolerance, with the closest arrival times."""
    wh = layers.Warehouse(spark, folder)
    return wh.arrival_matches(tolerance_seconds)


def order_buffered_join(spark: SparkSession, folder: str,
                        tolerance_seconds: int = layers.BUFFERED_JOIN_SECONDS) -> DataFrame:
    """Header-line pairs within the buffered join's reach; each line once."""
    wh = layers.Warehouse(spark, folder)
    return wh.arrival_matches(tolerance_seconds).select("order_id", "order_detail_id")


def unmatched_order_rows(spark: SparkSession, folder: str,
                         tolerance_seconds: int = layers.BUFFERED_JOIN_SECONDS) -> DataFrame:
    """Headers without a matched line and lines without a matched header."""
    wh = layers.Warehouse(spark, folder)
    matches = wh.arrival_matches(tolerance_seconds)
    return orders.unmatched(wh.headers, wh.lines, matches)


def order_wide_project(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched headers and lines merged into the wide shape, no time bound."""
    wh = layers.Warehouse(spark, folder)
    return orders.wide_project(wh.enriched_headers, wh.enriched_lines)


def line_share(spark: SparkSession, folder: str) -> DataFrame:
    """Gross amount and rounded proportional share of every line whose order has a header."""
    wh = layers.Warehouse(spark, folder)
    from martflow.operators.allocation import with_line_share
    from martflow.functions.money import from_cents
    h = wh.headers.select(F.col("id").alias("order_id"), "final_total_amount",
                                            "original_total_amount")
    ln = wh.lines.select(F.col("id").alias("order_detail_id"), "order_id",
                                           F.col("order_price").alias("sku_price"), "sku_num")
    shared = with_line_share(ln.join(h, "order_id"))
    return shared.select("order_detail_id", "order_id", from_cents(F.col("gross_cents"), "decimal(38,2)").alias("gross"),
                         from_cents(F.col("share_cents"), "decimal(38,2)").alias("share"))


def amount_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's paid total split over all its decoded lines, no time bound or dimension joins."""
    wh = layers.Warehouse(spark, folder)
    from martflow.operators.allocation import allocate
    h = wh.headers.select(F.col("id").alias("order_id"), "final_total_amount",
                                            "original_total_amount")
    ln = wh.lines.select(F.col("id").alias("order_detail_id"), "order_id",
                                           F.col("order_price").alias("sku_price"), "sku_num")
    return allocate(ln.join(h, "order_id")).select("order_detail_id", "order_id", "final_detail_amount")


def stream_sliding_window(spark: SparkSession, folder: str, length: str = "24 seconds",
                          slide: str = "3 seconds") -> DataFrame:
    """Every sliding window (epoch aligned, start inclusive) that covers each line's first arrival."""
    wh = layers.Warehouse(spark, folder)
    ids = wh.lines.select("id")
    first = decode.line_arrivals(wh.trade_arrivals).groupBy("id").agg(F.min("arrival").alias("arrival"))
    w = F.window("arrival", length, slide)
    return (first.join(ids, "id", "left_semi")
            .select(F.col("id").alias("order_detail_id"), w.start.alias("window_start"),
                    w.end.alias("window_end")))
