"""Order facts: first-order flags, enrichment, header-line matching and wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import lenient_long, utc_timestamp
from martflow.operators.cdc import CHANGE_ORDER
from martflow.operators.joins import join_by_key
from martflow.schemas import WIDE_COLUMNS

#: Status of an order that has been paid.
PAID = "1002"


def first_order_flags(headers: DataFrame) -> DataFrame:
    """``is_first_order`` true exactly for each user's header with the smallest (create_time, id).

    The first id per user is found by an aggregate (partial aggregation
    absorbs a user with very many orders) and joined back on the unique
    header id, so no join is keyed on a possibly hot user.
    """
    first_ids = (headers.groupBy("user_id")
                 .agg(F.min(F.struct("create_time", "id")).alias("_f"))
                 .select(F.col("_f.id").alias("id"), F.lit(True).alias("_first")))
    return (headers.join(first_ids, "id", "left")
            .withColumn("is_first_order", F.coalesce(F.col("_first"), F.lit(False))).drop("_first"))


def user_status_rows(flagged: DataFrame) -> DataFrame:
    """A consumed-status row ``(user_id, true)`` for every first order."""
    return flagged.where("is_first_order").select("user_id", F.lit(True).alias("is_consumed"))


def history_probe(headers: DataFrame) -> DataFrame:
    """``is_new`` when the user has no header on an earlier create_date; same-day headers are not history."""
    first_day = headers.groupBy("user_id").agg(F.min("create_date").alias("_first_date"))
    return (join_by_key(headers, first_day, "user_id", "id")
            .withColumn("is_new", F.col("create_date") == F.col("_first_date")).drop("_first_date"))


def with_province(headers: DataFrame, province: DataFrame, how: str = "inner") -> DataFrame:
    """Province name, area code and ISO code of each header; inner drops unknown provinces."""
    p = province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                        F.col("area_code").alias("province_area_code"),
                        F.col("iso_code").alias("province_iso_code"))
    return headers.join(p, "province_id", how)


def with_user(headers: DataFrame, user: DataFrame, how: str = "inner") -> DataFrame:
    """Age band and gender label of the ordering user; inner drops unknown users."""
    u = user.select(F.col("id").alias("user_id"), F.col("age_group").alias("user_age_group"),
                    F.col("gender_name").alias("user_gender"))
    return join_by_key(headers, u, "user_id", "id", how)


def with_sku(lines: DataFrame, sku: DataFrame, how: str = "inner") -> DataFrame:
    """Product family, brand and category ids and names of each line's SKU."""
    s = sku.select(F.col("id").alias("sku_id"), "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
                   "category3_name")
    return join_by_key(lines, s, "sku_id", "id", how)


def match_by_arrival(header_arrival: DataFrame, line_arrival: DataFrame, lines: DataFrame,
                     tolerance_seconds: int) -> DataFrame:
    """Lines whose order's header arrived within ``tolerance_seconds`` of the line, either order.

    Arrival sets hold every delivered copy; a pair matches when some copy of
    each is close enough (inclusive).  The join is an equi-join on order id
    with a range condition, and the result keeps the closest pair per line.
    """
    la = line_arrival.join(lines.select("id", "order_id"), "id").select(
        F.col("id").alias("order_detail_id"), "order_id", F.col("arrival").alias("line_arrival"))
    ha = header_arrival.select(F.col("id").alias("order_id"), F.col("arrival").alias("header_arrival"))
    gap = F.abs(F.unix_micros("line_arrival") - F.unix_micros("header_arrival"))
    pairs = la.join(ha, "order_id").where(gap <= tolerance_seconds * 1_000_000).withColumn("_gap", gap)
    best = F.min(F.struct("_gap", "header_arrival", "line_arrival"))
    return (pairs.groupBy("order_id", "order_detail_id").agg(best.alias("_b"))
            .select("order_id", "order_detail_id", "_b.header_arrival", "_b.line_arrival"))


def unmatched(headers: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    """Headers with no matched line and lines with no matched header."""
    h = (headers.select("id").join(matches.select(F.col("order_id").alias("id")), "id", "left_anti")
         .select(F.lit("header").alias("side"), "id", F.col("id").alias("order_id")))
    lo = (lines.select("id", "order_id")
          .join(matches.select(F.col("order_detail_id").alias("id")), "id", "left_anti")
          .select(F.lit("line").alias("side"), "id", "order_id"))
    return h.unionByName(lo)


def wide_project(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge header and line columns into the wide row shape.

    Header ``id`` becomes ``order_id``, line ``id`` becomes
    ``order_detail_id`` and ``order_price`` becomes ``sku_price``.
    """
    h = headers.select(
        F.col("id").alias("order_id"), "order_status", "create_time", "operate_time", "user_id", "province_id",
        "original_total_amount", "final_total_amount", "benefit_reduce_amount", "freight_fee", "create_date",
        "create_hour", "is_first_order", "province_name", "user_age_group", "user_gender")
    ln = lines.select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
        F.col("order_price").alias("sku_price"), "sku_num", "spu_id", "tm_id", "category3_id", "spu_name",
        "tm_name", "category3_name")
    return ln.join(h, "order_id").select(*[c for c in WIDE_COLUMNS if c != "final_detail_amount"])


def status_flow(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Latest status of each order, when it was first paid, and how long that took.

    ``changes`` are unfiltered change rows.  The latest change is the one that the source committed last, so an
    old change that is delivered again does not turn the status back.
    """
    p = F.from_json("payload", "id string, order_status string, operate_time string")
    states = (changes.where((F.col("table") == "order_info") & F.lower("type").isin("insert", "update"))
              .select(*CHANGE_ORDER, p.alias("p"))
              .select(*CHANGE_ORDER, lenient_long(F.col("p.id")).alias("id"), "p.order_status",
                      F.when(F.col("p.order_status") == PAID, utc_timestamp(F.col("p.operate_time"))).alias("paid_time"))
              .where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max(F.struct(*CHANGE_ORDER, "order_status")).alias("latest"),
                                 F.min("paid_time").alias("paid_time")))
    return (headers.select("id", "user_id", "final_total_amount", "create_time").join(states, "id", "left")
            .select("id", "user_id", "final_total_amount", "create_time", "latest.order_status", "paid_time",
                    (F.unix_seconds("paid_time") - F.unix_seconds("create_time")).alias("seconds_to_payment")))
