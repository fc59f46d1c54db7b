"""Sale detail search over the wide table: keyword match, paging and shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAIL_COLUMNS = ["order_detail_id", "order_id", "create_time", "user_id", "sku_id", "sku_name", "sku_num",
                  "final_detail_amount", "user_gender", "user_age_group"]


def keyword_matches(wide: DataFrame, day: str, keyword: str) -> DataFrame:
    """Rows of ``day`` whose product name holds every white-space separated token, ignoring case."""
    tokens = [t.lower() for t in keyword.split() if t]
    name = F.lower(F.col("sku_name"))
    cond = reduce(lambda a, b: a & b, [F.contains(name, F.lit(t)) for t in tokens], F.lit(True))
    return wide.where((F.col("create_date") == F.to_date(F.lit(day))) & F.coalesce(cond, F.lit(False)))


def sale_detail_page(matches: DataFrame, page: int, size: int) -> DataFrame:
    """Page ``page`` (from 1) of the matches ordered by create_time then id, with the total count.

    The page is a bounded top-k (offset + limit); the total is a scalar
    subquery, so no row-level window over all matches is needed.
    """
    total = matches.select(F.count(F.lit(1))).scalar()
    ordered = matches.orderBy("create_time", "order_detail_id")
    return (ordered.offset((page - 1) * size).limit(size)
            .select(*DETAIL_COLUMNS, total.cast("bigint").alias("total")))


def share_by(matches: DataFrame, column: str) -> DataFrame:
    """Match count per value of ``column`` (null is its own group) and its share of all matches.

    The grouped result has one row per label, so the total is a window over
    that small result.
    """
    counts = matches.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy()))
