"""Typed decoding of routed change rows: order headers, order lines, dimensions.

Every leaf is parsed as text and validated, so quoted numbers are accepted
and malformed values mark the row as rejected instead of failing the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import lenient_decimal, lenient_long
from martflow.functions.json import utc_timestamp
from martflow.functions.time import date_from_text, hour_from_text
from martflow.operators.cdc import CHANGE_ORDER
from martflow.schemas import (CATEGORY3_DDL, PROVINCE_DDL, SKU_DDL, SPU_DDL, TRADEMARK_DDL,
                              USER_INFO_DDL)

SOURCE_COLUMNS = ["partition", "offset", "pos", "source_ms", "timestamp"]

HEADER_COLUMNS = ["id", "user_id", "province_id", "order_status", "final_total_amount", "benefit_reduce_amount",
                  "original_total_amount", "freight_fee", "expire_time", "create_time", "operate_time"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_num", "order_price", "sku_name", "create_time"]


def _reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first required field that failed to parse, or null when all parsed."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(f"unparsable {name}")).otherwise(expr)
    return expr


TRADE_DDL = ("id string, user_id string, province_id string, order_status string, final_total_amount string, "
             "benefit_reduce_amount string, original_total_amount string, feight_fee string, expire_time string, "
             "create_time string, operate_time string, order_id string, sku_id string, sku_name string, "
             "order_price string, sku_num string")
HEADER_REQUIRED = ["id", "user_id", "province_id", "final_total_amount", "benefit_reduce_amount",
                   "original_total_amount", "freight_fee", "create_time"]
LINE_REQUIRED = ["id", "order_id", "sku_id", "sku_num", "order_price"]


def parse_trade(routed: DataFrame) -> DataFrame:
    """Routed order headers and lines parsed in one pass, typed, with ``reason`` for malformed rows.

    Both tables share one string schema, so each payload is parsed once; a
    header fills the header columns and a line the line columns.
    """
    p = F.from_json("payload", TRADE_DDL)
    rows = routed.where(F.col("table").isin("order_info", "order_detail")).select(
        "table", *SOURCE_COLUMNS, "payload", p.alias("p"))
    typed = rows.select(
        "table", *SOURCE_COLUMNS, "payload",
        lenient_long(F.col("p.id")).alias("id"),
        lenient_long(F.col("p.user_id")).alias("user_id"),
        lenient_long(F.col("p.province_id")).alias("province_id"),
        F.col("p.order_status").alias("order_status"),
        lenient_decimal(F.col("p.final_total_amount")).alias("final_total_amount"),
        lenient_decimal(F.col("p.benefit_reduce_amount")).alias("benefit_reduce_amount"),
        lenient_decimal(F.col("p.original_total_amount")).alias("original_total_amount"),
        lenient_decimal(F.col("p.feight_fee")).alias("freight_fee"),
        utc_timestamp(F.col("p.expire_time")).alias("expire_time"),
        utc_timestamp(F.col("p.create_time")).alias("create_time"),
        utc_timestamp(F.col("p.operate_time")).alias("operate_time"),
        date_from_text(F.col("p.create_time")).alias("create_date"),
        hour_from_text(F.col("p.create_time")).alias("create_hour"),
        lenient_long(F.col("p.order_id")).alias("order_id"),
        lenient_long(F.col("p.sku_id")).alias("sku_id"),
        lenient_long(F.col("p.sku_num")).alias("sku_num"),
        lenient_decimal(F.col("p.order_price")).alias("order_price"),
        F.col("p.sku_name").alias("sku_name"),
    )
    header_reason = _reason([(c, F.col(c).isNotNull()) for c in HEADER_REQUIRED])
    line_reason = _reason([(c, F.col(c).isNotNull()) for c in LINE_REQUIRED])
    return typed.withColumn("reason", F.when(F.col("table") == "order_info", header_reason).otherwise(line_reason))


def _eligible() -> Column:
    """Rows that compete for their key: decodable headers, and lines with a readable id."""
    return (((F.col("table") == "order_info") & F.col("reason").isNull())
            | ((F.col("table") == "order_detail") & F.col("id").isNotNull()))


def _latest_per_table(rows: DataFrame, key: str, tables: dict[str, Column], order: list[str]) -> DataFrame:
    """One row per ``key`` holding, per table, the winning row of that table as a struct column.

    A single aggregate serves every table: each reader filters on its own
    struct column, which is an aggregate output, so the shared shuffle is not
    split per table and Spark computes it once.
    """
    rest = [c for c in rows.columns if c not in (key,) and c not in order]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(f"`{c}`") for c in rest])
    return rows.groupBy(key).agg(*[F.max(F.when(cond, ordered)).alias(name) for name, cond in tables.items()])


def resolved_trade(parsed: DataFrame) -> DataFrame:
    """The winning version of every header and line of ``parse_trade`` output, in one keyed aggregate.

    Headers compete among decodable rows; lines among rows with a readable id
    (a line whose latest version is malformed is then dropped).
    """
    rows = parsed.where(_eligible()).drop("payload")
    return _latest_per_table(rows, "id", {"order_info": F.col("table") == "order_info",
                                          "order_detail": F.col("table") == "order_detail"}, CHANGE_ORDER)


def headers_of(resolved: DataFrame) -> DataFrame:
    """One decoded header per id from ``resolved_trade`` output."""
    h = resolved.where(F.col("order_info").isNotNull()).select("id", "order_info.*")
    return h.select(*HEADER_COLUMNS, "create_date", "create_hour", *SOURCE_COLUMNS)


def lines_of(resolved: DataFrame) -> DataFrame:
    """The latest well-formed version of each line from ``resolved_trade`` output."""
    ln = resolved.where(F.col("order_detail").isNotNull()).select("id", "order_detail.*")
    return ln.where(F.col("reason").isNull()).select(*LINE_COLUMNS, *SOURCE_COLUMNS)


def arrivals_of(parsed: DataFrame) -> DataFrame:
    """Arrival time of every delivered copy of every header and line: ``(table, id, arrival)``."""
    return parsed.where(_eligible()).select("table", "id", F.col("timestamp").alias("arrival")).distinct()


def parse_headers(routed: DataFrame) -> DataFrame:
    """Every routed order header, typed, with ``reason`` set when a required field fails."""
    return parse_trade(routed).where(F.col("table") == "order_info").select(
        *SOURCE_COLUMNS, "payload", *HEADER_COLUMNS, "create_date", "create_hour", "reason")


def parse_lines(routed: DataFrame) -> DataFrame:
    """Every routed order line, typed, with ``reason`` set when a required field fails."""
    return parse_trade(routed).where(F.col("table") == "order_detail").select(
        *SOURCE_COLUMNS, "payload", *LINE_COLUMNS, "reason")


def order_headers(routed: DataFrame) -> DataFrame:
    """One decoded header per id; redelivered copies count once, rejected rows are excluded."""
    return headers_of(resolved_trade(parse_trade(routed)))


def order_lines(routed: DataFrame) -> DataFrame:
    """The latest kept version of each order line; a line whose latest version is malformed is excluded."""
    return lines_of(resolved_trade(parse_trade(routed)))


def header_arrivals(arrivals: DataFrame) -> DataFrame:
    """``(id, arrival)`` of every delivered copy of every decodable header."""
    return arrivals.where(F.col("table") == "order_info").select("id", "arrival")


def line_arrivals(arrivals: DataFrame) -> DataFrame:
    """``(id, arrival)`` of every delivered record that carries a line id."""
    return arrivals.where(F.col("table") == "order_detail").select("id", "arrival")


# Name and parent columns per dimension, for the generic projection.
DIMENSION_SPECS = {
    "user_info": (USER_INFO_DDL, None, None),
    "sku_info": (SKU_DDL, "sku_name", "spu_id"),
    "spu_info": (SPU_DDL, "spu_name", None),
    "base_category3": (CATEGORY3_DDL, "name", "category2_id"),
    "base_province": (PROVINCE_DDL, "name", None),
    "base_trademark": (TRADEMARK_DDL, "tm_name", None),
}


def dimension_projection(routed: DataFrame) -> DataFrame:
    """Every routed dimension row as ``(entity, id, name, parent_id)``, repeats included."""
    parts = []
    for table, (ddl, name, parent) in DIMENSION_SPECS.items():
        p = F.from_json("payload", ddl)
        rows = routed.where(F.col("table") == table).select(p.alias("p"))
        parts.append(rows.select(
            F.lit(table).alias("entity"), lenient_long(F.col("p.id")).alias("id"),
            (F.col(f"p.{name}") if name else F.lit(None).cast("string")).alias("name"),
            (lenient_long(F.col(f"p.{parent}")) if parent else F.lit(None).cast("bigint")).alias("parent_id")))
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull())


def dimension_rows(routed: DataFrame, table: str) -> DataFrame:
    """Routed rows of one dimension with the parsed payload ``p`` and a typed ``id``."""
    ddl = DIMENSION_SPECS[table][0]
    return (routed.where(F.col("table") == table)
            .select(*SOURCE_COLUMNS, "payload", F.from_json("payload", ddl).alias("p"))
            .withColumn("id", lenient_long(F.col("p.id"))))


def resolved_dimensions(routed: DataFrame) -> DataFrame:
    """The winning change of every key of every dimension, in one keyed aggregate.

    One row per id with a struct column per dimension table, so all six
    dimensions read one shuffle of the catalog feed.
    """
    rows = (routed.where(F.col("table").isin(list(DIMENSION_SPECS)))
            .select("table", "payload", *SOURCE_COLUMNS,
                    lenient_long(F.from_json("payload", "id string")["id"]).alias("id"))
            .where(F.col("id").isNotNull()))
    return _latest_per_table(rows, "id", {t: F.col("table") == t for t in DIMENSION_SPECS}, CHANGE_ORDER)


def latest_dimension(resolved: DataFrame, table: str) -> DataFrame:
    """One dimension's rows of ``resolved_dimensions`` output, payload parsed as ``p``."""
    ddl = DIMENSION_SPECS[table][0]
    rows = resolved.where(F.col(table).isNotNull()).select("id", f"{table}.*")
    return rows.select("id", *SOURCE_COLUMNS, "payload", F.from_json("payload", ddl).alias("p"))


def dimension_rejects(routed: DataFrame) -> DataFrame:
    """Routed dimension rows whose id does not parse."""
    parts = [dimension_rows(routed, t).where(F.col("id").isNull())
             .select(F.lit(t).alias("table"), "partition", "offset", "payload") for t in DIMENSION_SPECS]
    return reduce(DataFrame.unionByName, parts)
