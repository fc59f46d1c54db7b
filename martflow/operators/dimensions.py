"""Dimension tables kept current by key, and the denormalized SKU view (DWD).

Every function takes ``resolved``: the winning change per (table, id), as
returned by :func:`resolve`, so one keyed aggregate over the catalog feed
serves all dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.json import lenient_decimal, lenient_long, utc_timestamp
from martflow.functions.labels import age_group, gender_name
from martflow.operators.cdc import latest_by_key
from martflow.operators.decode import dimension_rows, latest_dimension, resolved_dimensions

DEFAULT_AS_OF = "2026-03-16"


def resolve(routed: DataFrame) -> DataFrame:
    """Latest routed change per (table, id) of every dimension table."""
    return resolved_dimensions(routed)


def provinces(resolved: DataFrame) -> DataFrame:
    """Latest province per id: name, area code and ISO code as stored."""
    return latest_dimension(resolved, "base_province").select(
        "id", F.col("p.name").alias("name"), F.col("p.area_code").alias("area_code"),
        F.col("p.iso_code").alias("iso_code"))


def users(resolved: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest user per id with age band at ``as_of`` and gender label."""
    latest = latest_dimension(resolved, "user_info")
    birthday = F.try_to_date(F.col("p.birthday"), "yyyy-MM-dd")
    return latest.select(
        "id", F.col("p.user_level").alias("user_level"), F.col("p.gender").alias("gender"),
        birthday.alias("birthday"), age_group(birthday, as_of).alias("age_group"),
        gender_name(F.col("p.gender")).alias("gender_name"))


def skus(resolved: DataFrame) -> DataFrame:
    """Latest SKU per id without parent names: the maintained SKU table."""
    return latest_dimension(resolved, "sku_info").select(
        "id", lenient_long(F.col("p.spu_id")).alias("spu_id"), lenient_long(F.col("p.tm_id")).alias("tm_id"),
        lenient_long(F.col("p.category3_id")).alias("category3_id"),
        lenient_decimal(F.col("p.price")).alias("price"), F.col("p.sku_name").alias("sku_name"),
        utc_timestamp(F.col("p.create_time")).alias("create_time"))


def spus(resolved: DataFrame) -> DataFrame:
    return latest_dimension(resolved, "spu_info").select(F.col("id").alias("spu_id"),
                                                       F.col("p.spu_name").alias("spu_name"))


def trademarks(resolved: DataFrame) -> DataFrame:
    """Latest brand per id; the brand id is used as ``tm_id`` downstream."""
    return latest_dimension(resolved, "base_trademark").select(F.col("id").alias("tm_id"),
                                                             F.col("p.tm_name").alias("tm_name"))


def categories3(resolved: DataFrame) -> DataFrame:
    return latest_dimension(resolved, "base_category3").select(
        F.col("id").alias("category3_id"), F.col("p.name").alias("category3_name"),
        lenient_long(F.col("p.category2_id")).alias("category2_id"))


def denormalize_skus(sku: DataFrame, spu: DataFrame, tm: DataFrame, cat3: DataFrame,
                     how: str = "left") -> DataFrame:
    """Attach product family, brand and category names to each SKU.

    ``how="left"`` keeps a SKU whose parent is missing (null name), the view
    that order lines are enriched with; ``how="inner"`` keeps complete SKUs.
    The parents are tiny fixed catalogs, so AQE turns these joins into
    broadcasts from their measured size.
    """
    return (sku.join(spu, "spu_id", how).join(tm, "tm_id", how)
            .join(cat3.select("category3_id", "category3_name"), "category3_id", how)
            .select("id", "spu_id", "tm_id", "category3_id", "price", "sku_name", "create_time",
                    "spu_name", "tm_name", "category3_name"))


def sku_view(resolved: DataFrame, how: str = "left") -> DataFrame:
    """The denormalized SKU dimension derived from the latest rows of all four tables."""
    return denormalize_skus(skus(resolved), spus(resolved), trademarks(resolved), categories3(resolved), how)


def restrict_to_keys(dim: DataFrame, facts: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Dimension rows whose key occurs in the facts, each once (a semi join, nothing collected)."""
    keys = facts.select(F.col(fact_key).alias(dim_key))
    return dim.join(keys, dim_key, "left_semi")


VERSION_COLUMNS = ["price", "sku_name", "spu_id", "tm_id", "category3_id"]


def sku_versions(routed: DataFrame) -> DataFrame:
    """Every version of each SKU with the period in which it held: ``valid_from`` up to, not including, ``valid_to``.

    Changes take their place by source time, however late they arrive; of several at one time the last in the feed
    counts.  A change that alters none of ``VERSION_COLUMNS`` starts no version.  The last version has no end.
    """
    rows = dimension_rows(routed, "sku_info").where(F.col("id").isNotNull() & F.col("source_ms").isNotNull())
    changes = latest_by_key(rows.select(
        "id", "source_ms", "partition", "offset", "pos", lenient_decimal(F.col("p.price")).alias("price"),
        F.col("p.sku_name").alias("sku_name"), lenient_long(F.col("p.spu_id")).alias("spu_id"),
        lenient_long(F.col("p.tm_id")).alias("tm_id"), lenient_long(F.col("p.category3_id")).alias("category3_id")),
        ["id", "source_ms"], ["partition", "offset", "pos"])
    in_time = Window.partitionBy("id").orderBy("source_ms")
    values = F.struct(*VERSION_COLUMNS)
    new = ~F.lag(values).over(in_time).eqNullSafe(values)
    versions = changes.withColumn("new", new).where("new").withColumn("valid_from", F.timestamp_millis("source_ms"))
    valid_to = F.lead("valid_from").over(in_time)
    return versions.select("id", "valid_from", valid_to.alias("valid_to"), *VERSION_COLUMNS,
                           valid_to.isNull().alias("is_current"))
