"""Joins of many rows to a table with one row per key, where a few keys may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many of the most frequent keys are joined without a shuffle.  Any other key holds less than this part of the rows.
FREQUENT_KEYS = 128
#: A key with fewer rows than this fits a task however the rows are dealt.
LEAST_ROWS = 1000
SLOTS = 1 << 20


def _unused(taken: list[str], name: str) -> str:
    while name.lower() in {c.lower() for c in taken}:
        name = f"_{name}"
    return name


def frequent_keys(rows: DataFrame, key: str, keys: int = FREQUENT_KEYS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """The most frequent keys, found by counting: at most ``keys`` of them, each with ``least_rows`` rows or more."""
    number = _unused([key], "rows")
    counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(number))
    return counted.where(F.col(number) >= least_rows).orderBy(F.desc(number), key).limit(keys).select(key)


def join_by_key(rows: DataFrame, keyed: DataFrame, key: str, spread_by: str, how: str = "inner",
                keys: int = FREQUENT_KEYS, least_rows: int = LEAST_ROWS) -> DataFrame:
    """Join ``rows`` to ``keyed``, which has one row per key, so that no frequent key fills one task.

    The few keyed rows of the frequent keys are broadcast; their number is bounded whatever the data.  Rows that found
    their match this way are dealt by ``spread_by``, a column that tells them apart, and all others by the key.  Nothing
    is repeated, and without frequent keys this is a plain join.  ``how`` is ``"inner"`` or ``"left"``; a null key
    matches nothing.  The result has the columns of ``rows``, then those of ``keyed`` without the key.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot join {how!r}; expected 'inner' or 'left'")
    values = [c for c in keyed.columns if c != key]
    taken = rows.columns + keyed.columns
    early, late, slot = (_unused(taken, name) for name in ("early", "late", "slot"))
    packed = F.struct(F.lit(True).alias(_unused(values, "found")), *[F.col(f"`{c}`") for c in values])
    frequent = keyed.join(F.broadcast(frequent_keys(rows, key, keys, least_rows)), key, "left_semi")
    first = rows.join(F.broadcast(frequent.select(key, packed.alias(early))), key, "left")
    # A row that is matched already, or has no key, needs no partner: no keyed row has its slot.  The other slots follow
    # from the key, as a constant would be dropped from the join's keys and not deal any rows.
    done = F.col(early).isNotNull() | F.col(key).isNull()
    own = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    dealt = first.withColumn(slot, F.when(done, SLOTS + F.pmod(F.xxhash64(spread_by), F.lit(SLOTS))).otherwise(own))
    rest = keyed.select(key, own.alias(slot), packed.alias(late))
    match = F.coalesce(early, late)
    joined = dealt.join(rest, [key, slot], "left")
    if how == "inner":
        joined = joined.where(match.isNotNull())
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], *[match[c].alias(c) for c in values])
