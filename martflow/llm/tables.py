"""Small table helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import fresh_path

SPREAD = 32


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    the table is computed once however often it is used.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def spread_join(rows: DataFrame, keyed: DataFrame, key: str, spread_by: str, how: str = "left",
                spread: int = SPREAD) -> DataFrame:
    """Join many rows to a table with one row per key, with hot keys dealt over several tasks.

    Each keyed row is repeated ``spread`` times, and each row of ``rows`` meets
    one of the repeats, chosen by the hash of ``spread_by``.  A key that holds a
    third of all rows therefore reaches ``spread`` tasks instead of one.  The
    keyed table may grow with the data, so it is never broadcast.
    """
    slot = unused_name(rows, "slot")
    left = rows.withColumn(slot, F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
    right = keyed.withColumn(slot, F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).hint("merge")
    return left.join(right, [key, slot], how).drop(slot)


def slices(texts: list[str | None], characters: int = 2_000_000) -> Iterator[list[str | None]]:
    """Cut a list of texts into runs of about so many characters; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text or "") > characters:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text or "")
    if run:
        yield run
