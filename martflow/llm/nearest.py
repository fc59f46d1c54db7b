"""Exact nearest neighbours by inner product, as a join of blocks of two matrices.

A tile of 8-bit products gives every inner product within a known error.  Only
candidates that can still reach a query's best ``k`` are computed again in
double precision, and the best of all tiles are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 4096
RESULT = "query_id bigint, vec_id bigint, score double"


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as 8-bit whole numbers (held in floats, whose products stay exact), their scale, and their absolute sum."""
    scale = np.maximum(np.abs(vectors).max(1, initial=0) / 127, np.finfo(np.float64).tiny)
    whole = np.rint(vectors / scale[:, None])
    return whole.astype(np.float32), scale, np.abs(vectors).sum(1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows.  Where parts of a sum overflow, it is taken again of rows scaled by powers of two."""
    with np.errstate(over="ignore", invalid="ignore"):
        out = (left * right).sum(1)
        lost = np.flatnonzero(~np.isfinite(out))
        if len(lost):
            powers = [np.frexp(np.abs(rows[lost]).max(1))[1] for rows in (left, right)]
            scaled = [np.ldexp(rows[lost], -power[:, None]) for rows, power in zip((left, right), powers)]
            out[lost] = np.ldexp((scaled[0] * scaled[1]).sum(1), sum(powers))
    return out


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[int, int, float]]:
    """The best ``k`` rows of one tile for each query, best first, ties to the smaller id."""
    left, left_scale, left_sum = quantised(queries)
    right, right_scale, right_sum = quantised(vectors)
    out = []
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        with np.errstate(over="ignore", invalid="ignore"):
            rough = (left[part] @ right.T).astype(np.float64) * left_scale[part, None] * right_scale
            # Each component is off by half a step at most, on either side.
            error = (left_sum[part, None] * right_scale + right_sum * left_scale[part, None]
                     + left_scale[part, None] * right_scale * queries.shape[1] / 2) / 2 * (1 + 1e-9) + 1e-300
            low, high = rough - error, rough + error
        # Bounds that overflow say nothing, so such pairs are computed exactly.
        unbounded = ~(np.isfinite(low) & np.isfinite(high))
        own = query_ids[part, None] == ids
        low[own | unbounded], high[unbounded] = -np.inf, np.inf
        floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        rows, columns = np.nonzero((high >= floor[:, None]) & ~own)
        exact = np.empty(len(rows))
        for at in range(0, len(rows), 1 << 16):
            some = slice(at, at + (1 << 16))
            exact[some] = products(queries[start + rows[some]], vectors[columns[some]])
        for row, low_at, high_at in zip(range(len(low)), np.searchsorted(rows, np.arange(len(low))),
                                        np.searchsorted(rows, np.arange(len(low)), "right")):
            pairs = zip((-exact[low_at:high_at]).tolist(), ids[columns[low_at:high_at]].tolist())
            out += [(int(query_ids[start + row]), other, -score) for score, other in heapq.nsmallest(k, pairs)]
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", query_block: int = QUERY_BLOCK,
            candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: (query_id, rank, id, score).

    Scores are double-precision products of the original vectors; ties go to
    the smaller id, and a query never finds its own id.  A product beyond the range of doubles is infinite.  Vectors that are null,
    empty or zero, or hold a null or non-finite component, take no part, nor do rows with a null id.
    Vectors are compared with those of their own length.  A query with fewer
    candidates than ``k`` gets them all, and one without any gets no row.  Ids are expected once per row;
    repeated ones are separate candidates.
    """
    def clean(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_column).cast("long").alias("id"),
                         F.col(vector_column).cast("array<double>").alias("vector")) \
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)) \
            .withColumn("length", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    row_blocks = max(1, -(-rows.count() // candidate_block))
    query_blocks = max(1, -(-asked.count() // query_block))

    def block(count: int, name: str):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    def every(count: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    keys = ["length", "query_block", "row_block"]
    left = asked.select("*", block(query_blocks, "query_block"), every(row_blocks, "row_block")).groupBy(*keys)
    right = rows.select("*", block(row_blocks, "row_block"), every(query_blocks, "query_block")).groupBy(*keys)

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if some.empty or others.empty:
            return pd.DataFrame(columns=names).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        others = others.sort_values("id")
        found = np.stack(others["vector"].to_list())
        # Of equal vectors only the smallest ids can be among the best, one more than k as a query skips its own.
        copies = others.groupby([v.tobytes() for v in found]).cumcount().to_numpy() <= k
        return pd.DataFrame(tile_neighbours(some["id"].to_numpy(), np.stack(some["vector"].to_list()),
                                            others["id"].to_numpy()[copies], found[copies], k), columns=names)

    best = left.cogroup(right).applyInPandas(compare, RESULT)
    order = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    return best.groupBy("query_id").agg(F.slice(order, 1, k).alias("best")) \
        .select("query_id", F.posexplode("best").alias("position", "found")) \
        .select("query_id", (F.col("position") + 1).cast("int").alias("rank"),
                F.col("found.vec_id").alias(id_column), (-F.col("found.far")).alias("score"))
