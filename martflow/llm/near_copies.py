"""Near-copies by 64-bit fingerprints (SimHash).

Documents whose fingerprints differ in few bits are linked, and linked
documents form groups.  Candidate pairs share some blocks of bits, which no
linked pair can avoid.  Distances to fixed reference fingerprints then discard
pairs: two fingerprints whose distance to any reference differs by more than
the limit can't be within the limit of each other.  Survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import spread_join, unused_name, written

SHINGLE = 4
MAX_BITS = 4
SEED = 42
REFERENCES = np.random.default_rng(SEED).integers(0, 1 << 64, 16, np.uint64)
#: Groups of candidates beyond this size are cut into tiles, which separate tasks compare.
TILE_ROWS = 4096
SMALL_GROUP = 24


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """A bit is set if more than half of the shingles' hashes have it; a text without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Column of fingerprints as signed 64-bit integers.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer
    words than a shingle is one shingle.  Null counts as empty.
    """
    @F.arrow_udf("long")
    def make(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return make(text)


def _near(prints: np.ndarray, distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs (left, right) of positions are linked; each reference in turn discards pairs."""
    alive = np.arange(len(right))
    for column in distances.T:
        gap = column[left[alive]] - column[right[alive]]
        alive = alive[np.abs(gap) <= max_bits]
    return alive[np.bitwise_count(prints[left[alive]] ^ prints[right[alive]]) <= max_bits]


def _forest(prints: np.ndarray, distances: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect one large group as all its links do, found by visiting each fingerprint once."""
    waiting = np.arange(1, len(prints))
    found = [0]
    while len(waiting):
        if not found:
            found, waiting = [int(waiting[0])], waiting[1:]
        here = found.pop()
        near = _near(prints, distances, np.full(len(waiting), here), waiting, max_bits)
        for other in waiting[near].tolist():
            yield here, other
            found.append(other)
        waiting = np.delete(waiting, near)


def _linker(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros((0, 4), np.int64), np.zeros(0, np.uint64)
        ended = False
        while not ended:
            batch = next(batches, None)
            ended = batch is None
            if batch is not None:
                columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
                keys = np.concatenate([keys, np.stack(columns[:4], axis=1).astype(np.int64)])
                prints = np.concatenate([prints, columns[4].astype(np.int64).view(np.uint64)])
            edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
            bounds = np.concatenate([[0], edges, [len(keys)] if ended else []]).astype(np.int64)
            whole = bounds[-1]  # the last group may go on in the next batch
            sizes = np.diff(bounds)
            distances = np.bitwise_count(prints[:whole, None] ^ REFERENCES).astype(np.int8)
            group = np.repeat(np.where(sizes <= SMALL_GROUP, np.arange(len(sizes)), -1), sizes)
            links = [np.zeros((0, 2), np.uint64)]
            for step in range(1, int(min(SMALL_GROUP, max(sizes, default=0)))):
                left = np.flatnonzero((group[step:] == group[:-step]) & (group[step:] >= 0))
                left = left[_near(prints, distances, left, left + step, max_bits)]
                links.append(np.stack([prints[left], prints[left + step]], axis=1))
            for at in np.flatnonzero(sizes > SMALL_GROUP).tolist():
                a, b = bounds[at], bounds[at + 1]
                pairs = np.array(list(_forest(prints[a:b], distances[a:b], max_bits)), np.int64).reshape(-1, 2)
                links.append(prints[a:b][pairs])
            keys, prints = keys[whole:], prints[whole:]
            linked = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(linked[:, 0]), pa.array(linked[:, 1])], ["a", "b"])
    return link


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all pairs within ``max_bits`` would.

    ``prints`` has one column with each fingerprint once.  The 64 bits are cut
    into ``max_bits`` blocks and two or more others; every linked pair agrees in that many
    more blocks, so each choice of them is one key.  More blocks give longer keys
    for larger inputs, so that a key keeps few fingerprints; the result is the same.
    """
    column, rows = prints.columns[0], prints.count()
    blocks = next((b for b in range(max_bits + 2, 2 * max_bits) if rows / 2 ** (64 * (b - max_bits) / b) <= 16),
                  2 * max_bits)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - max_bits)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select(F.col(column).alias("print"), F.posexplode(F.array(
        *[F.col(column).bitwiseAND(F.lit(mask)) for mask in masks])).alias("choice", "part"))
    # A crowded key is cut into chunks, and each pair of chunks is a group of its own.
    crowded = keyed.groupBy("choice", "part").count().where(F.col("count") > TILE_ROWS) \
        .select("choice", "part", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    tiled = keyed.join(crowded, ["choice", "part"], "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))) \
        .withColumn("chunk", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))) \
        .select("choice", "part", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
                "print")
    group = ["choice", "part", "low", "high"]
    return tiled.repartition(*group).sortWithinPartitions(*group).mapInArrow(_linker(max_bits), "a long, b long") \
        .where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row (node, root) per node, the root being the smallest node.

    Large-star and small-star steps alternate.  They pull every node towards
    the smallest one of its component, and stop when nothing changes.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())

    before, now = None, state(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = spread_join(both.where("b > a"), least, "a", "b") \
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = spread_join(large, least, "a", "b").where("b > least").select("b", "least")
        edges = written(small.union(least.select("a", "least")).toDF("a", "b").distinct(), "edges")
        before, now = now, state(edges)
    roots = edges.select("a", "b")
    return roots.union(roots.select("b", "b").distinct()).toDF("node", "root")


def near_copy_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, fingerprint, component) per document.

    ``component`` is the smallest id that chains of links reach from the
    document, itself included.  Texts without words have the fingerprint 0 and
    are linked by it like any other.  A null id never names a group, unless all ids in it are null.
    """
    prints = written(documents.select(F.col(id_column).alias("id"), fingerprints(text_column, shingle)
                                      .alias("fingerprint")), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    nodes = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(nodes, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = written(rooted, "rooted-fingerprints")
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = spread_join(rooted, names, "root", "fingerprint").select("fingerprint", "component")
    return spread_join(prints, named, "fingerprint", "id") \
        .select(F.col("id").alias(id_column), "fingerprint", "component")


def one_of_each_group(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Every row is a document of its own, also if it shares its id or has none.  Of rows with equal ids in a group
    any one stays, and one without an id only if the whole group has none.
    """
    row, key = unused_name(documents, "row"), unused_name(documents, "key")
    numbered = written(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    keyed = numbered.withColumn(key, F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                                              F.col(row).alias("row")))
    kept = near_copy_groups(keyed, key, **options).where(F.col(f"{key}.row") == F.col("component.row")) \
        .select(F.col(f"{key}.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*documents.columns)
