"""Ranked search of many queries at once, over an index that is split by terms.

Terms are dealt to a few owners, the rarest ones to the first.  A bundle holds the queries' partial scores for one block
of documents.  It passes the owners one after another, and each adds what its terms contribute.  Many bundles are under
way at the same time.  On its way a bundle drops documents that all later terms together can't lift into the best ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.tables import written

TOP = 20
OWNERS = 4
BLOCK_CHARACTERS = 16_000_000
#: Queries with more text than this are searched in several passes, so that their terms fit the memory of a task.
QUERY_CHARACTERS = 20_000_000
#: Everything in ASCII but letters and digits ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order; only A-Z are lower-cased, and null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _indexer(vocabulary: dict[bytes, int]):
    """Rows (id, text) become blocks of postings, which are sorted by term and then by id."""
    def block(ids: pa.Array, texts: pa.Array) -> tuple:
        order = pc.sort_indices(ids)
        ids, numbers, lengths = ids.take(order), [np.zeros(0, np.int64)], []
        for at, text in enumerate(texts.take(order)):
            words = terms(text.as_py())
            lengths.append(len(words))
            found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            numbers.append((found[found >= 0] << 32) | at)
        postings, counts = np.unique(np.concatenate(numbers), return_counts=True)
        held, holders = np.unique(postings >> 32, return_counts=True)
        return (ids, np.array(lengths, np.int64), held.astype(np.int32), holders.astype(np.int32),
                (postings & 0xFFFFFFFF).astype(np.int32), counts.astype(np.int32))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_CHARACTERS)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if end == start:
                    continue
                ids, lengths, *arrays = block(*(c.slice(start, end - start) for c in batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                     pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]),
                     pa.array([lengths.tobytes()], pa.binary()), pa.array([arrays[0]], pa.list_(pa.int32())),
                     pa.array([arrays[1]], pa.list_(pa.int32())), pa.array([arrays[2].tobytes()], pa.binary()),
                     pa.array([arrays[3].tobytes()], pa.binary())],
                    ["ids", "texts", "words", "lengths", "terms", "holders", "places", "counts"])
    return index


class Owner:
    """What one owner adds: the weighted terms of each query, and how much later owners can still add to its scores."""

    def __init__(self, queries: list[dict[int, int]], later: list[int], texts: int, words: int, top: int, last: bool):
        self.queries, self.later, self.texts, self.words = queries, later, texts, words
        self.top, self.last = top, last
        self.owned = np.array(sorted({t for q in queries for t in q}), np.int32)

    def select(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the postings of the owned terms, block by block."""
        for batch in batches:
            for row in range(len(batch)):
                held, holders = (batch.column(name)[row].values.to_numpy() for name in ("terms", "holders"))
                own = np.isin(held, self.owned)
                mine = np.repeat(own, holders)
                columns = dict(zip(batch.schema.names, batch.slice(row, 1).columns))
                for name in ("places", "counts"):
                    values = np.frombuffer(columns[name][0].as_py(), np.int32)[mine]
                    columns[name] = pa.array([values.tobytes()], pa.binary())
                columns["terms"] = pa.array([held[own]], pa.list_(pa.int32()))
                columns["holders"] = pa.array([holders[own]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    def add(self, bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Add the owned terms' contributions to a bundle; the last owner returns the best documents themselves."""
        held, holders = (postings[name][0].values.to_numpy() for name in ("terms", "holders"))
        lengths = np.frombuffer(postings["lengths"][0].as_py(), np.int64)
        places, counts = (np.frombuffer(postings[name][0].as_py(), np.int32) for name in ("places", "counts"))
        counts = counts.astype(np.int64)
        damping = 100 - 25 + 25 * lengths * self.texts // max(1, self.words)
        impact = 1_000_000_000 * counts // (1000 * counts + 12 * damping[places])
        ends = np.cumsum(holders)
        spans = {t: slice(end - size, end) for t, end, size in zip(held.tolist(), ends.tolist(), holders.tolist())}
        sizes, before, sums = (np.frombuffer(bundle[name][0].as_py(), kind) for name, kind in
                               (("sizes", np.int32), ("places", np.int32), ("scores", np.int64)))
        starts = np.cumsum(sizes) - sizes if len(sizes) else np.zeros(len(self.queries), np.int64)
        kept, scores = [], []
        for number, (query, later) in enumerate(zip(self.queries, self.later)):
            score = np.zeros(len(lengths), np.int64)
            if len(sizes):
                carried = slice(starts[number], starts[number] + sizes[number])
                score[before[carried]] = sums[carried]
            for term, weight in query.items():
                if (span := spans.get(term)) is not None:
                    score[places[span]] += weight * impact[span]
            alive = np.flatnonzero(score)
            if len(alive) > self.top:
                limit = np.partition(score[alive], -self.top)[-self.top]
                alive = alive[score[alive] + later >= limit]
            if self.last:  # equal scores: the smaller id stands first in its block
                alive = alive[np.argsort(-score[alive], kind="stable")][:self.top]
            kept.append(alive.astype(np.int32))
            scores.append(score[alive])
        sizes = np.fromiter(map(len, kept), np.int32, len(kept))
        if self.last:
            ids = postings["ids"].combine_chunks().values
            return pa.table([pa.array(np.repeat(np.arange(len(kept), dtype=np.int32), sizes)),
                             ids.take(pa.array(np.concatenate(kept))), pa.array(np.concatenate(scores))],
                            ["query", "id", "score"])
        return pa.table([bundle["block"], *(pa.array([np.concatenate(part).tobytes()], pa.binary())
                                            for part in ([sizes], kept, scores))], ["block", "sizes", "places", "scores"])


def _adder(owner: Owner):
    """``owner.add`` as a plain function of two tables, which is what a cogroup takes."""
    return lambda bundle, postings: owner.add(bundle, postings)


def _search(documents: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    """The best documents (id, text) of each block for numbered queries: (query, id, score)."""
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    id_type = documents.schema["id"].dataType.simpleString()
    blocks = written(documents.mapInArrow(
        _indexer(vocabulary), f"ids array<{id_type}>, texts long, words long, lengths binary, terms array<int>, "
                              "holders array<int>, places binary, counts binary")
        .withColumn("block", F.monotonically_increasing_id()), "postings")
    texts, words = (int(v or 0) for v in blocks.agg(F.sum("texts"), F.sum("words")).first())
    # One row for each term of the queries, whatever the number of documents.
    holders = dict(blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
                   .groupBy("t.terms").agg(F.sum("t.holders")).collect())
    weights = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for t, n in holders.items()}
    rare_first, share = sorted(holders, key=lambda t: (holders[t], t)), max(1, sum(holders.values()))
    owner_of, passed = {}, 0
    for term in rare_first:
        owner_of[term] = passed * OWNERS // share
        passed += holders[term]
    shares = [[{} for _ in queries] for _ in range(OWNERS)]
    for number, query in enumerate(queries):
        for word, times in query.items():
            if (term := vocabulary[word]) in owner_of:
                shares[owner_of[term]][number][term] = times * weights[term]
    # No term adds a million times its weight or more.
    most = [[1_000_000 * sum(query.values()) for query in part] for part in shares]
    bundles = blocks.select("block", *[F.lit(b"").alias(c) for c in ("sizes", "places", "scores")])
    for number, part in enumerate(shares):
        later = [sum(column) for column in zip(*most[number + 1:])] or [0] * len(queries)
        last = number == OWNERS - 1
        owner = Owner(part, later, texts, words, top, last)
        columns = ["block", "lengths", "terms", "holders", "places", "counts"] + ["ids"] * last
        source = blocks.select(*columns)
        owned = source.mapInArrow(owner.select, source.schema).withColumnRenamed("block", "home")
        bundles = bundles.groupBy("block").cogroup(owned.groupBy("home")).applyInArrow(
            _adder(owner), f"query int, id {id_type}, score long" if last
            else "block long, sizes binary, places binary, scores binary")
    return bundles


def best_documents(documents: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query by the rarity and frequency of its terms: (query, rank, id, score).

    All arithmetic after the terms' weights is in integers, so results do not depend on how the work is dealt.  Equal
    scores rank by id, a null id last.  Documents without any of a query's terms are never returned, so a query with
    null or empty text has no rows.  Every row is a document or a query of its own, also if rows repeat.  Texts of any
    length are taken whole.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("name"), F.col(query_text).alias("text"))
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_CHARACTERS
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == number).collect()
        names = documents.sparkSession.createDataFrame([(at, row["name"]) for at, row in enumerate(rows)],
                                                       f"query int, name {asked.schema['name'].dataType.simpleString()}")
        best = _search(texts, [Counter(terms(row["text"])) for row in rows], top)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found.append(best.join(names, "query").select(F.col("name").alias(query_column), "rank",
                                                      F.col("id").alias(id_column), "score"))
    return reduce(DataFrame.union, found)
