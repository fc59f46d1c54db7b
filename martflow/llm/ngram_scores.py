"""Stupid-backoff language-model scores: runs of tokens are counted over all documents and joined back to each.

A document is judged by the others: its own occurrences are taken off every
count, so a run of tokens that no other document has backs off to the run
without its first token.

Documents are dealt into blocks.  A block sends each distinct run once, with its
count, and gets the count over all blocks back, so what is shuffled is
much less than the runs of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import written

BACKOFF = 0.4
#: Length of the longest runs that are counted.
ORDER = 3
#: Codes in the place of a token: the start of a document, and any token at all.  Tokens follow, and 0 is no token.
START, ANY, FIRST_TOKEN = 1, 2, 3
#: Tokens of a block, and of the part of it that is scored at once.
BLOCK_TOKENS = 1 << 21
PART_TOKENS = 1 << 19
MIX = np.uint64(0x9E3779B97F4A7C15)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the row in front of them; the first row counts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.diff(starts, append=end)


class Runs:
    """All runs of up to ``order`` tokens in some documents, as exact 64-bit keys."""

    def __init__(self, documents: list[np.ndarray], order: int):
        self.order, self.bits = order, np.uint64(min(32, 64 // order))
        self.sizes = np.array([len(d) for d in documents], np.int64)
        ends = np.cumsum(self.sizes + 1)
        self.codes = np.full(ends[-1], START, np.uint64)
        self.place = np.arange(ends[-1]) - np.repeat(ends - self.sizes - 1, self.sizes + 1)
        tokens = np.concatenate(documents).astype(np.int64)
        if len(tokens) and not 0 <= tokens.min() <= tokens.max() < (1 << int(self.bits)) - FIRST_TOKEN:
            raise ValueError(f"runs of {order} tokens need ids from 0 to {(1 << int(self.bits)) - FIRST_TOKEN - 1}")
        self.codes[self.place > 0] = tokens + FIRST_TOKEN

    def of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys in the order of the text, and how many each document has.  Longer ones may begin with START."""
        keys = self.codes.copy()
        for back in range(1, length):
            keys[back:] |= self.codes[:-back] << self.bits * np.uint64(back)
        return keys[self.place >= max(1, length - 1)], np.maximum(self.sizes - max(0, length - 2), 0)

    def table(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the sorted distinct keys, their counts, and where the keys of each context start."""
        levels = []
        for length in range(1, self.order + 1):
            keys = np.sort(self.of_length(length)[0])
            starts = _changes(keys)
            distinct = keys[starts]
            levels.append((distinct, _lengths(starts, len(keys)), _changes(distinct >> self.bits)))
        return levels

    def counts(self, levels: list) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts of all runs and, with ANY as the last token, of all contexts."""
        keys, counts = [], []
        for distinct, n, contexts in levels:
            keys += [distinct, distinct[contexts] >> self.bits << self.bits | np.uint64(ANY)]
            counts += [n, np.add.reduceat(n, contexts) if len(n) else n]
        return np.concatenate(keys), np.concatenate(counts)


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by bucket, and where each bucket ends."""
    bucket = ((keys * MIX) >> np.uint64(32)) % np.uint64(buckets)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))


def _packed(values: np.ndarray) -> bytes:
    """Compressed integers; bytes of equal weight stand together, as the high ones are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(data: pa.Scalar, size: int, kind: str = "<i8") -> np.ndarray:
    width = np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data.as_py(), width * size, codec="zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, block, n_tokens, tokens); a block has neighbouring rows of one task."""
    block, filled = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        column, blocks, packed = batch.column("tokens"), [], []
        ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        for size, end in zip(np.diff(ends).tolist(), ends[1:].tolist()):
            if filled and filled + size > BLOCK_TOKENS:
                block, filled = block + 1, 0
            filled += size
            blocks.append(block)
            packed.append(_packed(values[end - size:end].astype("<i4")) if size else b"")
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(blocks, pa.int64()), pa.array(
            np.diff(ends).astype(np.int64)), pa.array(packed, pa.binary())], ["id", "block", "n_tokens", "tokens"])


def _documents(rows: pa.Table) -> list[np.ndarray]:
    return [_unpacked(data, size, "<i4") for data, size in zip(rows["tokens"], rows["n_tokens"].to_pylist())]


def _sender(order: int, buckets: int):
    def send(rows: pa.Table) -> pa.Table:
        runs = Runs(_documents(rows), order)
        keys, counts = runs.counts(runs.table())
        at, ends = _dealt(keys, buckets)
        keys, counts = keys[at], counts[at].astype("<i8")
        parts = [(b, slice(a, e)) for b, (a, e) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())) if e > a]
        return pa.table({"block": pa.array([rows["block"][0].as_py()] * len(parts), pa.int64()),
                         "bucket": pa.array([b for b, _ in parts], pa.int64()),
                         "n_keys": pa.array([part.stop - part.start for _, part in parts], pa.int64()),
                         "keys": pa.array([_packed(np.diff(keys[part], prepend=np.uint64(0))) for _, part in parts],
                                          pa.binary()),
                         "counts": pa.array([_packed(counts[part]) for _, part in parts], pa.binary())})
    return send


def _summed(rows: pa.Table) -> pa.Table:
    """Replace the counts of one bucket's runs by their sums over all blocks."""
    sizes = rows["n_keys"].to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(k, size, "<u8")) for k, size in zip(rows["keys"], sizes)])
    counts = np.concatenate([_unpacked(c, size) for c, size in zip(rows["counts"], sizes)])
    at = np.argsort(keys)
    starts = _changes(keys[at])
    totals = np.empty(len(keys), "<i8")
    totals[at] = np.repeat(np.add.reduceat(counts[at], starts), _lengths(starts, len(keys)))
    return pa.table({"block": rows["block"], "bucket": rows["bucket"], "n_keys": rows["n_keys"], "totals": pa.array(
        [_packed(totals[end - size:end]) for size, end in zip(sizes, np.cumsum(sizes))], pa.binary())})


def _log_scores(documents: list[np.ndarray], order: int, levels: list, totals: list) -> np.ndarray:
    """Log score of each document, from the totals of all runs and contexts in ``levels``."""
    runs, scores = Runs(documents, order), np.zeros(len(documents))
    shorter = shorter_logs = None
    for length, ((distinct, _, contexts), (total, context_total)) in enumerate(zip(levels, totals), 1):
        keys, sizes = runs.of_length(length)
        ends = np.cumsum(sizes)
        for a, b in zip((ends - sizes).tolist(), ends.tolist()):
            keys[a:b].sort()
        document = np.repeat(np.arange(len(documents)), sizes)
        starts = _changes(keys, document)
        n, keys, document = _lengths(starts, len(keys)), keys[starts], document[starts]
        at = np.searchsorted(distinct, keys)
        others = total[at] - n
        if length == 1:
            logs = np.log(np.maximum(others, 0.5) / context_total[0]) if len(n) else np.zeros(0)
        else:
            same = _changes(keys >> runs.bits, document)
            own = np.repeat(np.add.reduceat(n, same), _lengths(same, len(n))) if len(n) else n
            context = np.repeat(context_total, _lengths(contexts, len(distinct)))[at] - own
            logs, alone = np.zeros(len(n)), others == 0
            logs[~alone] = np.log(others[~alone] / context[~alone])
            rest = keys[alone] & np.uint64((1 << int(runs.bits) * (length - 1)) - 1)
            before = levels[length - 2][0]
            logs[alone] = np.log(BACKOFF) + shorter_logs[np.searchsorted(
                shorter, document[alone] * len(before) + np.searchsorted(before, rest))]
        # The first tokens of a document have shorter runs only, which begin with START.
        longest = (length == order) | (keys >> runs.bits * np.uint64(length - 1) == START)
        scores += np.bincount(document, n * logs * longest, len(documents))
        shorter, shorter_logs = document * len(distinct) + at, logs
    return scores


def _scorer(order: int, buckets: int):
    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        documents = _documents(rows)
        runs = Runs(documents, order)
        levels = runs.table()
        at, _ = _dealt(runs.counts(levels)[0], buckets)
        flat = np.empty(len(at), np.int64)
        if len(at):
            found = found.sort_by("bucket")
            flat[at] = np.concatenate([_unpacked(t, n) for t, n in zip(found["totals"], found["n_keys"].to_pylist())])
        del runs, at
        cuts = np.cumsum([len(part) for distinct, _, contexts in levels for part in (distinct, contexts)])[:-1]
        totals = np.split(flat, cuts)
        part = np.cumsum([len(d) for d in documents]) // PART_TOKENS
        edges = [*_changes(part).tolist(), len(documents)]
        scores = [_log_scores(documents[a:b], order, levels, list(zip(totals[::2], totals[1::2])))
                  for a, b in zip(edges, edges[1:])]
        return pa.table({"id": rows["id"], "n_tokens": rows["n_tokens"], "log_score": np.concatenate(scores)})
    return score


def backoff_scores(documents: DataFrame, id_column: str, tokens_column: str, order: int = ORDER) -> DataFrame:
    """Score each document: (id, n_tokens, log_score, mean_log_score), natural logarithms.

    ``tokens_column`` holds arrays of token ids, and ``order`` is the length of the longest runs: with 3, a token is
    judged by the two in front of it.  It scores the share of their occurrences that it follows, in the other
    documents.  If there are none, it scores ``BACKOFF`` times what it does after one token less, and in the end its own
    share of all tokens, at least as much as half an occurrence would give.  A run is one 64-bit key, so
    ids must be below 2,097,149 for order 3 and below 65,533 for order 4.

    Null or empty arrays score 0 over 0 tokens, with a null mean.  Rows that share an id are scored one by one and
    added up to one result row.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(
        F.col(tokens_column), F.array().cast("array<int>")).alias("tokens"))
    key_type = rows.schema["id"].dataType.simpleString()
    blocks = written(rows.mapInArrow(_blocks, f"id {key_type}, block long, n_tokens long, tokens binary"), "blocks")
    # A bucket holds about as many runs as a block, however many blocks there are.
    buckets = 1 + (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // BLOCK_TOKENS
    buckets = max(buckets, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sent = blocks.groupBy("block").applyInArrow(_sender(order, buckets),
                                                "block long, bucket long, n_keys long, keys binary, counts binary")
    totals = sent.groupBy("bucket").applyInArrow(_summed, "block long, bucket long, n_keys long, totals binary")
    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _scorer(order, buckets), f"id {key_type}, n_tokens long, log_score double")
    summed = scored.groupBy("id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("log_score").alias("log_score"))
    return summed.withColumn("mean_log_score", F.when(F.col("n_tokens") > 0, F.col("log_score") / F.col("n_tokens"))) \
        .withColumnRenamed("id", id_column)
