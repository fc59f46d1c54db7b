"""Find and remove passages of evaluation sets that occur in training documents.

Texts are normalised to ASCII-lower-case words.  A passage is a window of 13
consecutive words of a test item, or the whole item if it is shorter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import unused_name, written

WINDOW = 13
#: Test items are broadcast in blocks of about so many bytes of text.
BLOCK_BYTES = 16_000_000
SLICE_WORDS = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and turns everything that is not a letter, a digit or beyond ASCII into a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))

RESULT = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class Passages:
    """The windows of some test items, looked up by rolling hash and verified word by word."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.items, self.window = items, window

    def __reduce__(self):
        return type(self), (self.items, self.window)

    def prepare(self) -> None:
        """Build the hash sets, once in each worker."""
        self.words: dict[bytes, int] = {}
        numbers = [np.array([self.words.setdefault(w, len(self.words)) for w in normal_words(text)], np.int64)
                   for _, text in self.items]
        self.starts = np.cumsum([0, *map(len, numbers)])
        self.ids = np.concatenate([*numbers, np.zeros(0, np.int64)])
        self.windows = {}
        for size in {min(self.window, len(n)) for n in numbers} - {0}:
            at = [start + np.arange(len(n) - size + 1) for start, n in zip(self.starts, numbers)
                  if min(self.window, len(n)) == size]
            at = np.concatenate(at)
            # Each distinct window is kept once, with all items that have it, however often its words repeat.
            _, first, window = np.unique(np.lib.stride_tricks.sliding_window_view(self.ids, size)[at], axis=0,
                                         return_index=True, return_inverse=True)
            owners = [set() for _ in first]
            item = np.searchsorted(self.starts, at, "right") - 1
            for pair in np.unique(window.ravel() * len(self.items) + item).tolist():
                owners[pair // len(self.items)].add(self.items[pair % len(self.items)][0])
            hashes = self.rolled(self.ids, size)[at[first]]
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], at[first][order], [owners[i] for i in order.tolist()]

    @staticmethod
    def rolled(ids: np.ndarray, size: int) -> np.ndarray:
        """Hash of the window of ``size`` words that starts at each position."""
        ids = (ids + 2).astype(np.uint64)
        total = np.zeros(max(0, len(ids) - size + 1), np.uint64)
        for offset in range(size):
            total = total * MULTIPLIER + ids[offset:offset + len(total)]
        return total

    def find(self, ids: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """(first position, size, items) of every window that occurs in a run of word numbers."""
        hits = []
        for size, (known, at, owners) in self.windows.items():
            hashes = self.rolled(ids, size)
            if len(hashes):
                low = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                for start in np.flatnonzero(known[low] == hashes).tolist():
                    window = low[start]
                    while window < len(known) and known[window] == hashes[start]:
                        if np.array_equal(self.ids[at[window]:at[window] + size], ids[start:start + size]):
                            hits.append((start, size, owners[window]))
                        window += 1
        return sorted(hits, key=lambda hit: hit[0])

    def scan(self, texts: list[str | None]) -> list[dict]:
        """Hits of many texts; their words are looked up in runs, with a gap between texts."""
        if not hasattr(self, "windows"):
            self.prepare()
        out, run, size = [], [], 0
        for text in texts:
            words = normal_words(text)
            run.append(words)
            size += len(words)
            if size > SLICE_WORDS:
                out += self.scan_run(run)
                run, size = [], 0
        return out + self.scan_run(run)

    def scan_run(self, texts: list[list[bytes]]) -> list[dict]:
        numbers = [np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words)) for words in texts]
        starts = np.cumsum([0, *(len(n) + 1 for n in numbers)])
        results = [{"n_words": len(n), "spans": [], "items": set()} for n in numbers]
        for start, size, items in self.find(np.concatenate([x for n in numbers for x in (n, [-1])] or [[]])
                                            .astype(np.int64)):
            text = int(np.searchsorted(starts, start, "right")) - 1
            first, spans = start - int(starts[text]), results[text]["spans"]
            if spans and first <= spans[-1]["last"] + 1:
                spans[-1]["last"] = max(spans[-1]["last"], first + size - 1)
            else:
                spans.append({"first": first, "last": first + size - 1})
            results[text]["items"] |= items
        return [r | {"items": sorted(r["items"])} for r in results]


def _scanner(block: Broadcast):
    kind = pa.struct([("n_words", pa.int64()),
                      ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(block.value.scan(texts.to_pylist()), kind)

    return scan.asNondeterministic()  # so that a plan which uses the result twice scans once


def with_overlap(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text", window: int = WINDOW, name: str = "overlap") -> DataFrame:
    """Add a column with what each document shares with the test items.

    It holds ``n_words``, ``spans`` (first and last word number of each hit run;
    runs of several blocks of items may overlap) and ``items`` (sorted ids as
    text).  Null texts have no words; test items without words or without an id
    match nothing.

    The test items travel as a broadcast.  Their total size is measured first:
    beyond ``BLOCK_BYTES`` they go in several blocks, with one pass over the
    documents for each, and the documents written in between.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")) \
        .where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found = _scanner(documents.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in rows], window)))
        documents = documents.withColumn(unused_name(documents, name) if block else name, found(text_column))
        if block:
            extra = documents.columns[-1]
            both = F.struct(F.col(f"{name}.n_words"), F.array_sort(F.concat(f"{name}.spans", f"{extra}.spans"))
                            .alias("spans"), F.array_sort(F.array_union(f"{name}.items", f"{extra}.items"))
                            .alias("items"))
            documents = documents.withColumn(name, both.cast(RESULT)).drop(extra)
        if block + 1 < blocks:
            documents = written(documents, "overlap")
    return documents


def hit_words(overlap: str = "overlap") -> Column:
    """How many words of a document lie inside any hit."""
    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["last"] - F.greatest(span["first"] - 1, state["end"]))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["end"], span["last"]).alias("end"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))
    return F.aggregate(F.col(f"{overlap}.spans"), start, add, lambda state: state["n"])


def contaminated(overlap: str = "overlap") -> Column:
    """True where hits cover at least a twentieth of the document's words."""
    hits = hit_words(overlap)
    return (hits > 0) & (20 * hits >= F.col(f"{overlap}.n_words"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents; the others keep their columns and text."""
    name = unused_name(documents, "overlap")
    return with_overlap(documents, benchmark, name=name, **options).where(~contaminated(name)).drop(name)


def without_spans(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """Cut the hit words, and what stands between them, out of the texts; documents without hits stay untouched."""
    name = unused_name(documents, "overlap")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        out = []
        for text, overlap in zip(texts.to_pylist(), overlaps.to_pylist()):
            if text is not None and overlap["spans"]:
                data = text.encode("utf-8", "surrogatepass")
                spaced = np.frombuffer(data.translate(NORMAL), np.uint8) != 32
                edges = np.flatnonzero(np.diff(np.concatenate([[False], spaced, [False]]).astype(np.int8)))
                keep, end = [], 0
                for span in overlap["spans"]:
                    first, last = int(edges[2 * span["first"]]), int(edges[2 * span["last"] + 1])
                    keep.append(data[end:max(end, first)])
                    end = max(end, last)
                text = b"".join([*keep, data[end:]]).decode("utf-8", "surrogatepass")
            out.append(text)
        return pa.array(out, pa.string())

    return with_overlap(documents, benchmark, text_column=text_column, name=name, **options) \
        .withColumn(text_column, cut(text_column, name)).drop(name)
