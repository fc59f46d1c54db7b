"""Collocations: pairs and triples of words that occur together more often than their parts suggest.

Runs of words are counted exactly in counting quotient filters.  The numbers of a run's words are packed and permuted
in a way that can be undone.  The first part of the result, the quotient, places the run in the filter, and only the
step from the quotient before is stored; the remainder is stored in full.  So a filter is a sorted, lossless counter of
a few bytes per run, and filters of many blocks of text merge by adding the counts of equal entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import int_div
from martflow.llm.tables import written
from martflow.operators.joins import join_by_key

NO_LANGUAGE = "und"
LEAST_COUNT = 10
#: A run is dropped if a longer one that holds it has this share of its occurrences.
COVERED_PERCENT = 50
TOP = 2000
BLOCK_WORDS = 500_000
SHARD_RUNS = 1_000_000
#: A filter is cut into at most so many parts at a time (as a power of two), and so many are merged at a time.
FAN_BITS = 10
MERGED = 4096
SLOTS = 64
#: Words never hold punctuation, so a full stop can stand for every break between pieces.
BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)
FILTERS = "prefix long, part long, filter binary"


class Numbers(dict):
    """Numbers words from 1 in the order in which they are first looked up; 0 is a break."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def number_words(text: str | None, numbers: Numbers) -> np.ndarray:
    """Word numbers of a text, with 0 between its pieces.  Only A-Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(BREAKS).replace(b".", b" . ").split()
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (language, text) become blocks of one language: their distinct words, counts of these, and the numbers."""
    def rows() -> pa.RecordBatch:
        table = []
        for language, (numbers, parts) in blocks.items():
            codes = np.concatenate(parts)
            table.append((language, list(numbers)[1:], np.bincount(codes, minlength=len(numbers))[1:], codes.tobytes()))
        first = TaskContext.get().partitionId() * (1 << 32) + made
        return pa.RecordBatch.from_arrays([
            pa.array(range(first, first + len(table)), pa.int64()), pa.array([t[0] for t in table], pa.string()),
            pa.array([t[1] for t in table], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
            pa.array([t[2] for t in table], pa.list_(pa.int64())), pa.array([t[3] for t in table], pa.binary())],
            ["block", "lang", "words", "counts", "codes"])

    blocks, waiting, made = {}, 0, 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            numbers, parts = blocks.setdefault(language, (Numbers({b".": 0}), []))
            parts += [number_words(text.as_py(), numbers), np.zeros(1, np.int32)]
            waiting += len(parts[-2])
            if waiting >= BLOCK_WORDS:
                yield rows()
                made += len(blocks)
                blocks, waiting = {}, 0
    yield rows()


class Permutation:
    """Packs three word numbers of ``bits`` bits into a quotient (``bits``) and a remainder (twice that), and back."""

    FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9

    def __init__(self, bits: int):
        self.bits = np.uint64(bits)
        self.half, self.full = np.uint64((1 << bits) - 1), np.uint64((1 << 2 * bits) - 1)
        first, rest, self.offset = self.FACTORS
        self.first, self.rest = np.uint64(first), np.uint64(rest)
        self.first_back, self.rest_back = np.uint64(pow(first, -1, 1 << 64)), np.uint64(pow(rest, -1, 1 << 64))

    def _shift(self, remainder: np.ndarray) -> np.ndarray:
        return (remainder * np.uint64(self.offset)) >> (np.uint64(64) - self.bits)

    def pack(self, a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        remainder = (((b << self.bits) | c) * self.rest) & self.full
        remainder ^= remainder >> self.bits
        return (a * self.first + self._shift(remainder)) & self.half, remainder

    def unpack(self, quotient: np.ndarray, remainder: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rest = ((remainder ^ (remainder >> self.bits)) * self.rest_back) & self.full
        return ((quotient - self._shift(remainder)) * self.first_back) & self.half, rest >> self.bits, rest & self.half


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their lowest bytes first, then the next ones, as far as any number needs them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _from_planes(data: bytes, start: int, length: int) -> tuple[np.ndarray, int]:
    width, wide = data[start], np.zeros((length, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8, width * length, start + 1).reshape(width, length).T
    return wide.view("<u8").ravel(), start + 1 + width * length


class QuotientFilter:
    """Sorted counts of permuted runs."""

    def __init__(self, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.quotients, self.remainders, self.counts = quotients, remainders, counts

    @classmethod
    def of(cls, quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """Sort entries and add the counts of equal ones."""
        order = np.lexsort((remainders, quotients))
        quotients, remainders = quotients[order], remainders[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
        starts = np.flatnonzero(new)
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts
        return cls(quotients[starts], remainders[starts], sums)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.quotients, prepend=np.uint64(0))
        return len(steps).to_bytes(8, "little") + _planes(steps) + _planes(self.remainders) + _planes(self.counts)

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        length, at, columns = int.from_bytes(data[:8], "little"), 8, []
        for _ in range(3):
            values, at = _from_planes(data, at, length)
            columns.append(values)
        return cls(np.cumsum(columns[0], dtype=np.uint64), columns[1], columns[2])

    @classmethod
    def merged(cls, filters: list[bytes]) -> QuotientFilter:
        """One filter with the counts of all."""
        parts = [cls.from_bytes(data) for data in filters]
        return cls.of(*(np.concatenate([getattr(p, name) for p in parts])
                        for name in ("quotients", "remainders", "counts")))

    def cut(self, unused_bits: int, part: int) -> pa.Table:
        """Cut by the leading bits of the quotient; each row keeps the ``part`` of the input that it counts."""
        prefixes = self.quotients >> np.uint64(unused_bits)
        starts = np.flatnonzero(np.diff(prefixes, prepend=np.uint64(1 << 63)))
        ends = [*starts[1:], len(prefixes)]
        cuts = [QuotientFilter(self.quotients[a:b], self.remainders[a:b], self.counts[a:b]).to_bytes()
                for a, b in zip(starts, ends)]
        return pa.table([pa.array(prefixes[starts].astype(np.int64)), pa.array([part] * len(cuts), pa.int64()),
                         pa.array(cuts, pa.binary())], ["prefix", "part", "filter"])


def count_runs(words: np.ndarray, permutation: Permutation) -> QuotientFilter:
    """All pairs and triples of neighbouring words, where 0 breaks a run."""
    words = words.astype(np.uint64)
    pair = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    triple = pair[:-1][np.diff(pair) == 1]
    third = np.concatenate([np.zeros(len(pair), np.uint64), words[triple + 2]])
    starts = np.concatenate([pair, triple])
    return QuotientFilter.of(*permutation.pack(words[starts], words[starts + 1], third),
                             np.ones(len(starts), np.uint64))


def _vocabulary(blocks: DataFrame, least_count: int) -> DataFrame:
    """Frequent words (lang, word, count, id), numbered from 1 without gaps over all languages.

    A run can only be frequent if its words are, so the others get no number and break runs.
    """
    counted = blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")) \
        .groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("count")) \
        .where(F.col("count") >= least_count)
    rows = written(counted.withColumn("row", F.monotonically_increasing_id()), "vocabulary")
    part = F.shiftright("row", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))  # one row per partition
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return written(rows.join(F.broadcast(before), part == F.col("part")).select(
        "lang", "word", "count", (F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("before") + 1).alias("id")), "words")


def frequent_runs(blocks: DataFrame, words: DataFrame, least_count: int) -> DataFrame:
    """Pairs and triples (a, b, c, count) of word numbers with ``least_count`` or more occurrences; c is 0 in pairs."""
    bits = max(1, int(words.agg(F.max("id")).first()[0] or 0).bit_length())
    if bits > 31:
        raise ValueError("more than two billion frequent words; raise the least count")
    permutation = Permutation(bits)
    parts, runs = blocks.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("codes")), F.lit(0)) / 2).first()
    shard_bits = min(bits, max(0, math.ceil(math.log2(max(1, runs / SHARD_RUNS)))))
    used = min(FAN_BITS, shard_bits)

    def count(text: pa.Table, numbered: pa.Table) -> pa.Table:
        ids = np.zeros(text["size"][0].as_py() + 1, np.int64)
        ids[numbered["place"].to_numpy() + 1] = numbered["id"].to_numpy()
        codes = np.frombuffer(text["codes"][0].as_py(), np.int32)
        return count_runs(ids[codes], permutation).cut(bits - used, text["block"][0].as_py())

    places = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")) \
        .join(words, ["lang", "word"]).select(F.col("block").alias("home"), "place", "id")
    filters = blocks.select("block", F.size("words").alias("size"), "codes").groupBy("block") \
        .cogroup(places.groupBy("home")).applyInArrow(count, FILTERS)
    parts = -(-parts // MERGED)
    while parts > 1 or used < shard_bits:
        used = min(used + FAN_BITS, shard_bits)
        filters = _regrouped(filters, parts).applyInArrow(_merger(bits - used), FILTERS)
        parts = -(-parts // MERGED)

    def decode(table: pa.Table) -> pa.Table:
        whole = QuotientFilter.merged(table["filter"].to_pylist())
        often = whole.counts >= least_count
        columns = [*permutation.unpack(whole.quotients[often], whole.remainders[often]), whole.counts[often]]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["a", "b", "c", "count"])

    return _regrouped(filters, 1).applyInArrow(decode, "a long, b long, c long, count long")


def _regrouped(filters: DataFrame, parts: int):
    return filters.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts))).groupBy("prefix", "part")


def _merger(unused_bits: int):
    def merge(table: pa.Table) -> pa.Table:
        return QuotientFilter.merged(table["filter"].to_pylist()).cut(unused_bits, table["part"][0].as_py())
    return merge


def _score(count: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * count^2 / (left * right)), exact for counts up to 10^15."""
    wide = count.cast("decimal(15,0)")
    return int_div((wide * wide * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                   (left.cast("decimal(15,0)") * right.cast("decimal(15,0)")).cast("decimal(38,0)"))


def collocations(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                 least_count: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of two or three words of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the parts at its weakest cut, and ``n`` all words of the language.  The
    score is a million times a * a / (l * r), rounded down; of equal cuts the first one counts.  A phrase that mostly
    occurs inside a longer one is left out.  Equal scores rank by ``a``, then by the phrase's bytes.

    Phrases end at punctuation and line ends, and words at spaces and tabs; A-Z are lower-cased.  Texts without a
    language form the language ``und``.  Null and empty texts have no words, texts of any length are counted whole, and
    repeated rows count each time.  An empty table gives no rows.
    """
    language = F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE))
    blocks = written(documents.select(language.alias("lang"), F.col(text_column).alias("text")).mapInArrow(
        _encode, "block long, lang string, words array<string>, counts array<long>, codes binary"), "word-blocks")
    words = _vocabulary(blocks, least_count)
    runs = written(frequent_runs(blocks, words, least_count), "frequent-runs")

    def named(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.struct("word", "count").alias(f"word_{name}"))

    key = (F.shiftleft("a", 32) + F.col("b")).alias("pair")
    pairs = join_by_key(runs.where("c = 0").select(key, "a", "b", "count"), words.select(
        F.col("id").alias("a"), "lang", F.struct("word", "count").alias("word_a")), "a", "pair")
    pairs = written(join_by_key(pairs, named("b"), "b", "pair"), "word-pairs")
    triples = runs.where("c > 0").select(F.monotonically_increasing_id().alias("row"), key.alias("front"),
                                         (F.shiftleft("b", 32) + F.col("c")).alias("back"), F.col("count").alias("n_all"))
    front = pairs.select(F.col("pair").alias("front"), "lang", "word_a", "word_b", F.col("count").alias("n_front"))
    back = pairs.select(F.col("pair").alias("back"), F.col("word_b").alias("word_c"), F.col("count").alias("n_back"))
    triples = written(join_by_key(join_by_key(triples, front, "front", "row"), back, "back", "row"), "word-triples")

    longer = triples.select(F.explode(F.array("front", "back")).alias("pair"), "n_all").groupBy("pair") \
        .agg(F.max("n_all").alias("longer"))
    alone = pairs.join(longer, "pair", "left") \
        .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("count"), F.lit(True)))

    def cut(place: int, count: str, left: str, right: str) -> Column:
        return F.struct(_score(F.col(count), F.col(left), F.col(right)).alias("score"), F.lit(place).alias("place"),
                        F.col(left).alias("l"), F.col(right).alias("r"))

    found = alone.select("lang", F.concat_ws(" ", "word_a.word", "word_b.word").alias("phrase"), F.col("count").alias("a"),
                         cut(1, "count", "word_a.count", "word_b.count").alias("cut")) \
        .union(triples.select("lang", F.concat_ws(" ", "word_a.word", "word_b.word", "word_c.word"), "n_all",
                              F.least(cut(1, "n_all", "word_a.count", "n_back"),
                                      cut(2, "n_all", "n_front", "word_c.count"))))
    found = found.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slot = F.pmod(F.xxhash64("phrase"), F.lit(SLOTS))
    # A language may have most of all phrases, so the best are first chosen within slots of it.
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", slot).orderBy(*order))) \
        .where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= top)
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
