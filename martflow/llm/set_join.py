"""Documents whose sets of word shingles are nearly equal (Jaccard similarity), found without comparing all pairs.

Every set is ordered from rare to frequent shingles.  Two sets that are similar enough share one of their first few
shingles, so only these are indexed, each with its position.  Sizes and positions in an index list tell how much two
sets can still share, and pairs that can't reach the limit are skipped.

Each list has a pivot, and the sets in the list are compared with it first.  What two sets share with the pivot
bounds what they share with each other: most pairs follow from these answers, and only the others are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.near_copies import components
from martflow.llm.tables import written
from martflow.operators.joins import join_by_key

SHINGLE = 3
LEAST_PERCENT = 90
#: Counters of shingles by hash.  They only order the shingles: shared counters cost time, never results.
COUNTER_BITS = 22
CHUNK = 2048
CACHED_WORDS = 500_000
#: Index lists beyond this size are cut into tiles, which separate tasks compare.
TILE_ROWS = 2048
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xFF51AFD7ED558CCD)]


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z are lower-cased and words end at ASCII white space.  Fewer words than a shingle are one shingle; none give none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(shingle, len(words))
    runs = np.full(len(codes) - length + 1, length, np.uint64)
    for place in range(length):
        runs = (runs ^ codes[place:len(codes) - length + 1 + place]) * MIX[place % 3]
        runs ^= runs >> np.uint64(29)
    return np.unique((runs * MIX[3]) ^ (runs >> np.uint64(32)))


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def set_profile(text: str | Column, shingle: int = SHINGLE) -> Column:
    """Column (set, size, sketch) of a text's shingle set: a 128-bit digest, the number of shingles, and how many of
    them fall in each of 256 parts of the hash range (at most 255)."""
    hashes = WordHashes()

    def sketch(tokens: np.ndarray) -> bytes:
        parts = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256)
        return np.minimum(parts, 255).astype(np.uint8).tobytes()

    @F.arrow_udf("struct<set: binary, size: int, sketch: binary>")
    def profile(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            tokens = shingle_set(text.as_py(), hashes, shingle)
            rows.append((xxhash.xxh3_128_digest(tokens.tobytes()), len(tokens), sketch(tokens)))
        names, sizes, sketches = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(sizes, pa.int32()),
                                           pa.array(sketches, pa.binary())], ["set", "size", "sketch"])

    return profile(text)


def sketch_distance(left: str | Column, right: str | Column) -> Column:
    """How far the counts of two sketches lie apart.  At least so many shingles are in one of the sets only."""
    @F.arrow_udf("int")
    def distance(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, 256).astype(np.int16) for side in (a, b))
        return pa.array(np.abs(a - b).sum(1, dtype=np.int32))

    return distance(left, right)


def rarity(texts: DataFrame, shingle: int = SHINGLE) -> np.ndarray:
    """How frequent the shingles of each counter are over all texts (one column), as a logarithm in one byte."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counters = WordHashes(), np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counters, _buckets(shingle_set(text.as_py(), hashes, shingle)), 1)
        chunks = counters.reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        for start in range(0, len(used), 256):
            part = used[start:start + 256]
            # The four bytes of the counters stand apart, so that the many zeros compress well.
            planes = [chunks[at].view(np.uint8).reshape(-1, 4).T.tobytes() for at in part]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(planes, pa.binary())],
                                             ["chunk", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for chunk, planes in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(planes.as_py(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                sums[chunk] = sums.get(chunk, 0) + values.astype(np.int64)
        classes = [np.minimum(8 * np.log2(1 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(classes, pa.binary())],
                                         ["chunk", "classes"])

    summed = texts.mapInArrow(count, "chunk int, counters binary").repartition(16, "chunk") \
        .mapInArrow(add, "chunk int, classes binary")
    table = np.zeros((1 << COUNTER_BITS) // CHUNK * CHUNK, np.uint8).reshape(-1, CHUNK)
    for chunk, classes in summed.collect():  # one byte for each counter, whatever the number of texts
        table[chunk] = np.frombuffer(classes, np.uint8)
    return table.ravel()


def index_entries(texts: DataFrame, classes: np.ndarray, shingle: int, percent: int) -> DataFrame:
    """The index: (token, set, size, position) for the first shingles of every set, rare ones first.

    The part that is indexed is so long that sets similar enough share a shingle in it.
    """
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                tokens, names, sizes = [np.zeros(0, np.uint64)], [], []
                for text in batch.column(0)[start:start + 500]:
                    ordered = shingle_set(text.as_py(), hashes, shingle)
                    name = xxhash.xxh3_128_digest(ordered.tobytes())
                    if len(ordered) and name not in seen:  # copies would fill the same lists
                        seen.add(name)
                        rare = np.argsort(shared.value[_buckets(ordered)], kind="stable")
                        tokens.append(ordered[rare[:len(ordered) + 1 + -len(ordered) * percent // 100]])
                        names.append(name)
                        sizes.append(len(ordered))
                if len(seen) > CACHED_WORDS:
                    seen.clear()
                lengths = np.fromiter(map(len, tokens[1:]), np.int64, len(names))
                rows = np.repeat(np.arange(len(names)), lengths)
                position = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(names, pa.binary()).take(pa.array(rows)),
                     pa.array(np.array(sizes, np.int32)[rows]), pa.array(position.astype(np.int32))],
                    ["token", "set", "size", "position"])

    return texts.mapInArrow(index, "token long, set binary, size int, position int")


def least_shared(both: Column, percent: int) -> Column:
    """How many shingles two sets must share to be similar enough, given the sum of their sizes."""
    return F.ceil(both.cast("long") * percent / F.lit(100 + percent)).cast("int")


def _reachable(a: Column, at: Column, b: Column, bt: Column, percent: int) -> Column:
    """Whether two sets that first share a shingle at these positions can be similar enough."""
    return F.least(a - at, b - bt) >= least_shared(a + b, percent)


def shared_shingles(documents: DataFrame, sets: DataFrame, pairs: DataFrame, text_column: str, shingle: int,
                    percent: int) -> DataFrame:
    """Add ``shared``, the number of common shingles, to pairs of sets (a, b, both), where ``both`` is the sum of sizes.

    Pairs whose sketches lie too far apart can't be similar enough and are left out.  Only documents whose text is
    needed for the others are read as sets again.  Their list is broadcast if its file is small.
    """
    sketches = sets.select("set", "sketch")
    near = join_by_key(pairs, sketches.toDF("b", "right"), "b", "a")
    near = join_by_key(near, sketches.toDF("a", "left"), "a", "b")
    most = (F.col("both") - sketch_distance("left", "right")) / 2
    pairs = written(near.where(most >= least_shared(F.col("both"), percent)).select(*pairs.columns), "pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set")
    needed = written(sets.join(needed, "set", "left_semi").select("text_hash"), "needed-texts")
    hashes = WordHashes()

    @F.arrow_udf("binary")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), hashes, shingle).tobytes() for t in texts], pa.binary())

    @F.arrow_udf("int")
    def common(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([np.intersect1d(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64),
                                        assume_unique=True).size for a, b in zip(left, right)], pa.int32())

    texts = documents.select(F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash")) \
        .join(needed, "text_hash", "left_semi").dropDuplicates(["text_hash"])
    known = written(texts.select(set_profile("text", shingle)["set"].alias("set"), tokens("text").alias("tokens"))
                    .dropDuplicates(["set"]), "compared-sets")
    both = join_by_key(pairs, known.toDF("b", "right"), "b", "a")
    both = join_by_key(both, known.toDF("a", "left"), "a", "b")
    return both.select(*pairs.columns, common("left", "right").alias("shared"))


def similar_sets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE,
                 percent: int = LEAST_PERCENT) -> DataFrame:
    """One row (id, size, component) per document: its number of distinct shingles and its group.

    Two documents are linked when they share ``percent`` per cent or more of all shingles that either has.
    ``component`` is the smallest id that chains of links reach, the document's own included.  Documents without words
    (null texts too) are linked with nothing.  Repeated rows each count and fall in one group.  A null id never names a
    group, unless all ids in it are null.  Texts of any length are taken whole.  Shingles are compared by 64-bit hashes.
    """
    text = documents.select(text_column)
    profiles = written(documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
                                        set_profile(text_column, shingle).alias("p"))
                       .select("id", "text_hash", "p.*"), "set-profiles")
    sets = written(profiles.where("size > 0").groupBy("set").agg(F.min("id").alias("least"), F.min("text_hash")
                                                                 .alias("text_hash"), F.min("sketch").alias("sketch")),
                   "distinct-sets")
    index = index_entries(text, rarity(text, shingle), shingle, percent).repartition("token") \
        .dropDuplicates(["token", "set"])
    # Lists with one set alone are done.  The pivot of each other list is its set that stands in most of these lists:
    # it is in the middle of its copies, so that they are linked to it and need not be compared with each other.
    crowded = written(index.withColumn("length", F.count("*").over(Window.partitionBy("token"))).where("length > 1"),
                      "crowded-lists")
    ranked = crowded.join(crowded.groupBy("set").agg(F.count("*").alias("lists")), "set")
    order = Window.partitionBy("token").orderBy(F.desc("lists"), "set")
    pivot = F.first(F.struct("set", "size", "position")).over(order)
    lists = written(ranked.withColumn("pivot", pivot).drop("lists"), "index-lists")
    # Positions are ignored here: the more answers a pivot gives, the fewer other pairs are left.
    stars = lists.where((F.col("set") != F.col("pivot.set")) & _reachable(
        F.col("size"), F.lit(0), F.col("pivot.size"), F.lit(0), percent)) \
        .select(F.col("pivot.set").alias("a"), F.col("set").alias("b"),
                (F.col("size") + F.col("pivot.size")).alias("both")).distinct()
    enough = F.col("shared") >= least_shared(F.col("both"), percent)
    answers = written(shared_shingles(documents, sets, stars, text_column, shingle, percent), "pivot-answers")
    groups = written(components(answers.where(enough).select("a", "b")).toDF("set", "group"), "pivot-groups")
    others = _other_pairs(lists, answers, groups, percent)
    compared = shared_shingles(documents, sets, others.where("not sure").select("a", "b", "both"), text_column, shingle,
                               percent)
    links = groups.where("set <> group").union(others.where("sure").select("a", "b")) \
        .union(compared.where(enough).select("a", "b")).toDF("a", "b")
    rooted = sets.join(components(links).toDF("set", "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    rooted = written(rooted.select("set", "root", "least"), "rooted-sets")
    names = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = join_by_key(rooted, names, "root", "set", "left").select("set", "component")
    return join_by_key(profiles, named, "set", "id", "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("size"),
        F.coalesce("component", "id").alias("component"))


def _other_pairs(lists: DataFrame, answers: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, both, sure) of sets that share a list, can be similar enough and are not known to be in one group.

    ``sure`` pairs are similar enough by what both share with the pivot; the others must be compared.
    """
    known = answers.select(F.col("a").alias("first"), F.col("b").alias("set"), "shared")
    entries = lists.select("token", "set", "size", "position", "length", F.col("pivot.set").alias("first"),
                           F.col("pivot.size").alias("first_size"))
    entries = entries.join(groups, "set", "left").join(known, ["first", "set"], "left") \
        .withColumn("group", F.coalesce("group", "set"))
    mixed = entries.groupBy("token").agg(F.min("group").alias("least"), F.max("group").alias("most")) \
        .where("least <> most").select("token")
    entries = written(entries.where(F.col("set") != F.col("first")).join(mixed, "token", "left_semi"), "mixed-lists")
    # Sets of similar size fall in one block or in neighbouring ones.  Crowded lists are cut into tiles besides.
    block = F.floor(F.log("size") / -math.log(percent / 100)).cast("int")
    tiles = F.ceil(F.col("length") / TILE_ROWS).cast("int")
    entries = entries.withColumn("block", block).withColumn("tiles", tiles)
    left = entries.withColumn("tile", F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int"))
    right = entries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    a, b = left.alias("a"), right.alias("b")
    size, other, near, far = F.col("a.size"), F.col("b.size"), F.col("a.shared"), F.col("b.shared")
    least = least_shared(size + other, percent)
    most = F.least(near, far) + F.least(size - near, other - far)
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.tile") == F.col("b.tile")) & (F.col("a.set") < F.col("b.set"))
                   & (F.col("a.group") != F.col("b.group"))
                   & _reachable(size, F.col("a.position"), other, F.col("b.position"), percent)
                   & (F.coalesce(most, least) >= least))
    sure = F.coalesce(near + far - F.col("a.first_size") >= least, F.lit(False))
    found = pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"), (size + other).alias("both"), sure.alias("sure"))
    return written(found.groupBy("a", "b", "both").agg(F.max("sure").alias("sure")), "other-pairs")
