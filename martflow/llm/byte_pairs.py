"""Byte-level BPE: texts to token ids and back.

The merges of a piece are found with a segment tree over its byte positions.
A leaf holds the rank of the pair that starts there, and the root gives the
leftmost pair of minimum rank.  A merge changes three leaves (the merged pair,
the neighbour that was swallowed, the live neighbour in front), so it costs a
logarithmic number of updates.  Many pieces are merged side by side in numpy.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from martflow.llm.tables import slices, unused_name

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: In texts of these characters alone, plain character classes cut exactly as the Unicode classes do, and much faster.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
BEYOND_LATIN = re.compile(rf"[^\t\n\r -~{LETTERS}¡¿«»–—‘’“”…€]")
LATIN_PIECES = re.compile(SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{LETTERS}0-9]")
                          .replace(r"\p{L}", f"[{LETTERS}]").replace(r"\p{N}", "[0-9]"))
ALL_PIECES = regex.compile(SPLIT_PATTERN)
NO_PAIR = np.iinfo(np.int64).max
CACHED_PIECES = 100_000
CELLS = 1 << 18


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class BytePairCodec:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * len(self.tokens) + right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.numbers, self.packed = Numbers(), []

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairCodec:
        """Read a rank file (base64 token, space, rank per line).

        ``path`` defaults to the multilingual vocabulary in the folder that
        the environment variable TOKENIZER_DIR names.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __reduce__(self):
        return type(self), (self.ranks,)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two adjacent tokens make, or NO_PAIR."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes each; ids come back packed as 32-bit integers."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        count, cells = len(pieces), np.arange(width)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        inside = cells < lengths[:, None]
        # One cell more than a piece can fill stands for "no neighbour" on either side.
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width] = np.where(inside, self.byte_ids[raw], -1)
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (count, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR, np.int64)
        ranks = self.pair_rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + cells)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            here, merged = best % width, best // width
            gone = after[rows, here]
            following, leading = after[rows, gone], before[rows, here]
            ids[rows, here], ids[rows, gone] = merged, -1
            after[rows, here], before[rows, following] = following, here
            forward = self.pair_rank(merged, ids[rows, following])
            backward = self.pair_rank(np.where(leading == width, -1, ids[rows, leading]), merged)
            tree[rows, width + gone] = NO_PAIR
            tree[rows, width + here] = np.where(forward == NO_PAIR, NO_PAIR, forward * width + here)
            real = leading < width
            tree[rows[real], width + leading[real]] = np.where(backward == NO_PAIR, NO_PAIR,
                                                               backward * width + leading)[real]
            lines = np.concatenate([rows, rows, rows[real]])
            nodes = np.concatenate([gone, here, leading[real]]) + width
            while nodes[0] > 1:
                tree[lines, nodes >> 1] = np.minimum(tree[lines, nodes], tree[lines, nodes ^ 1])
                nodes >>= 1
            rows = rows[tree[rows, 1] != NO_PAIR]
        live = ids[:, :width] >= 0
        flat, ends = ids[:, :width][live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each pre-token; one that is itself a token is never merged."""
        data = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        packed, by_size = [b""] * len(data), {}
        for at, piece in enumerate(data):
            if (rank := self.ranks.get(piece)) is not None:
                packed[at] = rank.to_bytes(4, "little")
            else:
                by_size.setdefault((len(piece) - 1).bit_length(), []).append(at)
        for size, group in by_size.items():
            step = max(1, CELLS >> size)
            for start in range(0, len(group), step):
                part = group[start:start + step]
                for at, ids in zip(part, self.merge([data[i] for i in part])):
                    packed[at] = ids
        return packed

    def encode_packed(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, packed as 32-bit integers."""
        cut = [(ALL_PIECES if BEYOND_LATIN.search(t) else LATIN_PIECES).findall(t) for t in texts]
        if len(self.packed) > CACHED_PIECES:
            self.numbers, self.packed = Numbers(), []
        numbered = [list(map(self.numbers.__getitem__, pieces)) for pieces in cut]
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.packed)))[::-1]
        self.packed += self.encode_pieces(new)
        return [b"".join(map(self.packed.__getitem__, numbers)) for numbers in numbered]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return np.frombuffer(self.encode_packed([text])[0], "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def token_ids(spark: SparkSession, codec: BytePairCodec, text: str | Column) -> Column:
    """Column of the token ids (array of int) of whole texts; null stays null and an empty text has none.

    Special tokens are never made: their strings are ordinary text.
    """
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        packed = []
        for start in range(0, len(column), 1000):
            for part in slices(column[start:start + 1000].to_pylist()):
                packed += shared.value.encode_packed([t or "" for t in part])
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values,
                                        mask=column.is_null())

    return encode.asNondeterministic()(text)  # so that a plan which uses the ids twice makes them once


def with_tokens(documents: DataFrame, codec: BytePairCodec, text_column: str = "text") -> DataFrame:
    """Replace the texts by ``token_ids``, and tell in ``decodes_to_text`` whether these decode to the text.

    Null counts as empty.  All other columns stay; names that are taken get underscores in front.  Texts are encoded and
    decoded in one step and leave it in small batches, so a task holds few of them at a time.
    """
    kept = documents.drop(text_column)
    ids, decodes = unused_name(kept, "token_ids"), unused_name(kept, "decodes_to_text")
    shared = documents.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, done = batch.column(batch.num_columns - 1), 0
            others = batch.select(list(range(batch.num_columns - 1)))
            for start in range(0, len(batch), 1000):
                for part in slices(texts[start:start + 1000].to_pylist(), 500_000):
                    part = [text or "" for text in part]
                    tokens = [np.frombuffer(p, "<i4") for p in shared.value.encode_packed(part)]
                    exact = [shared.value.decode(t.tolist()) == text.encode("utf-8", "surrogatepass")
                             for t, text in zip(tokens, part)]
                    ends = pa.array(np.cumsum([0, *map(len, tokens)]), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens)))
                    columns = [*others.slice(done, len(part)).columns, lists, pa.array(exact, pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, [*others.schema.names, ids, decodes])
                    done += len(part)

    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType())), StructField(decodes, BooleanType())])
    return documents.select(*kept.columns, text_column).mapInArrow(encode, schema)


def token_text(spark: SparkSession, codec: BytePairCodec, ids: str | Column) -> Column:
    """Column of the bytes that arrays of token ids decode to; null stays null."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        return pa.array([shared.value.decode(values[a:b].tolist()) if known else None
                         for a, b, known in zip(ends[:-1], ends[1:], column.is_valid().to_pylist())], pa.binary())

    return decode(ids)
