"""Language identification with unigram models over a fixed public vocabulary of word pieces.

Each language has a probability for every piece.  The score of a word is the sum over
all ways to cut it into pieces, which a forward pass over its letters adds up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.byte_pairs import Numbers
from martflow.llm.tables import slices

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
#: Longer runs of letters are scored in parts of this length.
LONGEST_WORD = 24
#: Chance of a single letter that is not in the vocabulary, in every language.
UNSEEN_LETTER = 1e-7
CACHED_WORDS = 200_000
#: Bound of the training sample: documents of each language.
LANGUAGE_ROWS = 2000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, the long ones in parts; empty if there is no letter at all."""
    words = WORDS.findall((text or "").lower())
    if not any(c.isalpha() for word in words for c in word):
        return []
    if len(max(words, key=len)) > LONGEST_WORD:
        words = [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def vocabulary(path: str | None = None) -> sentencepiece.SentencePieceProcessor:
    """Load a piece model; ``path`` defaults to the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


class PieceModels:
    """Piece probabilities of several languages: ``chances`` has a row per piece and a column per language."""

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages, self.pieces, self.chances = languages, pieces, chances
        self.numbers, self.scores = Numbers(), np.zeros((0, len(languages)))

    def __reduce__(self):
        return type(self), (self.languages, self.pieces, self.chances)

    def prepare(self) -> None:
        """Index the pieces by hash, once in each worker; the last row of ``table`` stands for no piece."""
        hashes = np.array([self.hashed(np.array([ord(c) for c in p], np.uint64)) for p in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.longest = hashes[order], max(map(len, self.pieces))
        self.table = np.vstack([self.chances[order], np.zeros(len(self.languages))])

    @staticmethod
    def hashed(codes: np.ndarray) -> np.uint64:
        total = np.zeros(1, np.uint64)  # an array, since it wraps around silently
        for code in codes:
            total = total * HASH_BASE + code + np.uint64(1)
        return total[0]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log chance of each word in each language, over all its segmentations."""
        width = max(map(len, words)) + 1
        codes = np.frombuffer("".join((WORD_START + w).ljust(width, "\0") for w in words)
                              .encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width)
        codes, lengths = codes.astype(np.uint64), np.array([len(w) + 1 for w in words])
        sums = np.zeros((width + 1, len(words), len(self.languages)))
        sums[0] = 1
        rolling = np.zeros_like(codes)
        found = []
        for size in range(1, min(width, self.longest) + 1):
            rolling = rolling[:, :width - size + 1] * HASH_BASE + codes[:, size - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.hashes, rolling), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == rolling, at, len(self.hashes)))
        for end in range(1, width + 1):
            for size in range(1, min(end, len(found)) + 1):
                piece = found[size - 1][:, end - size]
                chance = self.table[piece]
                if size == 1:
                    chance = np.where(piece[:, None] == len(self.hashes), UNSEEN_LETTER, chance)
                    sums[end] = sums[end - 1] * chance
                else:
                    rows = np.flatnonzero(piece != len(self.hashes))
                    sums[end, rows] += sums[end - size, rows] * chance[rows]
        return np.log(sums[lengths, np.arange(len(words))])

    def judge(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; UNKNOWN and 0 without letters."""
        if not hasattr(self, "table"):
            self.prepare()
        if len(self.scores) > CACHED_WORDS:
            self.numbers, self.scores = Numbers(), self.scores[:0]
        cut = [list(map(self.numbers.__getitem__, words_of(t))) for t in texts]
        new = list(islice(reversed(self.numbers), len(self.numbers) - len(self.scores)))[::-1]
        by_length = sorted(range(len(new)), key=lambda i: len(new[i]))
        fresh = np.zeros((len(new), len(self.languages)))
        for start in range(0, len(new), 4096):
            some = by_length[start:start + 4096]
            fresh[some] = self.word_scores([new[i] for i in some])
        self.scores = np.concatenate([self.scores, fresh])
        for words in cut:
            if not words or not self.languages:
                yield UNKNOWN, 0.0
                continue
            total = self.scores[words].sum(0)
            best = int(total.argmax())
            yield self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())


def train(documents: DataFrame, path: str | None = None, text_column: str = "text", language_column: str = "lang",
          id_column: str = "doc_id", language_rows: int = LANGUAGE_ROWS) -> PieceModels:
    """Fit the models of all languages on documents whose language is known.

    The sample has about ``language_rows`` documents of each language, chosen by
    the hash of their id.  Rows with a null text, language or id teach nothing.  Without any training
    document there is no language to choose, and every text is UNKNOWN.
    """
    processor = vocabulary(path)
    ordinary = [i for i in range(processor.vocab_size())
                if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    rows = documents.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                            F.col(text_column).alias("text")).where("language is not null and id is not null")
    sizes = rows.groupBy("language").count().withColumnRenamed("count", "documents")
    sample = rows.join(F.broadcast(sizes), "language").where(
        F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("documents") < language_rows * 1_000_000.0)
    model = processor.serialized_model_proto()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                if language not in counts:
                    counts[language] = np.zeros(cutter.vocab_size(), np.int64)
                ids = cutter.encode(" ".join(words_of(text)), num_threads=1)
                counts[language] += np.bincount(np.array(ids, np.int64), minlength=cutter.vocab_size())
            for language, seen in counts.items():
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at),
                                                  pa.array(seen[at])], ["language", "piece", "n"])

    # At most one row for each language and piece of the fixed vocabulary.
    counted = sample.select("language", "text").mapInArrow(pieces, "language string, piece long, n long") \
        .groupBy("language", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r["language"] for r in counted})
    seen = np.full((processor.vocab_size(), len(languages)), 0.1)
    for row in counted:
        seen[row["piece"], languages.index(row["language"])] += row["n"]
    seen = seen[ordinary]
    return PieceModels(languages, [processor.id_to_piece(i) for i in ordinary], seen / seen.sum(0))


def language(models: PieceModels, spark, text: str | Column) -> Column:
    """Column of structs (language, score) for whole texts.

    The score is the probability of the language among those learned.  Null
    texts and texts without a letter are UNKNOWN, with score 0.
    """
    shared = spark.sparkContext.broadcast(models)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language:string,score:double>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [pair for part in slices(texts.to_pylist()) for pair in shared.value.judge(part)]
        return pa.array([{"language": name, "score": score} for name, score in found], kind)

    return judge.asNondeterministic()(text)  # so that a plan which uses the result twice makes it once
