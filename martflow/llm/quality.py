"""Quality classifier: a byte-level convolutional network in numpy.

A document is cut into overlapping chunks that cover all of it.  Learned
filters run over the bytes of every chunk.  The strongest chunk of the document
for each filter goes into one probability.  One more input tells how much of a stretch of text repeats what stands a few bytes
before it, which no filter over single bytes can see.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 512, 64
STRIDE = CHUNK - OVERLAP
WIDTH, STEP, DEPTH, FILTERS = 8, 4, 12, 12
PLACES = (CHUNK - WIDTH) // STEP + 1
#: A chunk counts as having text in at least so many places, so that a few odd bytes at its end weigh little.
FEWEST = 16
LAGS = range(3, OVERLAP - 16)
BLOCK = 256
#: Bound of the training sample: rows of each class.
CLASS_ROWS = 1000
#: A longer text is represented in training by so many parts of it, evenly spread, of this length together.
TRAINING_LENGTH = 20_000
TRAINING_PARTS = 10
STEPS, BATCH, RATE, DECAY = 250, 32, 0.01, 0.01


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts as rows of one matrix, and the first row of each text.  Every text has a chunk."""
    counts = [max(1, -(-(len(t) - OVERLAP) // STRIDE)) for t in texts]
    slab = np.frombuffer(b"".join(t.ljust(n * STRIDE + OVERLAP, b"\0") for t, n in zip(texts, counts)), np.uint8)
    firsts = np.cumsum([0, *counts])
    own = np.arange(firsts[-1])
    starts = own * STRIDE + np.repeat(np.arange(len(texts)), counts) * OVERLAP
    return np.lib.stride_tricks.sliding_window_view(slab, CHUNK)[starts], firsts[:-1]


def repeated_share(chunks: np.ndarray) -> np.ndarray:
    """How far any 64 bytes of each chunk equal the bytes at one fixed distance in front, from 0 to 12."""
    most = np.zeros(len(chunks), np.uint8)
    tail = chunks[:, OVERLAP:]
    text = tail != 0
    for lag in LAGS:
        same = np.packbits((tail == chunks[:, OVERLAP - lag:CHUNK - lag]) & text, axis=1)
        np.maximum(most, np.bitwise_count(same.view(np.uint64)).max(1), out=most)
    return np.maximum(most / 2.0 - 20, 0)  # 0 up to 40 of the 64 bytes, which ordinary text stays below


def byte_channels(seed: int) -> np.ndarray:
    """Inputs of each byte value: its kind (one of eight), and random numbers that tell bytes of a kind apart."""
    kinds = np.full(256, 7)
    for kind, values in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                   b"\r\n", b".,;:?'\"()-", bytes(range(128, 256)))):
        kinds[list(values)] = kind
    channels = np.hstack([np.eye(8)[kinds], np.random.default_rng(seed).normal(0, 0.3, (256, DEPTH - 8))])
    channels[0] = 0  # padding
    return channels.astype(np.float32)


class ByteNetwork:
    """Weights of the network; it starts random, and ``learn`` fits it."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.channels = byte_channels(seed)
        self.filters = rng.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.3, FILTERS + 1).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """Inputs of every place of a filter in every chunk."""
        part = self.channels[chunks]
        one, byte, item = part.strides
        return np.lib.stride_tricks.as_strided(part, (len(part), PLACES, WIDTH * DEPTH), (one, STEP * byte, item))

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Mean response of each filter over the text in each chunk."""
        out = np.empty((len(chunks), FILTERS), np.float32)
        for start in range(0, len(chunks), BLOCK):
            part = chunks[start:start + BLOCK]
            found = self.windows(part).reshape(-1, WIDTH * DEPTH) @ self.filters + self.bias
            found = np.maximum(found, 0, out=found).reshape(len(part), PLACES, FILTERS)
            text = (part[:, :PLACES * STEP:STEP] != 0).astype(np.float32)
            out[start:start + BLOCK] = (text[:, None] @ found)[:, 0] / np.maximum(text.sum(1), FEWEST)[:, None]
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        if not texts:
            return np.zeros(0)
        chunks, starts = chunked(texts)
        inputs = np.column_stack([np.maximum.reduceat(self.responses(chunks), starts),
                                  np.maximum.reduceat(repeated_share(chunks), starts)])
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights + self.offset, -30, 30).astype(np.float64)))

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam on the log loss; a filter learns from the chunk of each text in which it responds most."""
        rng = np.random.default_rng(seed)
        prepared = [chunked([text])[0] for text in texts]
        repeats = np.array([repeated_share(chunks).max() for chunks in prepared])
        names = ("filters", "bias", "weights", "offset")
        moments = {n: (np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))) for n in names}
        step = 0
        while step < steps:
            order = rng.permutation(len(texts))
            for start in range(0, len(order), BATCH):
                some = order[start:start + BATCH]
                chunks = np.concatenate([prepared[i] for i in some])
                firsts = np.cumsum([0, *(len(prepared[i]) for i in some)])
                means = self.responses(chunks)
                best = np.stack([a + means[a:b].argmax(0) for a, b in zip(firsts, firsts[1:])])
                inputs = np.column_stack([np.take_along_axis(means, best, 0), repeats[some]]).astype(np.float32)
                guess = 1 / (1 + np.exp(-np.clip(inputs @ self.weights + self.offset, -30, 30)))
                error = ((guess - labels[some]) / len(some)).astype(np.float32)
                gradients = {"filters": np.zeros_like(self.filters), "bias": np.zeros_like(self.bias),
                             "weights": error @ inputs, "offset": error.sum(keepdims=True)}
                for f in range(FILTERS):
                    chosen = chunks[best[:, f]]
                    windows = self.windows(chosen).reshape(-1, WIDTH * DEPTH)
                    text = chosen[:, :PLACES * STEP:STEP] != 0
                    back = (error * self.weights[f] / np.maximum(text.sum(1), FEWEST))[:, None] * text
                    back = back.ravel() * (windows @ self.filters[:, f] + self.bias[f] > 0)
                    gradients["filters"][:, f], gradients["bias"][f] = back @ windows, back.sum()
                step += 1
                for name in names:
                    first, second = moments[name]
                    getattr(self, name)[...] *= 1 - DECAY * RATE
                    first += 0.1 * (gradients[name] - first)
                    second += 0.001 * (gradients[name] ** 2 - second)
                    getattr(self, name)[...] -= RATE * max(0.01, 1 - step / steps) * (first / (1 - 0.9 ** step)) / (
                        np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)

    def learn(self, texts: list[bytes], labels: np.ndarray, share: float) -> None:
        """Fit on four fifths of the texts and calibrate on the rest, for a given share of good texts."""
        aside = np.arange(len(texts)) % 5 == 0
        self.fit([t for t, out in zip(texts, aside) if not out], labels[~aside])
        held = labels[aside]
        weights = np.where(held == 1, share / max(1, held.sum()), (1 - share) / max(1, (1 - held).sum())) * len(held)
        self.calibrate([t for t, out in zip(texts, aside) if out], held, weights)

    def calibrate(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> None:
        """Scale and shift the log odds so that scores are probabilities on texts that it was not fitted on."""
        scores = np.clip(self.scores(texts), 1e-12, 1 - 1e-12)
        inputs, fit = np.column_stack([np.log(scores / (1 - scores)), np.ones(len(texts))]), np.array([1.0, 0.0])
        for _ in range(30):
            guess = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
            slope = inputs.T @ (weights * (guess - labels)) + 1e-3 * (fit - [1, 0])
            curve = (inputs * (weights * guess * (1 - guess))[:, None]).T @ inputs + 1e-3 * np.eye(2)
            fit -= np.clip(np.linalg.solve(curve, slope), -1, 1)
        self.weights *= fit[0]
        self.offset = self.offset * fit[0] + fit[1]


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", class_rows: int = CLASS_ROWS) -> ByteNetwork:
    """Fit the network on a bounded sample of labelled documents.

    The sample has about ``class_rows`` documents of each class (1 is good, 0
    is bad), chosen by the hash of their id.  Of a text over ``TRAINING_LENGTH`` it has parts from all over the text.
    Rows with a null id or label teach nothing.  Scores are calibrated to the share of good documents among
    all labels.  Without both classes the network stays a constant: the share of good documents, or 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("id is not null")
    counts = dict(known.groupBy("label").count().collect())
    network = ByteNetwork()
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    prior = np.log(share / (1 - share))
    rate = F.when(F.col("label") == 1, class_rows / max(1, counts.get(1, 0))) \
        .otherwise(class_rows / max(1, counts.get(0, 0)))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < rate * 1_000_000)
    text, length = F.col(text_column), F.length(text_column)
    parts = [text.substr((length * part / TRAINING_PARTS).cast("int") + 1, F.lit(TRAINING_LENGTH // TRAINING_PARTS))
             for part in range(TRAINING_PARTS)]
    shorter = F.when(length > TRAINING_LENGTH, F.concat_ws(" ", *parts)).otherwise(text)
    rows = documents.where(text.isNotNull()).select(F.col(id_column).alias("id"), shorter.alias("text")) \
        .join(F.broadcast(sample), "id") \
        .select("id", "text", "label").collect()
    rows.sort()
    classes = np.array([r["label"] for r in rows], np.float32)
    if len(set(classes.tolist())) < 2:
        network.weights[:] = 0
        network.offset[:] = prior
        return network
    network.learn([r["text"].encode("utf-8", "surrogatepass") for r in rows], classes, share)
    return network


def quality_score(network: ByteNetwork, text: str | Column) -> Column:
    """Column of the probability (0 to 1) that whole texts are good; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        data, out, part, size = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()], [], [], 0
        for text in data:
            part.append(text)
            size += len(text)
            if size > 1_000_000:
                out.append(network.scores(part))
                part, size = [], 0
        return pa.array(np.concatenate([*out, network.scores(part)]), pa.float64())

    return score.asNondeterministic()(text)  # so that a plan which uses the score twice makes it once
