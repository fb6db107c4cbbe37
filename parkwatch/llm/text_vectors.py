"""Random-indexing word vectors, pooled per document, and a small network on top.

Every word has a fixed sparse vector of +1 and -1 drawn from its hash. A word's own vector is the
sum of the fixed vectors of the words around it, over all texts; words share a table of fixed
size by hash, so the model stays as small for any corpus. A document is the mean of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField

from parkwatch.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words, annotate, slices

DIMENSIONS, BUCKETS, NEAR = 32, 1 << 13, 2
_SIGNS = 4  # entries that are not 0 in a word's fixed vector
_BYTES = np.arange(256)
_NOT_SYMBOL = WHITE_SPACE | ~NOT_ALPHANUMERIC | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
_POOLED_AT_ONCE = 1 << 16


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and of runs of symbols in reading order, their text, and tokens per text."""
    words, symbols = Words(texts, NOT_ALPHANUMERIC, lower=True), Words(texts, _NOT_SYMBOL)
    order = np.argsort(np.concatenate([words.starts, symbols.starts]), kind="stable")
    doc = np.concatenate([words.doc, symbols.doc])[order]
    return np.concatenate([words.hashes(), symbols.hashes(1)])[order], doc, words.per_text + symbols.per_text


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS


def _neighbour_sums(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each bucket, the summed fixed vectors of the tokens near its tokens."""
    table = np.zeros(BUCKETS * DIMENSIONS)
    row = _bucket(hashes) * DIMENSIONS
    for far in range(1, NEAR + 1):
        left = np.flatnonzero(doc[far:] == doc[:-far])
        for own, other in ((left, left + far), (left + far, left)):
            for j in range(_SIGNS):
                bits = hashes[other] >> np.uint64(8 * j)
                at = row[own] + (bits % np.uint64(DIMENSIONS)).astype(np.int64)
                sign = ((bits >> np.uint64(7)) & np.uint64(1)).astype(np.float64) * 2 - 1
                table += np.bincount(at, sign, len(table))
    return table.reshape(BUCKETS, DIMENSIONS)


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """The table of word vectors learned from whole texts, of length 1 around their mean.

    Each task sends one table of fixed size, summed before it reaches the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((BUCKETS, DIMENSIONS))
        for batch in slices(batches, "text"):
            hashes, doc, _ = tokens(batch.column(0))
            table += _neighbour_sums(hashes, doc)
        used = np.flatnonzero(table.any(axis=1))
        values = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * DIMENSIONS, pa.int32()),
                                          pa.array(table[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), values], ["bucket", "sums"])

    sums = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(run, "bucket long, sums array<double>")
    total = sums.groupBy("bucket").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).toPandas()
    table = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(total):
        found = np.stack(total["sums"])
        found /= np.linalg.norm(found, axis=1, keepdims=True) + 1e-9
        found -= found.mean(axis=0)
        table[total["bucket"]] = found / (np.linalg.norm(found, axis=1, keepdims=True) + 1e-9)
    return table


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: its mean word vector, the log of its length, and how often a token repeats
    the one before it. Empty texts are all zeros."""
    hashes, doc, n = tokens(texts)
    out = np.zeros((len(n), DIMENSIONS + 2), np.float32)
    bucket = _bucket(hashes)
    for at in range(0, len(doc), _POOLED_AT_ONCE):
        own = doc[at:at + _POOLED_AT_ONCE]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        out[own[first], :DIMENSIONS] += np.add.reduceat(vectors[bucket[at:at + _POOLED_AT_ONCE]], first)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])) + 1
    out[:, -1] = np.bincount(doc[again], minlength=len(n))
    out[:, [*range(DIMENSIONS), -1]] /= np.maximum(n, 1)[:, None]
    out[:, -2] = np.log1p(n)
    return out


class Network:
    """Two dense layers with softmax; the temperature is fitted on rows kept from training."""

    def __init__(self, x: np.ndarray, y: np.ndarray, n_classes: int, hidden: int = 32, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.scale
        tested = np.arange(len(y)) % 5 == 4
        self.layers = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, 1 / np.sqrt(hidden), (hidden, n_classes)), np.zeros(n_classes)]
        self.temperature = 1.0
        self._train(x[~tested], y[~tested], rng, epochs)
        if tested.any():
            logits = self._logits(x[tested])
            losses = {t: -np.log(_softmax(logits / t)[np.arange(tested.sum()), y[tested]] + 1e-12).mean()
                      for t in np.geomspace(0.25, 8, 41)}
            self.temperature = float(min(losses, key=losses.get))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh(x @ w1 + b1) @ w2 + b2

    def _train(self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, epochs: int) -> None:
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), 128):
                rows = order[at:at + 128]
                w1, b1, w2, b2 = self.layers
                inner = np.tanh(x[rows] @ w1 + b1)
                error = _softmax(inner @ w2 + b2)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = error @ w2.T * (1 - inner ** 2)
                slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), inner.T @ error + 1e-4 * w2, error.sum(axis=0)]
                step += 1
                for w, g, m, v in zip(self.layers, slopes, first, second):  # Adam
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.005 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(self._logits((x - self.mean) / self.scale) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class TextClassifier:
    """Class probabilities of whole texts."""

    def __init__(self, vectors: np.ndarray, network: Network | None, classes: list, share: np.ndarray):
        self.vectors, self.network, self.classes, self.share = vectors, network, classes, share

    @classmethod
    def fit(cls, labelled: DataFrame, vectors: np.ndarray) -> TextClassifier:
        """From a bounded table of ``text`` and ``label``. Without two classes to tell apart, every
        text gets the shares of the labels seen."""
        field = StructField("vector", ArrayType(FloatType()))
        rows = annotate(labelled.select("text", "label"), "text", [field],
                        lambda t: [_lists(pool(t, vectors))], keep=["label"]).collect()
        classes = sorted({r["label"] for r in rows})
        if len(classes) < 2:
            return cls(vectors, None, classes, np.ones(len(classes)))
        rows.sort(key=lambda r: (r["vector"], str(r["label"])))
        np.random.default_rng(1).shuffle(rows)
        y = np.array([classes.index(r["label"]) for r in rows])
        network = Network(np.array([r["vector"] for r in rows], np.float32), y, len(classes))
        return cls(vectors, network, classes, np.bincount(y) / len(y))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.tile(self.share, (len(texts), 1))
        return self.network.probabilities(pool(texts, self.vectors))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                    pa.array(rows.ravel().astype(np.float32)))
