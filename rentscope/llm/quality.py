"""Text quality from random-indexing word vectors and a small neural network.

Each word has a sparse random index vector. A word's own vector is the sum of the
index vectors of its neighbours over the whole corpus, so words used alike have
similar vectors. Words share a fixed number of slots, which bounds the table
whatever the vocabulary. A document is the mean and spread of its words' vectors;
a two-layer network turns that into a probability, calibrated by a temperature on
labelled documents it wasn't trained on.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.columns import buffers, texts_of
from rentscope.llm.labelled import Adam, Words, examples, portions, scored, sigmoid, temperature

SLOTS, SIZE = 1 << 13, 32
#: Labelled documents to learn from, at most.
EXAMPLES = 12_000
HIDDEN = 24
THRESHOLD = 0.3

_DRAW = np.random.default_rng(3)
#: Two places of each slot's index vector, one with +1 and one with -1.
_PLUS, _MINUS = _DRAW.integers(0, SIZE, (2, SLOTS))


def slots(prints: np.ndarray) -> np.ndarray:
    return (prints >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def neighbour_sums(texts: list[bytes]) -> np.ndarray:
    """For each slot, the sum of the index vectors of the words beside its words."""
    total = np.zeros(SLOTS * SIZE)
    for part in portions(texts):
        words = Words(part)
        at = slots(words.prints)
        text = np.repeat(np.arange(len(part)), words.counts)
        near = np.flatnonzero(text[1:] == text[:-1])
        for a, b in ((at[near], at[near + 1]), (at[near + 1], at[near])):
            total += np.bincount(a * SIZE + _PLUS[b], minlength=len(total))
            total -= np.bincount(a * SIZE + _MINUS[b], minlength=len(total))
    return total


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, from the neighbours of every word of the corpus."""
    parts = 8

    def gather(batches):
        total = np.zeros(SLOTS * SIZE)
        for b in batches:
            total += neighbour_sums(buffers(b.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts), pa.int32()),
             pa.array([zlib.compress(x.tobytes(), 1) for x in np.split(total, parts)], pa.binary())], names=["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(x.as_py())) for x in table["sums"])
        return pa.table({"part": table["part"][:1], "sums": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    rows = texts.mapInArrow(gather, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary").collect()
    if not rows:
        return np.zeros((SLOTS, SIZE), np.float32)
    vectors = np.concatenate([np.frombuffer(zlib.decompress(r["sums"])) for r in sorted(rows)]).reshape(SLOTS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def features(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors of each text, the mean's length and the text's."""
    words = Words(texts)
    found, filled = np.zeros((len(texts), 2 * SIZE + 2), np.float32), np.flatnonzero(words.counts)
    if len(filled):
        n = words.counts[filled][:, None]
        at, each = (np.cumsum(words.counts) - words.counts)[filled], vectors[slots(words.prints)]
        mean = np.add.reduceat(each, at, axis=0) / n
        square = np.add.reduceat(each * each, at, axis=0) / n
        found[filled] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0)),
                                        np.linalg.norm(mean, axis=1, keepdims=True), np.log1p(n)], axis=1)
    return found


class Network:
    """Two layers over standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, vectors: np.ndarray, epochs: int = 60):
        draw, self.vectors, self.heat = np.random.default_rng(5), vectors, 1.0
        self.mean, self.scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
        size = 2 * SIZE + 2
        self.w = {"a": draw.normal(0, size ** -0.5, (size, HIDDEN)), "b": np.zeros(HIDDEN),
                  "c": draw.normal(0, HIDDEN ** -0.5, HIDDEN), "d": np.zeros(1)}
        if len(y) < 2 or y.min() == y.max():
            self.w["c"][:] = 0
            self.w["d"][:] = 2.0 * y.mean() - 1 if len(y) else 0
            return
        x, test = (x - self.mean) / self.scale, draw.random(len(y)) < 0.15
        own, labels, adam = x[~test], y[~test], Adam(self.w, 0.004)
        for _ in range(epochs):
            for rows in np.array_split(draw.permutation(len(own)), max(1, len(own) // 64)):
                inner = np.maximum(own[rows] @ self.w["a"] + self.w["b"], 0)
                off = (sigmoid(inner @ self.w["c"] + self.w["d"]) - labels[rows]) / len(rows)
                back = np.outer(off, self.w["c"]) * (inner > 0)
                adam.step({"a": own[rows].T @ back + 1e-4 * self.w["a"], "b": back.sum(0), "c": inner.T @ off, "d": off.sum(keepdims=True)})
        self.heat = temperature(self.logits(x[test]), y[test])

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w["a"] + self.w["b"], 0) @ self.w["c"] + self.w["d"]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.logits((features(texts, self.vectors) - self.mean) / self.scale) / self.heat)


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = EXAMPLES) -> Network:
    """A network trained on at most ``most`` labelled documents, with word vectors of the whole corpus."""
    vectors = word_vectors(texts_of(docs))

    def measure(batches):
        for b in batches:
            x = [features(part, vectors) for part in portions(buffers(b.column("text")))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("y"), pa.array([r.tobytes() for p in x for r in p], pa.binary())],
                                             names=["doc_id", "y", "x"])

    rows = sorted(examples(docs, labels, label, most).mapInArrow(measure, "doc_id long, y int, x binary").collect())
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float32).reshape(-1, 2 * SIZE + 2)
    return Network(x.astype(float), np.array([r["y"] for r in rows], float), vectors)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; a higher score is better text.

    Only the text is scored; a null text counts as an empty one, which has a score
    like any other. Rows without an id are left out and repeated rows are scored one
    by one. Without labels of both kinds all documents get the same score.
    """
    return scored(docs, learn_quality(docs, labels), threshold)


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
