"""Learning from labelled documents and scoring all documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import each_text, texts_of, tidy
from rentscope.llm.hashing import BYTES, Sums
from rentscope.llm.membership import rows_with_ids

#: Bytes of text whose words are in memory at a time; a longer text is taken alone.
PORTION = 1 << 20

#: White space 0, letters and digits of any script 1, other marks 2.
_KIND = np.full(256, 2, np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def held_out():
    """Whether a document's label is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def portions(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    part, held = [], 0
    for text in texts:
        if part and held + len(text) > PORTION:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


class Words:
    """Words and runs of marks of some texts: fingerprints, places in the joined bytes, count per text."""

    def __init__(self, texts: list[bytes], marks: bool = True):
        self.data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        kind = _KIND[self.data]
        edges = np.flatnonzero(np.diff(kind)) + 1
        kinds = kind[edges]
        keep = np.flatnonzero(kinds > 0 if marks else kinds == 1)
        self.starts, self.ends = edges[keep], edges[np.minimum(keep + 1, max(len(edges) - 1, 0))]
        self.prints = Sums(BYTES[self.data]).spans(self.starts, self.ends)
        self.counts = np.diff(np.searchsorted(self.starts, np.cumsum([1, *(len(t) + 1 for t in texts)])))


def examples(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, y) of at most ``most`` labelled documents outside the test fifth.

    Up to half of them have label 1. They are drawn by a hash of the id, so the
    same tables give the same examples.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y"))
             .where("doc_id IS NOT NULL AND y IN (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.max("y").alias("y")))
    drawn = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        drawn = part if drawn is None else drawn.union(part)
    rows = drawn.collect()
    chosen = docs.sparkSession.createDataFrame(rows, "doc_id long, y int")
    return rows_with_ids(texts_of(docs), chosen.select("doc_id")).join(F.broadcast(chosen), "doc_id")


def scored(docs: DataFrame, model, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; model.scores takes a list of texts as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @tidy
    def score(batches):
        for b in batches:
            found = [shared.value.scores(part) for part in portions(each_text(b.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(np.concatenate(found) if found else np.empty(0), pa.float64())],
                names=["doc_id", "score"])

    return (texts_of(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


class Adam:
    """Adam updates of a dict of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.w, self.rate, self.t = weights, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in weights.items()}
        self.v = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.w[k] -= self.rate * (self.m[k] / (1 - 0.9 ** self.t)) / (np.sqrt(self.v[k] / (1 - 0.999 ** self.t)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the probabilities fit the labels best."""
    steps = np.geomspace(0.25, 8, 60)
    loss = [np.mean(np.logaddexp(0, np.where(y > 0, -1, 1) * logits / t)) for t in steps]
    return float(steps[int(np.argmin(loss))]) if len(y) else 1.0
