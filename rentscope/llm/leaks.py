"""Finding benchmark items inside documents by size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so signatures of one length can't
show it. Documents are therefore partitioned by size, and a document's signature
grows with its size class: its shingles are dealt into about four times as many
bins as it has shingles, and the smallest fingerprint of each bin is kept. An item
is signed with the same bins. Whatever the document's length, a shingle of the item
that the document contains is then in both signatures with a chance of 0.8 or more,
so an item of many shingles that is mostly contained can't go unseen. Items of few
shingles could, and are looked up by all of them. Documents and items that share a
value are compared by their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.columns import buffers, slices, texts_of, tidy
from rentscope.llm.hashing import Sums, word_prints
from rentscope.llm.shingles import lowered, whole_sets

SHINGLE = 5
CONTAINED = 0.8
#: Shingles up to which an item is looked up by all of them. Of a larger one, signatures miss less than one in a million.
FEW = 10
#: Text of items that is broadcast at a time; a larger item table is searched in several passes.
ITEM_BYTES = 1 << 24

_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])


def signature(shingles: np.ndarray, bits: int) -> np.ndarray:
    """The smallest of the ascending fingerprints in each of 2**bits bins."""
    return shingles[np.diff(shingles >> np.uint64(64 - bits), prepend=np.uint64(2 ** 64 - 1)) != 0]


def size_class(n: int) -> int:
    """Bits of the bin number for a set of n shingles."""
    return max(2, (4 * n - 1).bit_length())


def shingle_sets(texts: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """Ascending distinct fingerprints of each text's runs of so many words, for all of these lengths."""
    prints, sizes = word_prints([lowered(t) for t in texts])
    sums, at, found = Sums(prints), 0, []
    runs = [(k, sums.windows(k)) for k in lengths]
    for n in sizes.tolist():
        found.append(np.unique(np.concatenate([r[at:max(at, at + n - k + 1)] for k, r in runs])))
        at += n
    return found


class Items:
    """The shingles of a set of items, and their signatures for every size class asked for.

    ``lengths`` are the numbers of words that a shingle of these items can have.
    """

    def __init__(self, ids: list[int], sets: list[np.ndarray], lengths: list[int]):
        self.lengths = lengths
        self.few = np.unique(np.concatenate([np.empty(0, np.uint64), *(x for x in sets if len(x) <= FEW)]))
        self.ids, self.sets, self.sizes = np.array(ids, np.int64), sets, np.array([len(x) for x in sets])
        self.all, self.owner = self._sorted(sets)
        self.signed: dict[int, np.ndarray] = {}

    @staticmethod
    def _sorted(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(values, kind="stable")
        return values[order], owner[order]

    def inside(self, shingles: np.ndarray, least: float) -> list[tuple[int, float]]:
        """(item id, containment) of the items at least this much inside a document."""
        bits = size_class(len(shingles))
        if bits not in self.signed:
            self.signed[bits] = np.unique(np.concatenate([signature(x, bits) for x in self.sets]))
        signed, own = self.signed[bits], signature(shingles, bits)
        at = np.minimum(np.searchsorted(signed, own), len(signed) - 1)
        if not (signed[at] == own).any() and not (shingles[np.minimum(np.searchsorted(shingles, self.few), len(shingles) - 1)] == self.few).any():
            return []
        at = np.minimum(np.searchsorted(shingles, self.all), len(shingles) - 1)
        part = np.bincount(self.owner[shingles[at] == self.all], minlength=len(self.ids)) / self.sizes
        return [(int(self.ids[i]), float(part[i])) for i in np.flatnonzero(part >= least)]


def find_leaks(docs: DataFrame, items: DataFrame, words: int = SHINGLE, contained: float = CONTAINED,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, containment) wherever a document holds most of an item.

    Containment is the share of the item's distinct word shingles that the document
    has too; letters A-Z count as lower case. An item of fewer words than a shingle
    is one shingle of its own length; one without words is found nowhere. Rows without
    an id are left out; rows that repeat an id are searched one by one.
    """
    texts = texts_of(docs, id_col, text_col)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, containment double")
    for part in item_sets(items, words, item_id_col, item_text_col):
        found = found.union(_search(texts, part, contained))
    return found


def item_sets(items: DataFrame, words: int, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in parts of at most about ITEM_BYTES of text."""
    items = texts_of(items, id_col, text_col)
    passes = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(passes)) == i).distinct().collect()
        item_texts = [r["text"].encode() for r in rows]
        kept = [(r["doc_id"], s) for r, s in zip(rows, whole_sets(item_texts, words)) if len(s)]
        if kept:
            short = {n for n in word_prints(item_texts)[1].tolist() if 0 < n < words}
            yield Items(*map(list, zip(*kept)), [words, *sorted(short)])


def without_leaks(docs: DataFrame, items: DataFrame, words: int = SHINGLE, contained: float = CONTAINED,
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, that hold no item as find_leaks defines it."""
    for part in item_sets(items, words, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(part)

        @tidy
        def clean(batches, shared=shared):
            for b in slices(batches):
                sets = shingle_sets([t or b"" for t in buffers(b.column(text_col))], shared.value.lengths)
                yield b.filter(pa.array([not len(s) or not shared.value.inside(s, contained) for s in sets], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def _search(texts: DataFrame, items: Items, contained: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    @tidy
    def search(batches):
        for b in slices(batches):
            names = b.column("doc_id").to_pylist()
            rows = [(name, *hit) for name, s in zip(names, shingle_sets(buffers(b.column("text")), shared.value.lengths)) if len(s)
                    for hit in shared.value.inside(s, contained)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)

    return texts.mapInArrow(search, "doc_id long, item_id long, containment double")


def leaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
