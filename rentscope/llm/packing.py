"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention inside documents costs). Pieces
are placed from the longest down. Of the sequences with room for a piece in every
respect, the one left with the smallest weighted norm of free capacity takes it.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.columns import texts_of, tidy
from rentscope.llm.tokens import encoded, vocabulary_path

LENGTH = 2048
#: Documents packed together. More would save less than one sequence in a thousand.
GROUP_DOCS = 16_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())])
_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, capacity: tuple[float, float, float],
             weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece, for capacities of tokens, documents and squared lengths.

    A piece that exceeds a capacity by itself gets a bin of its own.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free, names = np.empty((3, 1024)), np.empty(1024, np.int64)
    scale = np.sqrt(np.array(weights)) / np.array(capacity)
    least, opened, n = sizes.min(initial=0), 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        need = np.array([size, 1, size * size], float)
        room = np.flatnonzero((free[0, :n] >= size) & (free[1, :n] >= 1) & (free[2, :n] >= need[2]))
        if len(room):
            left = (free[:, room] - need[:, None]) * scale[:, None]
            at = int(room[np.einsum("ij,ij->j", left, left).argmin()])
        else:
            if n == free.shape[1]:
                free, names = np.concatenate([free, np.empty_like(free)], 1), np.concatenate([names, names])
            at, n = n, n + 1
            free[:, at], names[at] = capacity, opened
            opened += 1
        bins[i], offsets[i] = names[at], capacity[0] - free[0, at]
        free[:, at] -= need
        if free[0, at] < least or free[1, at] < 1:  # full: the last open one takes its place
            n -= 1
            free[:, at], names[at] = free[:, n], names[n]
    return bins, offsets


def document_pieces(docs: DataFrame, length: int = LENGTH, end_id: int = 0, tokenizer: str | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its ids followed by end_id. One longer than ``length`` is cut so
    that only its first piece may be shorter. A null text is an empty one; rows
    without an id are left out.
    """
    path = tokenizer or vocabulary_path()

    @tidy
    def cut_up(batches):
        rows = []
        for doc_id, ids in encoded(batches, path, end_id):
            data, a = ids.astype("<u4"), 0
            z = (len(ids) - 1) % length + 1
            for piece in range(-(-len(ids) // length)):
                rows.append((doc_id, piece, a, z - a, zlib.crc32(data[a:z])))
                a, z = z, z + length
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return texts_of(docs, id_col, text_col).mapInArrow(
        cut_up, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, length: int = LENGTH, max_documents: int | None = None,
                   max_attention: int | None = None, end_id: int = 0, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents with their sequence_id and offset in it.

    By default a sequence is limited by its tokens alone. Documents are dealt into
    random groups of about GROUP_DOCS, each packed by one task; only the table of
    pieces is moved, not their ids.
    """
    groups = max(1, math.ceil(docs.where(F.col(id_col).isNotNull()).count() / GROUP_DOCS))
    capacity = (length, max_documents or length, max_attention or length * length)

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins, offsets = best_fit(sizes, capacity)
        return (table.drop_columns("group").append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    return (document_pieces(docs, length, end_id, tokenizer, id_col, text_col)
            .withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
            .groupBy("group").applyInArrow(place, _PACKED))


def packed_sequences_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
