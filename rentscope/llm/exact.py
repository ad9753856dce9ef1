"""Exact duplicates by an exchange of compressed fingerprints.

Texts stay where they are read. Only their fingerprints travel, sorted and
Golomb-Rice coded (``exchange``); the texts of the documents that turn out to
share one are then fetched and compared byte for byte.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import exchange
from rentscope.llm.columns import buffers, cut, slices, texts_of, tidy
from rentscope.llm.membership import rows_with_ids

#: Documents whose fingerprints a task holds before it sends them.
BLOCK_DOCS = 1 << 19

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_SENT = pa.schema([*exchange.MESSAGE_ARROW, ("ids", pa.binary()), ("digests", pa.binary())])
_MARKED = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("suspect", pa.bool_())])


def _send(owners: int):
    def block(number: int, ids: list, digests: list) -> pa.RecordBatch:
        ids = np.concatenate(ids)
        digests = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
        prints = digests[:, :8].copy().view(">u8").ravel().astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        ids, digests, prints = ids[order], digests[order], prints[order]
        sent = exchange.messages(number, np.unique(prints), owners)
        spans = [(ids[a:b].tobytes(), digests[a:b].tobytes()) for _, a, b, _ in exchange.slices(prints, owners)]
        return pa.RecordBatch.from_arrays([*sent.columns, *(pa.array(c, pa.binary()) for c in zip(*spans))], schema=_SENT)

    @tidy
    def send(batches):
        number, ids, digests, held = TaskContext.get().partitionId() << 32, [], [], 0
        for b in slices(batches):
            ids.append(b.column("doc_id").to_numpy().copy())  # a view would keep the texts of its batch
            digests.append(b"".join(hashlib.sha256(t.translate(_LOWER)).digest() for t in buffers(b.column("text"))))
            held += b.num_rows
            if held >= BLOCK_DOCS:
                yield block(number, ids, digests)
                number, ids, digests, held = number + 1, [], [], 0
        if held:
            yield block(number, ids, digests)
    return send


@tidy
def _mark(batches):
    """A row per document again, with whether its fingerprint occurred before or elsewhere."""
    for b in batches:
        for ids, digests, n, bits in zip(*(b.column(c).to_pylist() for c in ("ids", "digests", "n", "bits"))):
            digests = np.frombuffer(digests, np.uint8).reshape(-1, 32)
            _, at, times = np.unique(digests[:, :8].copy().view(">u8").ravel(), return_inverse=True, return_counts=True)
            shared = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool) | (times > 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(ids, np.int64)), pa.array([d.tobytes() for d in digests], pa.binary()),
                 pa.array(shared[at])], schema=_MARKED)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; the document with the
    largest id of equal ones stays. A null text equals an empty one. Rows without
    an id are left out; rows that repeat an id count one by one, and stay or go
    together.
    """
    spark = docs.sparkSession
    texts = texts_of(docs, id_col, text_col)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = cut(texts.mapInArrow(_send(owners), f"{exchange.MESSAGE}, ids binary, digests binary"))
    marked = cut(sent.join(exchange.answer(sent).select("block", "owner", "bits"), ["block", "owner"])
                 .select("ids", "digests", "n", "bits").mapInArrow(_mark, "doc_id long, digest binary, suspect boolean"))
    suspects = marked.where("suspect").select("doc_id", "digest").distinct()
    same = (rows_with_ids(texts, suspects.select("doc_id").distinct())
            .select("doc_id", F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256)))
            .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
                                   F.min("text").alias("least"), F.max("text").alias("most"))
            .select("digest", "keep_id", F.when(F.col("least") == F.col("most"), F.col("group_size"))
                    .otherwise(F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long")).alias("group_size")))
    return (marked.join(same, "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
