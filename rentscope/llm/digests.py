"""SHA-256 of many texts joined in order, without holding a group of them in memory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(rows: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """(key, sha256) of each key's texts, joined by the separator in ascending order.

    Rows stream through a task sorted by key and order, so only one running digest is
    held, however many rows a key has. Null texts are left out; a key without texts has no row.
    """
    names, between = [key, "sha256"], separator.encode()
    kind = rows.schema[key].dataType.simpleString()

    def digest(batches):
        current, running = None, None
        for b in batches:
            keys, digests = [], []
            for k, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if running is None or k != current:
                    if running is not None:
                        keys.append(current)
                        digests.append(running.hexdigest())
                    current, running = k, hashlib.sha256(t)
                else:
                    running.update(between)
                    running.update(t)
            yield pa.RecordBatch.from_arrays([pa.array(keys, b.schema.field(0).type), pa.array(digests, pa.string())], names=names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], b.schema.field(0).type), pa.array([running.hexdigest()])], names=names)

    return (rows.where(F.col(text).isNotNull()).select(key, F.col(order).alias("__order"), F.col(text).cast("binary").alias("__text"))
            .repartition(key).sortWithinPartitions(key, "__order").select(key, "__text")
            .mapInArrow(digest, f"`{key}` {kind}, sha256 string"))
