"""Dealing documents into blocks that a task can hold."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block. A task needs a small multiple of it; larger corpora can afford more.
BLOCK_BYTES = 1 << 23


def block_count(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    return max(1, math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))


def hashed_blocks(texts: DataFrame, count: int) -> DataFrame:
    """(block, doc_id, text) with documents dealt by their id."""
    return texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).alias("block"), "doc_id", "text")


def ordered_blocks(texts: DataFrame, count: int) -> DataFrame:
    """(block, doc_id, text) where a smaller block holds smaller ids only.

    The bounds are quantiles of the ids, one number per block.
    """
    bounds = np.array(texts.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.2 / count)
                      if count > 1 else [], np.int64)

    def number(batches):
        for b in batches:
            yield b.add_column(0, "block", pa.array(np.searchsorted(bounds, b.column("doc_id").to_numpy(), "right")))

    return texts.mapInArrow(number, "block long, doc_id long, text string")
