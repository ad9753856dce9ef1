"""A fixed-size filter that keeps most unneeded rows out of a shuffle.

Operators that look again at a few documents would otherwise shuffle every text
to join them. The filter is a Bloom bitmap whose size doesn't depend on the data,
so it is safe to broadcast; rows it lets through by chance are dropped by the
exact join that follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import slices, tidy

#: Bytes of the bitmap. About one row in 50 passes by chance at 10 million ids; larger inputs can afford more.
FILTER_BYTES = 1 << 23
PIECES = 32


def _places(ids: np.ndarray, size: int) -> list[np.ndarray]:
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return [(x % np.uint64(size * 8)).astype(np.int64) for x in (mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF))]


def _bitmap(ids: DataFrame, size: int) -> Broadcast:
    """The filter of a table's single column of ids, filled by its tasks and merged piece by piece."""
    @tidy
    def fill(batches):
        bits = np.zeros(size * 8, bool)
        for b in batches:
            for p in _places(b.column(0).to_numpy(), size):
                bits[p] = True
        parts = [zlib.compress(np.packbits(x).tobytes(), 1) for x in np.split(bits, PIECES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(parts, pa.binary())],
                                         names=["piece", "bits"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(size // PIECES, np.uint8)
        for part in table["bits"]:
            total |= np.frombuffer(zlib.decompress(part.as_py()), np.uint8)
        return pa.table({"piece": table["piece"][:1], "bits": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    pieces = (ids.select(F.col(ids.columns[0]).cast("long")).mapInArrow(fill, "piece int, bits binary")
              .groupBy("piece").applyInArrow(merge, "piece int, bits binary").collect())
    filled = {r["piece"]: zlib.decompress(r["bits"]) for r in pieces}
    return ids.sparkSession.sparkContext.broadcast(
        b"".join(filled.get(i, bytes(size // PIECES)) for i in range(PIECES)))


def _sifted(docs: DataFrame, bitmap: Broadcast, size: int, inside: bool, id_col: str,
            work: Callable = iter, schema: str | None = None) -> DataFrame:
    """The rows whose id may be in the filter, or those whose id surely isn't. A null id is in none.

    ``work`` turns batches of these rows into others of the given schema.
    """
    @tidy
    def sift(batches):
        bits = np.frombuffer(bitmap.value, np.uint8)
        for b in slices(batches):
            ids = b.column(id_col).cast(pa.int64())
            found = ids.is_valid().to_numpy(zero_copy_only=False)
            for p in _places(ids.fill_null(0).to_numpy(), size):
                found &= (bits[p >> 3] >> (7 - (p & 7)).astype(np.uint8) & 1).astype(bool)
            yield b.filter(pa.array(found == inside))

    return docs.mapInArrow(lambda batches: work(sift(batches)), schema or docs.schema)


def likely_rows(docs: DataFrame, ids: DataFrame, size: int = FILTER_BYTES, work: Callable = iter,
                schema: str | None = None) -> DataFrame:
    """Rows of docs whose doc_id is in ids, a table of one column of ids, and by chance a few others.

    With ``work``, what that makes of their batches, in the given schema. A mapInArrow of
    its own would take a second Python process for each task and pass the texts on to it.
    """
    return _sifted(docs, _bitmap(ids, size), size, True, "doc_id", work, schema)


def rows_with_ids(docs: DataFrame, ids: DataFrame, size: int = FILTER_BYTES) -> DataFrame:
    """Rows of docs whose doc_id is in ids, a table of one column of ids."""
    found = likely_rows(docs, ids, size)
    return found.join(ids.select(F.col(ids.columns[0]).alias("doc_id")), "doc_id", "left_semi")


def rows_without_ids(docs: DataFrame, ids: DataFrame, size: int = FILTER_BYTES, id_col: str = "doc_id") -> DataFrame:
    """Rows of docs, with all their columns, whose id is null or not in ids."""
    bitmap = _bitmap(ids, size)
    unsure = _sifted(docs, bitmap, size, True, id_col)
    ids = ids.select(F.col(ids.columns[0]).alias("__id"))
    return _sifted(docs, bitmap, size, False, id_col).union(unsure.join(ids, unsure[id_col] == ids["__id"], "left_anti"))
