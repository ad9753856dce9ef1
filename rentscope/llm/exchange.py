"""Finding fingerprints that several blocks of documents share, without moving the documents.

Every block sorts its distinct 64-bit fingerprints and sends each owner, who is
in charge of one range of values, its slice as Golomb-Rice coded gaps. The owner
compares the slices and answers each with a bitmap: one bit per fingerprint,
in the order sent. A fingerprint that fills a third of the corpus crosses the
network once per block, so no owner is flooded by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE = "block long, owner int, n int, width int, codes binary"
MESSAGE_ARROW = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()),
                           ("width", pa.int32()), ("codes", pa.binary())])
ANSWER = "block long, owner int, n int, bits binary"
ANSWER_ARROW = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()), ("bits", pa.binary())])

#: Values coded at a time, which bounds the bits held unpacked in memory.
CHUNK = 1 << 16


def encode(values: np.ndarray) -> tuple[int, bytes]:
    """Golomb-Rice code of ascending uint64 values: (bits of a remainder, code)."""
    if not len(values):
        return 0, b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(float(values[-1]) / len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = b"".join(
        np.packbits(np.unpackbits(gaps[i:i + CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - width:])
        .tobytes() for i in range(0, len(gaps), CHUNK))
    return width, low + np.packbits(unary).tobytes()


def decode(n: int, width: int, codes: bytes) -> np.ndarray:
    """The n values behind a code."""
    raw = np.frombuffer(codes, np.uint8)
    gaps, at = np.empty(n, np.uint64), 0
    for i in range(0, n, CHUNK):
        m = min(CHUNK, n - i)
        size = (m * width + 7) // 8
        bits = np.zeros((m, 64), np.uint8)
        bits[:, 64 - width:] = np.unpackbits(raw[at:at + size], count=m * width).reshape(m, width)
        gaps[i:i + m] = np.packbits(bits, axis=1).view(">u8").ravel()
        at += size
    ends = np.flatnonzero(np.unpackbits(raw[at:]))[:n]
    gaps += (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    return np.cumsum(gaps, dtype=np.uint64)


def slices(prints: np.ndarray, owners: int) -> Iterator[tuple[int, int, int, np.uint64]]:
    """(owner, start, end, lowest value) of each owner's part of ascending fingerprints."""
    lowest = np.array([-(-(o << 64) // owners) for o in range(owners)], np.uint64)
    at = [*np.searchsorted(prints, lowest).tolist(), len(prints)]
    return ((o, at[o], at[o + 1], lowest[o]) for o in range(owners) if at[o + 1] > at[o])


def messages(block: int, prints: np.ndarray, owners: int) -> pa.RecordBatch:
    """What a block sends: a row for each owner with a fingerprint in its range."""
    rows = [(block, o, b - a, *encode(prints[a:b] - low)) for o, a, b, low in slices(prints, owners)]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(MESSAGE_ARROW)],
                                      schema=MESSAGE_ARROW)


def answer(sent: DataFrame, earlier: bool = False) -> DataFrame:
    """A bitmap for each message: the fingerprints that another block sent too.

    With ``earlier``, those that a block of a smaller number sent.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        counts = table["n"].to_numpy()
        values = np.concatenate([decode(*row) for row in zip(counts.tolist(), table["width"].to_pylist(),
                                                             table["codes"].to_pylist())])
        order = np.argsort(values, kind="stable")
        values = values[order]
        same = values[1:] == values[:-1]
        found = np.zeros(len(values), bool)
        found[order[1:][same]] = True
        if not earlier:
            found[order[:-1][same]] = True
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum(counts)[:-1])]
        return pa.table([table["block"], table["owner"], table["n"], pa.array(bits, pa.binary())], schema=ANSWER_ARROW)

    return sent.select("block", "owner", "n", "width", "codes").groupBy("owner").applyInArrow(compare, ANSWER)


def joined_bits(answers: pa.Table) -> np.ndarray:
    """One flag per fingerprint a block sent, in ascending order of the fingerprints."""
    answers = answers.sort_by("owner")
    parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
             for n, b in zip(answers["n"].to_pylist(), answers["bits"].to_pylist())]
    return np.concatenate(parts) if parts else np.zeros(0, bool)
