"""Fingerprints of all windows of a sequence, by differences of running sums.

The fingerprint of items a..b is the sum of item * BASE**position, modulo 2**64,
divided by BASE**a. Equal windows have equal fingerprints wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

#: A random number for each byte value.
BYTES = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        _POWERS[base] = np.cumprod(known, dtype=np.uint64)
    return _POWERS[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread, so that each bit depends on all."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Sums:
    """Running sums of a sequence of uint64 items."""

    def __init__(self, items: np.ndarray):
        self.n, self.sums = len(items), np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * _powers(BASE, self.n), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the items from each start to before its end."""
        return mixed((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, self.n + 1)[starts])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all windows of one length."""
        n = max(0, self.n - length + 1)
        return mixed((self.sums[length:length + n] - self.sums[:n]) * _powers(_INVERSE, n))


SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_prints(texts: list[bytes], chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint of every word, number of words of each text). Words are runs of other than ASCII white space."""
    prints, counts, a = [], [], 0
    while a < len(texts):
        z, held = a + 1, len(texts[a])
        while z < len(texts) and held + len(texts[z]) <= chunk:
            held += len(texts[z])
            z += 1
        data = np.frombuffer(b" " + b" ".join(texts[a:z]) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(SPACE[data].view(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        prints.append(Sums(BYTES[data]).spans(starts, ends))
        bounds = np.cumsum([1, *(len(t) + 1 for t in texts[a:z])])
        counts.append(np.diff(np.searchsorted(starts, bounds)))
        a = z
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(prints), np.concatenate(counts)
