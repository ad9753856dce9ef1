"""Word shingles of texts as sets of fingerprints, and their minwise tokens."""

from __future__ import annotations

import string

import numpy as np

from rentscope.llm.hashing import Sums, word_prints

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: Coordinates of a sketch: the number of independent orders in which the smallest shingle is taken.
COORDINATES = 64
_TURN, _SCALE = np.random.default_rng(7).integers(0, 1 << 32, (2, COORDINATES), dtype=np.uint32) | np.uint32(1)


def lowered(text: bytes) -> bytes:
    """The text with A-Z in lower case and all else unchanged."""
    return text.translate(_LOWER)


def whole_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Ascending distinct fingerprints of each text's runs of ``words`` words.

    A text of fewer words has one, of its whole sequence; a text without words none.
    """
    prints, sizes = word_prints([lowered(t) for t in texts])
    sums, at, found = Sums(prints), 0, []
    runs = sums.windows(words)
    for n in sizes.tolist():
        found.append(np.unique(runs[at:at + n - words + 1]) if n >= words
                     else sums.spans(np.array([at]), np.array([at + n])) if n else np.empty(0, np.uint64))
        at += n
    return found


def minwise(sets: list[np.ndarray]) -> np.ndarray:
    """Row per set: the token that comes first in each coordinate's order. Sets must not be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    at = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((values ^ turn) * scale, at) for turn, scale in zip(_TURN, _SCALE)], axis=1)
