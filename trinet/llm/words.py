"""Hashes of the words and word runs of many texts at once."""

from __future__ import annotations

import numpy as np

_SEED = np.random.default_rng(20261101)
_BYTE = _SEED.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]  # A-Z count as a-z
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PIECE = 1 << 20


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, their order included."""
    b = np.atleast_1d(b)
    x = a * np.uint64(0xD6E8FEB86659FD93) + (b ^ (b >> np.uint64(31))) * np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xE7037ED1A0B428DB)
    x ^= x >> np.uint64(29)
    return x


def _powers(base: int) -> np.ndarray:
    factors = np.full(_PIECE + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWER, _BACK = _powers(_BASE), _powers(_INVERSE)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and how many words stand before each text.

    Words are what blanks and line breaks separate in UTF-8 bytes; A-Z count as a-z.
    """
    blank = _BLANK[data]
    inside = np.flatnonzero(~blank)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:] |= blank
    starts = np.flatnonzero(edge[:-1] & ~blank)
    edge = np.r_[blank, True]
    edge[offsets[1:]] = True
    ends = np.flatnonzero(edge[1:] & ~blank) + 1
    hashes = np.empty(len(starts), np.uint64)
    # Piece by piece, so that little besides the words is held for a very long text.
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _PIECE, side="right")))
        s, e = starts[first:last] - at, ends[first:last] - at
        if e[-1] > _PIECE:  # one word longer than a piece: its pieces' hashes in a row
            whole = np.zeros(1, np.uint64)
            for k in range(0, int(e[0]), _PIECE):
                part = data[at + k : min(at + k + _PIECE, ends[first])]
                whole = mix(whole, (_FOLDED[part] * _POWER[: len(part)]).sum(dtype=np.uint64, keepdims=True))
            hashes[first] = whole[0]
        else:
            sums = np.zeros(int(e[-1]) + 1, np.uint64)
            np.cumsum(_FOLDED[data[at : at + e[-1]]] * _POWER[: e[-1]], out=sums[1:])
            hashes[first:last] = (sums[e] - sums[s]) * _BACK[s]
        first = last
    return mix(hashes, np.uint64(1)), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a text, and how many stand before each text.

    A text of fewer words is one run; a text without words has none.
    """
    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = mix(runs, words[k : k + len(runs)])
    count = np.diff(before)
    number = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.r_[0, np.cumsum(number)]
    at = np.repeat(before[:-1] - offsets[:-1], number) + np.arange(offsets[-1])
    found = np.zeros(len(at), np.uint64)
    inside = at < len(runs)
    found[inside] = runs[at[inside]]
    for i in np.flatnonzero((count > 0) & (count < width)):
        run = np.full(1, count[i], np.uint64)
        for word in words[before[i] : before[i + 1]]:
            run = mix(run, np.full(1, word))
        found[offsets[i]] = run[0]
    return found, offsets
