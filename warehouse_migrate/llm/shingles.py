"""Hashed word shingles of a text in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WIDTH = 5
#: Space, and tab to carriage return, part words; all other bytes belong to one.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
PLACES = np.random.default_rng(6).integers(1, 1 << 63, WIDTH, np.uint64) | np.uint64(1)


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i modulo 2 ** 64 for i below ``size``, and the inverse powers."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edge = np.flatnonzero(np.diff(BLANK[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(1 << max(12, (len(data) - 1).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``WIDTH`` words; of all words as one run if there are fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    count = max(1, len(words) - WIDTH + 1)
    total = np.zeros(count, np.uint64)
    for place in range(min(WIDTH, len(words))):
        total += words[place : place + count] * PLACES[place]
    return np.unique(mixed(total))


def set_id(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a whole set of hashes."""
    return int((mixed(hashes ^ np.uint64(BASE)).sum(dtype=np.uint64) + np.uint64(len(hashes))).astype(np.int64))
