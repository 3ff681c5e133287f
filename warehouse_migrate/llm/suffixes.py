"""Suffix arrays and common prefixes in numpy, for shards of a few megabytes."""

from __future__ import annotations

import numpy as np

LANES = 1 << 14


def eight_bytes(data: np.ndarray, extra: int = 0) -> np.ndarray:
    """At each position (and ``extra`` beyond the end) the next eight bytes as one number, first byte lowest."""
    padded = np.concatenate([data, np.zeros(8 + extra, np.uint8)])
    size = len(data) + extra
    out = np.zeros(size, np.uint64)
    for place in range(8):
        out |= padded[place : place + size].astype(np.uint64) << np.uint64(8 * place)
    return out


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``data`` in the order of the suffixes that start there, and the rank of each position.

    Larsson and Sadakane's refinement: the ranks after h bytes sort by 2h bytes, and only groups
    that are still equal are sorted again.
    """
    keys = eight_bytes(data).byteswap()
    order = np.argsort(keys)
    ranks = np.empty(len(data) + 1, np.int64)
    slots, members, sorted_keys = np.arange(len(data)), order, keys[order]
    ranks[-1] = -1
    known = 8
    while len(slots):
        head = np.diff(sorted_keys, prepend=~sorted_keys[:1]) != 0
        first = np.flatnonzero(head)
        # A group's rank is the slot of its first member.
        ranks[members] = np.repeat(slots[first], np.diff(np.append(first, len(slots))))
        alone = head & np.append(head[1:], True)
        slots, members = slots[~alone], members[~alone]
        ahead = ranks[np.minimum(members + known, len(data))] + 1
        sorted_keys = (ranks[members].astype(np.uint64) << np.uint64(32)) | ahead.astype(np.uint64)
        again = np.argsort(sorted_keys)
        members, sorted_keys = members[again], sorted_keys[again]
        order[slots] = members
        known *= 2
    return order, ranks[:-1]


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``, up to ``most``.

    Kasai's algorithm: the suffix at the next position shares at most one byte less. Many
    stretches of the text are walked at once, eight bytes at a time.
    """
    size = len(data)
    words = eight_bytes(data, most + 8)
    before = order[np.maximum(rank - 1, 0)]
    shared = np.zeros(size, np.int64)
    stride = -(-size // LANES) or 1
    at = np.arange(0, size, stride)
    length = np.zeros(len(at), np.int64)
    for _ in range(stride):
        if at[-1] >= size:
            at, length = at[:-1], length[:-1]
        length = np.maximum(length - 1, 0)
        going = np.flatnonzero((rank[at] > 0) & (length < most))
        length[rank[at] == 0] = 0
        while len(going):
            here, reach = at[going], length[going]
            differ = words[here + reach] ^ words[before[here] + reach]
            equal = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3)
            length[going] = reach + equal
            going = going[(equal == 8) & (length[going] < most)]
        shared[at] = np.minimum(length, most)
        at = at + 1
    return shared[order]
