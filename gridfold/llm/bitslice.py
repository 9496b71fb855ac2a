"""Fingerprints of 64 bits compared through vertical bit planes."""

from __future__ import annotations

import numpy as np

BITS = np.arange(64, dtype=np.uint64)
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
QUERIES = 64


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane ``b`` holds bit ``b`` of all fingerprints, 64 of them in each word."""
    rows = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    rows[:len(prints)] = prints
    bits = ((rows[None, :] >> BITS[:, None]) & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def near(queries: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, fingerprint)`` of positions that differ in at most ``radius`` bits.

    Each bit position of 64 differences is one bit of a word.  Carry-save
    counters add a plane at a time to all of them; they start at the value from
    which ``radius + 1`` differences overflow.  Words whose differences have all
    overflowed are dropped from the remaining planes.
    """
    size = max(1, int(radius).bit_length())
    start = (1 << size) - 1 - radius
    words = np.arange(planes.shape[1])
    flip = np.where((queries[None, :] >> BITS[:, None]) & np.uint64(1) == 1, FULL, np.uint64(0))
    shape = (len(queries), len(words))
    counters = [np.full(shape, FULL if start >> k & 1 else 0, np.uint64) for k in range(size)]
    over = np.zeros(shape, np.uint64)
    for bit in range(64):
        carry = planes[bit][None, :] ^ flip[bit][:, None]
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            live = (over != FULL).any(axis=0)
            if not live.any():
                return np.zeros(0, np.int64), np.zeros(0, np.int64)
            if 2 * live.sum() <= len(live):
                words, planes, over = words[live], planes[:, live], over[:, live]
                counters = [c[:, live] for c in counters]
    hits = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8), axis=1, bitorder="little")
    query, at = np.nonzero(hits)
    return query, words[at // 64] * 64 + at % 64


def groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first position it is linked with, directly or through others."""
    planes, root = bit_planes(prints), np.arange(len(prints))
    for first in range(0, len(prints), QUERIES):
        i, j = near(prints[first:first + QUERIES], planes, radius)
        inside = j < len(prints)
        a, b = root[i[inside] + first], root[j[inside]]
        for x, y in np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1).T:
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root[root] != root).any():
            root = root[root]
    return root
