"""Probability of a word summed over every way to cut it into vocabulary pieces.

Pieces follow the common convention of marking a word's start with ``▁``.  A
unigram weight per piece makes the probability of a text the sum over all its
segmentations; as no piece spans two words, that sum factorises into words.
Words are handled in arrays: all substrings of one length are looked up at
once, and the recursions run in log space, so words of any length are safe.
"""

from __future__ import annotations

import numpy as np

START = "▁"
MIX = np.uint64(0x9E3779B97F4A7C15)
CELLS = 1_000_000  # lattice cells held in memory at once
SEEN = 1 << 20  # slots of the filter that skips most lookups


class Lattice:
    """Segmentation lattice over a fixed list of ``pieces``.

    Single characters without a piece of their own are spelled by 256 byte
    symbols, whose weights follow the pieces', so every word has a probability.
    ``weights`` are natural logs, one row for each model that shares the pieces.
    """

    def __init__(self, pieces: list[str]):
        self.n_pieces = len(pieces)
        self.size = self.n_pieces + 256
        self.longest = max(map(len, pieces))
        keys = np.zeros(self.n_pieces, np.uint64)
        for length in {len(p) for p in pieces}:
            rows = [i for i, p in enumerate(pieces) if len(p) == length]
            points = self._points("".join(pieces[i] for i in rows), length)
            keys[rows] = self._keys(points, length)[0]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ids = keys[order], order.astype(np.int64)
        self.seen = np.zeros(SEEN, bool)
        self.seen[keys & np.uint64(SEEN - 1)] = True

    @staticmethod
    def _points(text: str, width: int) -> np.ndarray:
        """Code points of words of ``width`` characters, one column for each word."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return np.ascontiguousarray(points.reshape(-1, width).T).astype(np.uint64)

    @staticmethod
    def _keys(points: np.ndarray, length: int, before: np.ndarray | None = None) -> np.ndarray:
        """Keys of all substrings of ``length``; ``before`` holds those one shorter."""
        for k in range(0 if before is None else length - 1, length):
            last = points[k:k + len(points) - length + 1] + np.uint64(1)
            before = (last if before is None else before[:len(last)] ^ last) * MIX
            before ^= before >> np.uint64(29)
        return before

    def _lookup(self, keys: np.ndarray) -> np.ndarray:
        """Piece id of each key, -1 where there is none."""
        ids = np.full(keys.shape, -1)
        maybe = np.nonzero(self.seen[keys & np.uint64(SEEN - 1)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), self.n_pieces - 1)
        ids[maybe] = np.where(self.keys[at] == keys[maybe], self.ids[at], -1)
        return ids

    def _groups(self, words: list[str], models: int):
        """Row numbers, width and edges of words of equal length, in groups that fit in memory.

        Edges are listed by their end as ``(start, ids)``.  Ids from ``size + 1``
        on stand for the characters in ``spelled``, which have no piece.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        starts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
        for same in np.split(order, starts[1:]) if len(words) else ():
            width = int(lengths[same[0]]) + 1
            step = max(1, CELLS // (width * (min(width, self.longest) + models)))
            for at in range(0, len(same), step):
                rows = same[at:at + step]
                points = self._points("".join(START + words[i] for i in rows), width)
                edges, spelled, keys = [[] for _ in range(width + 1)], [], None
                for length in range(1, min(width, self.longest) + 1):
                    keys = self._keys(points, length, keys)
                    ids = self._lookup(keys)
                    if length == 1 and (ids < 0).any():
                        chars, back = np.unique(points[ids < 0], return_inverse=True)
                        ids[ids < 0] = self.size + 1 + back
                        spelled = [self.n_pieces + np.frombuffer(
                            chr(c).encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
                            for c in chars.tolist()]
                    for start in np.flatnonzero((ids >= 0).any(axis=1)):
                        edges[start + length].append((start, ids[start]))
                yield rows, width, edges, spelled

    @staticmethod
    def _extended(weights: np.ndarray, spelled: list[np.ndarray]) -> np.ndarray:
        """Weights by id: the pieces and bytes, then no piece (id -1 or size), then characters."""
        more = [weights[:, s].sum(axis=1, keepdims=True) for s in spelled]
        none = np.full((len(weights), 1), -np.inf)
        return np.concatenate([weights, none, *more], axis=1)

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        """Log of the sum of exponentials, safe where all terms are minus infinity."""
        top = np.maximum(np.max(terms, axis=0), -1e300)
        return top + np.log(np.maximum(sum(np.exp(t - top) for t in terms), 1e-300))

    def _forward(self, edges: list, by_id: np.ndarray, n: int) -> np.ndarray:
        alpha = np.zeros((len(edges), len(by_id), n))
        for end in range(1, len(edges)):
            alpha[end] = self._sum([alpha[start] + by_id[:, np.where(ids < 0, self.size, ids)]
                                    for start, ids in edges[end]])
        return alpha

    def log_probability(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all segmentations, a row for each model."""
        out = np.zeros((len(weights), len(words)))
        for rows, _, edges, spelled in self._groups(words, len(weights)):
            out[:, rows] = self._forward(edges, self._extended(weights, spelled), len(rows))[-1]
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each seen ``counts`` times, under one model."""
        total = np.zeros(self.size)
        for rows, width, edges, spelled in self._groups(words, 1):
            by_id = self._extended(weights[None], spelled)
            alpha = self._forward(edges, by_id, len(rows))[:, 0]
            onward = [[] for _ in range(width + 1)]
            for end, into in enumerate(edges):
                for start, ids in into:
                    onward[start].append((end, np.where(ids < 0, self.size, ids)))
            beta, got = np.zeros((width + 1, len(rows))), np.zeros(by_id.shape[1])
            for start in range(width - 1, -1, -1):
                terms = [beta[end] + by_id[0, ids] for end, ids in onward[start]]
                beta[start] = self._sum(terms) if terms else -1e300
                for (_, ids), term in zip(onward[start], terms):
                    share = np.exp(alpha[start] + term - alpha[-1]) * counts[rows]
                    got += np.bincount(ids, share, len(got))
            total += got[:self.size]
            for char, n in zip(spelled, got[self.size + 1:]):
                np.add.at(total, char, n)
        return total
