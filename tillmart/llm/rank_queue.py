"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue of positions keyed by rank.

    Bits in the lowest bitmap level mark non-empty buckets; bits in higher levels mark non-zero words one level down.
    Finding the minimum rank takes one find-first-set per level, and three levels cover up to 262,144 ranks.
    """

    def __init__(self, rank_count: int):
        self._rank_count = rank_count
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or rank_count > 1:
            rank_count = -(-rank_count // _WORD_BITS)
            self._levels.append([0] * rank_count)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket. Ranks of ``rank_count`` or higher mean "no rank" and are skipped."""
        valid_indices = np.flatnonzero(ranks < self._rank_count)
        if not len(valid_indices):
            return
        order = valid_indices[np.argsort(ranks[valid_indices])]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)]), strict=True
        ):
            if rank not in self._buckets:
                self._buckets[rank] = []
                self._mark(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for words in reversed(self._levels):
            word = words[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        self._unmark(rank)
        return rank, np.concatenate(self._buckets.pop(rank))

    def _mark(self, index: int) -> None:
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] |= 1 << bit

    def _unmark(self, index: int) -> None:
        for words in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
