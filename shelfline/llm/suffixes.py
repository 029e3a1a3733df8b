"""Suffixes of number sequences in order, by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted ``values``: where each one's group of equal values begins."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(fresh, np.arange(len(values)), 0))


def _shared(starts: np.ndarray) -> np.ndarray:
    same = starts[1:] == starts[:-1]
    return np.append(same, False) | np.insert(same, 0, False)


def suffix_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, 8, ... symbols, until all ranks differ.

    A rank is the number of suffixes that begin with less, so equal beginnings share it and the
    last ranks are places in the suffix array. Every text in ``symbols`` must end in a symbol
    that occurs nowhere else, so no comparison runs into the next text. Each round sorts only
    what the one before left equal.
    """
    tied = np.argsort(symbols, kind="stable")
    starts = _group_starts(symbols[tied])
    rank = np.empty(len(symbols), np.int64)
    rank[tied] = starts
    yield rank
    tied, length = tied[_shared(starts)], 1
    while len(tied):
        keys = rank[tied] * len(rank) + rank[tied + length]
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        starts = _group_starts(keys[order])
        rank = rank.copy()
        rank[tied] += starts - _group_starts(rank[tied])
        yield rank
        tied, length = tied[_shared(starts)], 2 * length
