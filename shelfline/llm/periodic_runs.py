"""Periodic runs of words: stretches in which a text repeats itself again and again.

Runs are read off the maximal pairs of a text's suffix tree. Two occurrences of the same words
that differ in the word before and in the word after are a maximal pair; if they are no further
apart than they are long, both lie in one run whose period is their distance. The tree is
walked bottom-up as intervals of equal beginnings (LCP) in the suffix array. Only
neighbouring occurrences count: one in between would mean a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shelfline.llm.suffixes import suffix_ranks
from shelfline.llm.texts import text_batches

MIN_WORDS = 12
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _common_beginnings(ids: np.ndarray, least: int) -> tuple[list[int], list[int]]:
    """Suffixes in order that share ``least`` words or more with a neighbour, and how many with the next one.

    The number is 0 where fewer than ``least`` are shared."""
    ranks = list(suffix_ranks(ids))
    coarse = ranks[min(least.bit_length() - 1, len(ranks) - 1)]
    order = np.flatnonzero(np.bincount(coarse)[coarse] > 1)
    order = order[np.argsort(ranks[-1][order])]
    shared = np.zeros(len(order), np.int64)
    a, b, common = order[:-1], order[1:], shared[:-1]
    for k in reversed(range(len(ranks))):
        common += (ranks[k][a + common] == ranks[k][b + common]).astype(np.int64) << k
    shared[shared < least] = 0
    near = shared > 0
    near[1:] |= shared[:-1] > 0
    return order[near].tolist(), shared[near].tolist()


def _merged(children: list[list[int]]) -> tuple[list[int], list[int]]:
    """All positions in order, and those that weren't in the largest list."""
    children.sort(key=len)
    most, new = children[-1], [at for child in children[:-1] for at in child]
    if 8 * len(new) > len(most):
        most = sorted(most + new)
    else:
        for at in new:
            insort(most, at)
    return most, new


def maximal_runs(ids: np.ndarray, least_words: int) -> set[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in ``ids`` of at least ``least_words`` and two periods.

    ``ids`` holds texts one after the other, each ended by a number that occurs nowhere else."""
    words, found = ids.tolist(), set()
    # Intervals still open, each within the one before: words in common, and its parts' positions.
    intervals: list[tuple[int, list[list[int]]]] = []
    for suffix, common in zip(*_common_beginnings(ids, -(-least_words // 2))):
        positions = [suffix]
        while intervals and intervals[-1][0] > common:
            length, children = intervals.pop()
            positions, new = _merged([*children, positions])
            for at in new:
                i = bisect_left(positions, at)
                for a, b in pairwise(positions[max(i - 1, 0):i + 2]):
                    period = b - a
                    # Different words to the left and to the right make the pair maximal.
                    if period <= length and period + length >= least_words \
                            and (a == 0 or words[a - 1] != words[b - 1]) and words[a + length] != words[b + length]:
                        found.add((a, period + length, period))
        if common:
            if intervals and intervals[-1][0] == common:
                intervals[-1][1].append(positions)
            else:
                intervals.append((common, [positions]))
    return found


def _search(texts: list[str], least_words: int) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text, and its words without the repeats."""
    numbers, split, ids, starts, at = count(), [text.encode().split() for text in texts], [], [], 0
    for words in split:
        number = defaultdict(numbers.__next__)  # no word is shared between texts
        ids += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), [next(numbers)]]
        starts.append(at)
        at += len(words) + 1
    runs = [[] for _ in texts]
    for start, length, period in sorted(maximal_runs(np.concatenate(ids).astype(np.int64), least_words),
                                        key=lambda run: (run[0], run[2])):
        text = bisect_right(starts, start) - 1
        runs[text].append((start - starts[text], length, period))
    for words, own in zip(split, runs):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = compress(words, kept.tolist())
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame, least_words: int = MIN_WORDS, carry: Sequence[str] = ("doc_id",),
                  text_col: str = "text") -> DataFrame:
    """The columns ``carry`` of every document, its periodic runs, and its text without the repeats.

    A run is a longest stretch of words in which every word equals the one ``period`` words
    earlier, for the smallest such period; it spans two periods and ``least_words`` words at least.
    ``runs`` lists (start, length, period) by start and period, in words from 0. ``collapsed`` keeps the
    first period of each run, unless another run repeats it, and all other words, joined by one space.

    Words are what ASCII white space separates. Null and empty texts have no runs and collapse to
    an empty text. Ids may repeat or be null, and other columns aren't read. A text is searched as a
    whole, so its words must fit in a task's memory, with some 200 bytes each.
    """
    found = docs.select(*carry, F.col(text_col).alias("_text"))
    schema = StructType([*found.select(*carry).schema, StructField("runs", RUNS), StructField("collapsed", StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in RUNS.elementType.names]))
        for batch in batches:
            runs, texts = [], []
            for part in text_batches(batch.column("_text").to_pylist()):
                for own, text in _search(part, least_words):
                    runs.append([dict(zip(RUNS.elementType.names, run)) for run in own])
                    texts.append(text)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in carry), pa.array(runs, kind),
                                              pa.array(texts, pa.string())], schema.fieldNames())

    return found.mapInArrow(search, schema)
