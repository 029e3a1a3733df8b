"""Benchmark passages in training documents, found through an FM-index of each shard.

A shard is a run of documents in one task. Its words are indexed by a wavelet matrix over the
Burrows-Wheeler transform. All phrases are searched backwards at once by rank queries, their
places come from sampled suffix positions, and overlapping places merge into spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shelfline.llm.groups import saved
from shelfline.llm.suffixes import suffix_ranks
from shelfline.llm.texts import text_batches

WINDOW = 10
SAMPLE = 8
SHARD_WORDS = 1 << 19
PHRASE_WORDS = 1 << 20
ITEM_PIECE = 4096
BYTES_AT_ONCE = 1 << 22

# ASCII letters in lower case and digits make words, as does everything beyond ASCII.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lower case, in lists of bounded size."""
    data = (text or "").encode().translate(_WORD_BYTES)
    at = 0
    while at < len(data):
        cut = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if cut < 0 else cut
        yield data[at:end].split()
        at = end


@dataclass
class Phrases:
    """Windows of benchmark items; words are numbered from 1."""

    numbers: dict[bytes, int]
    # By length: the different windows, and the items of window i in owners[bounds[i]:bounds[i + 1]].
    windows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    # The length of the shortest window that holds a word.
    shortest: np.ndarray
    items: list


def _phrases(pieces: Iterable[tuple[object, list[bytes]]], window: int) -> Phrases:
    numbers: dict[bytes, int] = {}
    items: dict[object, int] = {}
    found, owners = defaultdict(list), defaultdict(list)
    for item, words in pieces:
        ids = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int32)
        own = np.lib.stride_tricks.sliding_window_view(ids, min(window, len(ids)))
        found[own.shape[1]].append(own)
        owners[own.shape[1]].append(np.full(len(own), items.setdefault(item, len(items))))
    windows, shortest = [], np.full(len(numbers) + 1, np.iinfo(np.int32).max)
    for length in sorted(found, reverse=True):
        different, which = np.unique(np.concatenate(found[length]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.reshape(-1), np.concatenate(owners[length])]), axis=1)
        windows.append((different, pairs[1], np.searchsorted(pairs[0], np.arange(len(different) + 1))))
        shortest[different] = length
    return Phrases(numbers, windows, shortest, list(items))


def phrase_blocks(items: DataFrame, window: int, item_col: str, text_col: str) -> Iterator[Phrases]:
    """The items' windows in blocks of at most about ``PHRASE_WORDS`` words; one empty block if there are none."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                words = [word for part in words_of(text) for word in part]
                rows += [(item, b" ".join(words[at:at + ITEM_PIECE + window - 1]))
                         for at in range(0, max(len(words) - window + 1, min(len(words), 1)), ITEM_PIECE)]
            yield pd.DataFrame(rows, columns=["item", "words"])

    schema = StructType([StructField("item", items.schema[item_col].dataType), StructField("words", BinaryType())])
    pieces = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).mapInPandas(cut, schema)
    block, size, blocks = [], 0, 0
    for row in pieces.distinct().toLocalIterator():
        words = bytes(row.words).split()
        if size + len(words) > PHRASE_WORDS:
            yield _phrases(block, window)
            block, size, blocks = [], 0, blocks + 1
        block.append((row.item, words))
        size += len(words)
    if block or not blocks:
        yield _phrases(block, window)


class WordIndex:
    """FM-index of a word sequence in which 0 ends each stretch of words, the last one included."""

    def __init__(self, words: np.ndarray):
        ends = words == 0
        for rank in suffix_ranks(np.where(ends, np.cumsum(ends), words + ends.sum())):
            pass
        suffixes = np.empty(len(words), np.int64)
        suffixes[rank] = np.arange(len(words))
        before = words[suffixes - 1]
        # Where a stretch begins is always sampled, so no search for a place crosses an end.
        self.sampled = (suffixes % SAMPLE == 0) | (before == 0)
        self.sample_number = np.cumsum(self.sampled, dtype=np.int32) - 1
        self.samples = suffixes[self.sampled]
        self.first = np.append(0, np.cumsum(np.bincount(words)))
        self.planes = []
        for bit in reversed(range(int(words.max()).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            count = np.append(0, np.cumsum(ones)).astype(np.int32)
            self.planes.append((bit, len(words) - int(count[-1]), count))
            before = np.concatenate([before[~ones], before[ones]])

    def _earlier(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place, among suffixes that begin with ``words``, of what precedes suffix ``at``."""
        start = np.zeros_like(at)
        for bit, zeros, count in self.planes:
            one = (words >> bit & 1).astype(bool)
            at = np.where(one, zeros + count[at], at - count[at])
            start = np.where(one, zeros + count[start], start - count[start])
        return self.first[words] + at - start

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """The suffix that begins one word earlier."""
        words, inner = np.zeros_like(at), at
        for bit, zeros, count in self.planes:
            one = count[inner + 1] > count[inner]
            inner = np.where(one, zeros + count[inner], inner - count[inner])
            words |= one.astype(np.int64) << bit
        return self._earlier(words, at)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the rows of ``phrases``."""
        which = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.sampled))
        for column in reversed(range(phrases.shape[1])):
            words = phrases[which, column]
            low, high = self._earlier(words, low), self._earlier(words, high)
            there = low < high
            which, low, high = which[there], low[there], high[there]
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(which, counts), self._positions(at)

    def _positions(self, at: np.ndarray) -> np.ndarray:
        found, left, steps = np.empty(len(at), np.int64), np.arange(len(at)), 0
        while len(left):
            known = self.sampled[at]
            found[left[known]] = self.samples[self.sample_number[at[known]]] + steps
            left, at, steps = left[~known], self._previous(at[~known]), steps + 1
        return found


def _stretches(ids: np.ndarray, shortest: np.ndarray) -> np.ndarray:
    """Positions that a window can cover: known words in stretches as long as their shortest window."""
    for _ in range(2):
        ends = np.flatnonzero(ids == 0)
        room = np.repeat(np.diff(ends, prepend=-1), np.diff(ends, prepend=-1)) - 1
        ids = np.where(room >= shortest[ids], ids, 0)
    return np.flatnonzero(ids)


class Shard:
    """Documents whose words wait to be indexed, and what is found in them."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.words, self.docs, self.places, self.size = [], [], [], 0

    def add(self, ids: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> None:
        """Adds words by number (0: in no phrase, and after each document); ``starts`` says where ``docs`` begin."""
        at = _stretches(ids, self.phrases.shortest)
        if len(at):
            new = np.arange(len(at)) + np.cumsum(np.diff(at, prepend=at[0]) > 1)
            words, doc, place = (np.zeros(new[-1] + 2, np.int64) for _ in range(3))
            number = np.searchsorted(starts, at, "right") - 1
            words[new], doc[new], place[new] = ids[at], docs[number], at - starts[number]
            self.words.append(words)
            self.docs.append(doc)
            self.places.append(place)
            self.size += len(words)

    def search(self, spans: list[list], items: list[set]) -> None:
        """Adds the spans and items found to those of each document, and empties the shard."""
        if not self.size:
            return
        words, doc, place = (np.concatenate(x) for x in (self.words, self.docs, self.places))
        index, change = WordIndex(words), np.zeros(len(words) + 1, np.int64)
        for windows, owners, bounds in self.phrases.windows:
            which, at = index.find(windows)
            np.add.at(change, at, 1)
            np.add.at(change, at + windows.shape[1], -1)
            for d, w in np.unique(np.stack([doc[at], which]), axis=1).T.tolist():
                items[d].update(owners[bounds[w]:bounds[w + 1]].tolist())
        edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
        for d, start, length in zip(doc[edges[:, 0]].tolist(), place[edges[:, 0]].tolist(),
                                    (edges[:, 1] - edges[:, 0]).tolist()):
            spans[d].append((start, start + length))
        self.__init__(self.phrases)


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _search_texts(texts: list[str | None], phrases: Phrases) -> tuple[list[int], list[list], list[set]]:
    """Word count, spans and item numbers of each text."""
    lengths, spans, items = [], [[] for _ in texts], [set() for _ in texts]
    shard, number = Shard(phrases), 0
    for batch in text_batches(texts):
        ids, starts, at = [], [], 0
        for text in batch:
            starts.append(at)
            for words in words_of(text):
                ids.append(np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int32, len(words)))
                at += len(words)
            lengths.append(at - starts[-1])
            ids.append(np.zeros(1, np.int32))
            at += 1
        shard.add(np.concatenate(ids), np.arange(number, number + len(batch)), np.array(starts))
        number += len(batch)
        if shard.size >= SHARD_WORDS:
            shard.search(spans, items)
    shard.search(spans, items)
    return lengths, spans, items


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: Sequence[str] = ("doc_id",),
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The columns ``carry`` of every document, and what it shares with benchmark items.

    ``n_words`` counts its words, ``spans`` are the word ranges (start, end) inside occurrences of
    ``window`` consecutive words of an item, and ``items`` the different ids of those items. Words are
    compared in lower case without punctuation. An item with fewer words, but not none, counts
    whole.

    Benchmark items reach the tasks in blocks of at most about a million words. Each block takes
    one pass over the documents, so a benchmark of any size is searched whole. Null texts
    have no words. Items without an id mark words but aren't listed; items sharing an id count as
    one. Each document row is judged by itself, also if ids repeat or are null. Empty tables
    give no rows and no spans. Other columns aren't read.
    """
    item_type = benchmark.schema[item_col].dataType
    found = docs.select(*carry, F.col(text_col).alias("_text"), F.lit(None).cast(SPANS).alias("spans"),
                        F.lit(None).cast(ArrayType(item_type)).alias("items"))
    kept = StructType([*found.select(*carry).schema, StructField("n_words", LongType()), StructField("spans", SPANS),
                       StructField("items", ArrayType(item_type))])
    blocks = phrase_blocks(benchmark, window, item_col, item_text_col)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        schema = StructType([*kept, found.schema["_text"]]) if following else kept
        found = _pass(found, block, schema)
        if following:
            found = saved(found, "benchmark-spans").drop("n_words")
        block = following
    return found


def _pass(docs: DataFrame, block: Phrases, schema: StructType) -> DataFrame:
    """Adds what the phrases of ``block`` find to ``spans`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    columns = schema.fieldNames()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            known = {name: batch.column(name) for name in batch.schema.names}
            lengths, spans, items = _search_texts(known["_text"].to_pylist(), phrases)
            spans = [_merged([(s["start"], s["end"]) for s in earlier or ()] + own)
                     for earlier, own in zip(known["spans"].to_pylist(), spans)]
            items = [list({*(earlier or ()), *(phrases.items[i] for i in own)} - {None})
                     for earlier, own in zip(known["items"].to_pylist(), items)]
            known |= {"n_words": pa.array(lengths, pa.int64()), "spans": pa.array(spans, known["spans"].type),
                      "items": pa.array(items, known["items"].type)}
            yield pa.RecordBatch.from_arrays([known[name] for name in columns], columns)

    return docs.mapInArrow(search, schema)


def span_words(spans: Column) -> Column:
    """How many words ``spans`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
