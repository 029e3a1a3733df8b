"""Byte-level BPE: encoding and decoding with a published rank file.

Texts are cut into words by the usual pattern for such vocabularies:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No pattern engine runs. Each character gets a class from an array, each class is a function
from matcher state to matcher state, and these functions are composed in parallel for a
whole batch of texts, since composition is associative.
"""

from __future__ import annotations

import base64
import heapq
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import text_batches

# White space as \\s means it: the code points with the Unicode property White_Space.
SPACES = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Letters and numbers of Unicode 16 and 17, which older character databases don't know.
NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)]
NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]

# Character classes. SHORT and LONG are apostrophes before a one- or two-letter ending;
# INNER is white space before more white space or the end, BLANK and BREAK the last
# white space before another character; END follows each text.
LETTER, NUMBER, OTHER, SHORT, LONG, INNER, BLANK, BREAK, END, SAME = range(10)
# Matcher states: a fresh start; inside letters, numbers, others, white space; after a
# single space that the next word takes along; one or two letters before an ending's end.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, TAKES, ONE_MORE, TWO_MORE = STATES = range(8)

ROW = 256
CACHED_WORDS = 1 << 19
SHORT_WORD = 24
CHARS_AT_ONCE = 1 << 20


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """next[class, state] and starts[class, state]: the next state, and whether a word starts here."""
    after = np.zeros((SAME + 1, len(STATES)), np.uint8)
    starts = np.ones((SAME + 1, len(STATES)), bool)
    for kind, inside in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        after[kind] = inside
        starts[kind, [inside, TAKES]] = False
    after[LETTER, [TWO_MORE, ONE_MORE]] = ONE_MORE, FRESH
    starts[LETTER, [TWO_MORE, ONE_MORE]] = False
    for kind, inside in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        after[kind] = inside
        after[kind, [IN_OTHERS, TAKES]] = IN_OTHERS
        starts[kind, [IN_OTHERS, TAKES]] = False
    after[INNER], after[BLANK], after[BREAK], after[END] = IN_SPACES, TAKES, FRESH, FRESH
    starts[INNER, IN_SPACES] = False
    after[SAME], starts[SAME] = STATES, False
    return after, starts


AFTER, STARTS = _machine()


@lru_cache(1)
def code_classes() -> np.ndarray:
    """LETTER, NUMBER, INNER (white space) or OTHER for every code point."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(sys.maxunicode + 1):
        if (kind := unicodedata.category(chr(code))[0]) in kinds:
            classes[code] = kinds[kind]
    for ranges, kind in ((NEW_LETTERS, LETTER), (NEW_NUMBERS, NUMBER)):
        for first, last in ranges:
            classes[first:last + 1] = kind
    classes[SPACES] = INNER
    return classes


def word_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` where a word starts. ``ends`` are the places after each text,
    which hold one code of their own and count as a start."""
    n = len(codes)
    classes = code_classes()[codes]
    classes[ends] = END
    following = np.append(classes[1:], END)
    last = (classes == INNER) & (following != INNER) & (following != END)
    classes[last] = np.where(codes[last] == 32, BLANK, BREAK)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[classes[quotes] != END]
    one, two = (np.append(codes, [0, 0])[quotes + k] for k in (1, 2))
    for ending in ENDINGS:
        met = (one == ord(ending[0])) & ((len(ending) == 1) | (two == ord(ending[-1])))
        classes[quotes[met]] = SHORT if len(ending) == 1 else LONG

    # Compose each row's transition functions, then those of the rows, then fill in the states.
    rows = -(-n // ROW)
    grid = np.full(rows * ROW, SAME, np.uint8)
    grid[:n] = classes
    grid = np.ascontiguousarray(grid.reshape(rows, ROW).T).astype(np.intp) * len(STATES)
    table, whole = AFTER.ravel(), np.tile(np.arange(len(STATES), dtype=np.uint8), (rows, 1))
    for column in grid:
        whole = table[column[:, None] + whole]
    step = 1
    while step < rows:
        whole[step:] = np.take_along_axis(whole[step:], whole[:-step].copy(), axis=1)
        step *= 2
    state = np.append(np.uint8(FRESH), whole[:-1, FRESH])
    begins = np.empty((ROW, rows), bool)
    for i, column in enumerate(grid):
        begins[i] = STARTS.ravel()[column + state]
        state = table[column + state]
    return np.flatnonzero(begins.T.ravel()[:n])


class Vocabulary:
    """A rank file: bytes to ids by cached pair merging, and ids back to bytes."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            pairs = [line.split() for line in f if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.bytes, self.sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.known: dict[bytes, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the adjacent pair of lowest rank is merged, the first of equals
        first, until no pair is in the vocabulary. A heap keeps long words cheap; for short
        ones looking at every pair is quicker."""
        if word in self.ranks:
            return [self.ranks[word]]
        n = len(word)
        if n <= SHORT_WORD:
            rank, none = self.ranks.get, len(self.sizes)
            parts = [word[i:i + 1] for i in range(n)]
            pairs = [rank(word[i:i + 2], none) for i in range(n - 1)]
            while pairs and (least := min(pairs)) < none:
                i = pairs.index(least)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del pairs[i]
                if i:
                    pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
                if i < len(pairs):
                    pairs[i] = rank(parts[i] + parts[i + 1], none)
            return [self.ranks[part] for part in parts]
        end, back = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := self.ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                back[stop] = i
                if (r := self.ranks.get(word[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := self.ranks.get(word[back[i]:stop])) is not None:
                heapq.heappush(heap, (r, back[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i:end[i]]])
            i = end[i]
        return ids

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        data = joined.encode("utf-8", "replace")
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = word_starts(codes, ends)
        places = starts
        if len(data) > len(codes):
            wide = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            places = (np.cumsum(wide) - wide)[starts]
        words = [data[a:b] for a, b in zip(places.tolist(), [*places[1:].tolist(), len(data)])]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = list(map(self.known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                if word not in self.known:
                    self.known[word] = np.array(self.merge(word), np.int32).tobytes()
                found[i] = self.known[word]
        first = 0
        for last in np.searchsorted(starts, ends).tolist():
            yield np.frombuffer(b"".join(found[first:last]), np.int32)
            first = last + 1

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = np.repeat(self.places[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(1)
def vocabulary_of(path: str) -> Vocabulary:
    """One vocabulary and cache for all tasks of a Python worker."""
    return Vocabulary(path)


def rank_file(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks_path: str | None = None) -> DataFrame:
    """(``id_col``, ids, offsets) for every row: its whole text's token ids and the byte at
    which each token starts, so that any run of tokens can be traced to its place.

    ``ranks_path`` defaults to the byte vocabulary in the folder TOKENIZER_DIR. There are no
    special tokens: their strings are ordinary text. Null and empty texts have no tokens;
    repeated rows and null ids come back as they are; other columns aren't read.
    """
    path, kind = rank_file(ranks_path), texts.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = vocabulary_of(path)
        for batch in batches:
            done = 0
            for part in text_batches(batch[text_col], CHARS_AT_ONCE):
                ids = list(vocabulary.encode(part))
                sizes = [vocabulary.sizes[x] for x in ids]
                yield pd.DataFrame({id_col: batch[id_col].iloc[done:done + len(part)].to_numpy(), "ids": ids,
                                    "offsets": [(np.cumsum(s) - s).astype(np.int32) for s in sizes]})
                done += len(part)

    return texts.select(id_col, text_col).mapInPandas(
        encode, f"`{id_col}` {kind}, ids array<int>, offsets array<int>")


def decoded(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that an array of token ids stands for; null for null."""
    path = rank_file(ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = vocabulary_of(path)
        for batch in batches:
            yield pd.Series([None if x is None else vocabulary.decode(np.asarray(x, np.int64)) for x in batch],
                            dtype=object)

    return decode(ids)
