"""Packing tokenised documents into sequences of fixed capacity by best-two-fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import saved
from shelfline.llm.texts import text_batches

END_ID = 1
BLOCK_ROWS = 32768
CACHED_WORDS = 1 << 20


class WordIds:
    """Token ids of texts, word by word, with a cache of the words seen.

    The vocabulary's tokens never cross white space, so a text's ids are those of its parts
    between spaces and line feeds, one after the other."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        found = [list(map(self.known.get, words)) for words in split]
        new = {word for words, ids in zip(split, found) if None in ids
               for word, own in zip(words, ids) if own is None}
        if new:
            self._learn(list(new))
        for words, ids in zip(split, found):
            if None in ids:
                ids = map(self.known.__getitem__, words)
            yield np.frombuffer(b"".join(ids), "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encodes new words in one call and deals the ids to them by their places."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.cumsum([len(w) + 1 for w in words])
        places = np.array([start for start, _ in found.offsets], np.int64)
        cuts = np.searchsorted(places, ends).tolist()
        first = 0
        for word, last in zip(words, cuts):
            self.known[word] = ids[first:last].tobytes()
            first = last


@lru_cache(1)
def word_ids_of(path: str) -> WordIds:
    """One tokenizer and cache for all tasks of a Python worker."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """(``id_col``, piece, start, length, ids_crc32): documents as token pieces of at most ``capacity``.

    A document is its ids followed by ``end_id``. Only longer ones are cut, every
    ``capacity`` tokens. Null texts count as empty and become the end id alone."""
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_ids = word_ids_of(tokenizer_path)
        for batch in batches:
            rows = []
            found = (ids for texts in text_batches(batch[text_col]) for ids in word_ids(texts))
            for name, ids in zip(batch[id_col], found):
                ids = np.append(ids, np.array(end_id, "<u4"))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((name, piece, start, len(own), zlib.crc32(own.tobytes())))
            yield pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInPandas(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, all between 1 and ``capacity``.

    A sequence starts with the longest piece left and takes the longest that fits until none
    does. If a gap is left, its smallest piece gives way to two unpacked ones whenever
    those fill the widened gap more tightly, until nothing improves."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1)
    taken_from = np.cumsum(left)  # pieces of one length are handed out from the last
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    have = np.flatnonzero(left)

    def take(size: int) -> None:
        nonlocal have
        left[size] -= 1
        if not left[size]:
            have = np.delete(have, np.searchsorted(have, size))

    number = 0
    while len(have):
        own, gap = [], capacity
        while gap and (at := int(np.searchsorted(have, gap, "right"))):
            own.append(int(have[at - 1]))
            take(own[-1])
            gap -= own[-1]
        while gap and len(have):
            small = own[-1]
            fits = have[:np.searchsorted(have, gap + small)]
            if not len(fits):
                break
            mate = np.searchsorted(fits, gap + small - fits, "right") - 1
            mate -= (mate >= 0) & (fits[mate] == fits) & (left[fits] < 2)
            both = np.where(mate >= 0, fits + fits[mate], 0)
            best = int(both.argmax())
            if both[best] <= small:
                break
            own.pop()
            if not left[small]:
                have = np.insert(have, np.searchsorted(have, small), small)
            left[small] += 1
            gap += small - int(both[best])
            for size in (int(fits[best]), int(fits[mate[best]])):
                own.append(size)
                take(size)
            own.sort(reverse=True)
        at = 0
        for size in own:
            taken_from[size] -= 1
            piece = order[taken_from[size]]
            sequence[piece], offset[piece] = number, at
            at += size
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token pieces with their place in sequences of ``capacity`` tokens.

    Returns (``id_col``, piece, start, length, ids_crc32, sequence_id, offset). Pieces are
    dealt by hash to blocks of about 32,768 and each block is packed by one task, which
    leaves at most a sequence or so per block that a single packing could save.
    ``sequence_id`` is unique over all blocks; pieces lie in it without gaps from 0.

    ``tokenizer_path`` defaults to the word vocabulary in the folder TOKENIZER_DIR. Null
    and empty texts become one end token. Rows with a null or repeated id are packed like
    any other. Other columns aren't read; an empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(token_pieces(docs, path, capacity, id_col, text_col), "pieces")
    blocks = max(1, -(-pieces.count() // BLOCK_ROWS))

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(block["length"].to_numpy(), capacity)
        return block.assign(sequence_id=(block["block"].to_numpy().astype(np.int64) << 32) + sequence,
                            offset=offset).drop(columns="block")

    kind = pieces.schema[id_col].dataType.simpleString()
    deal = F.pmod(F.xxhash64(id_col, "piece", "ids_crc32"), F.lit(blocks)).cast("int")
    return pieces.withColumn("block", deal).groupBy("block").applyInPandas(
        packed, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, "
                "sequence_id long, offset long")
