"""Scoring documents with a masked language model: every word is predicted from both sides.

The network sees the ``WINDOW`` words before and after a masked one. Each neighbour adds
its vector, weighted for its distance and side, a tanh layer follows, and two softmax layers name the word:
the first its group, the second its place in the group, given the group. The product is a
proper distribution over the vocabulary at the cost of two short softmaxes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice, repeat
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import saved
from shelfline.llm.texts import text_batches

WINDOW = 2
WIDTH = 16
SIDE = 32
RARE = 16
VOCABULARY = SIDE * SIDE
COMMON = VOCABULARY - RARE
# Every task holds the counts of words that are at least one in so many, so at most so many words.
# That spares most of a text the join with all counts.
KNOWN = 1 << 20
# Stands before the first and after the last word of a text.
EDGE = VOCABULARY
BATCH = 4096
RATE = 0.5
ROUNDS = 1


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all documents, summed in each task before the shuffle."""
    def parts(found: Counter) -> Iterator[pd.DataFrame]:
        items = iter(found.items())
        while some := list(islice(items, 1 << 16)):
            yield pd.DataFrame(some, columns=["word", "n"])
        found.clear()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for texts in text_batches(batch[text_col]):
                for text in texts:
                    found.update(text.lower().split())
                if len(found) > 1 << 19:
                    yield from parts(found)
        yield from parts(found)

    return docs.select(text_col).mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """Parameters as one flat array, so that Spark can average them by position."""

    SHAPES = {"words": (VOCABULARY + 1, WIDTH), "distance": (2 * WINDOW, WIDTH), "hidden": (WIDTH,),
              "group": (WIDTH, SIDE), "group_bias": (SIDE,), "place": (WIDTH, SIDE), "place_bias": (SIDE, SIDE)}
    SHIFTS = [s for s in range(2 * WINDOW + 1) if s != WINDOW]

    def __init__(self, flat: np.ndarray | None = None):
        if flat is None:
            flat = np.random.default_rng(5).normal(0, 0.3, sum(int(np.prod(s)) for s in self.SHAPES.values()))
        self.flat, at = np.array(flat, np.float32), 0
        for name, shape in self.SHAPES.items():
            setattr(self, name, self.flat[at:at + int(np.prod(shape))].reshape(shape))
            at += int(np.prod(shape))

    def _forward(self, line: np.ndarray):
        """``line`` holds ``WINDOW`` more words at either end than are predicted."""
        n = len(line) - 2 * WINDOW
        vectors = self.words[line]
        hidden = np.tanh(self.hidden + sum(d * vectors[s:s + n] for s, d in zip(self.SHIFTS, self.distance)))
        masked = line[WINDOW:WINDOW + n]
        real = np.flatnonzero(masked != EDGE)
        group, place = np.divmod(masked[real], SIDE)
        seen = hidden[real]
        first = np.exp(np.clip(seen @ self.group + self.group_bias, -30, 30))
        second = np.exp(np.clip(seen @ self.place + self.place_bias[group], -30, 30))
        first /= first.sum(axis=1, keepdims=True)
        second /= second.sum(axis=1, keepdims=True)
        return vectors, hidden, real, group, place, first, second

    def log_chances(self, line: np.ndarray) -> np.ndarray:
        """The log-chance of each word of ``line`` but the outermost, given those around it; 0 at edges."""
        _, hidden, real, group, place, first, second = self._forward(line)
        at, found = np.arange(len(real)), np.zeros(len(hidden))
        found[real] = np.log(first[at, group]) + np.log(second[at, place])
        return found

    def learn(self, line: np.ndarray, rate: float) -> None:
        """One gradient step on the words of ``line``; rare words take steps of their own size."""
        vectors, hidden, real, group, place, first, second = self._forward(line)
        if not len(real):
            return
        at = np.arange(len(real))
        first[at, group] -= 1
        second[at, place] -= 1
        back = np.zeros_like(hidden)
        back[real] = first @ self.group.T + second @ self.place.T
        back *= 1 - hidden * hidden
        seen, step, n = hidden[real], rate / len(real), len(hidden)
        self.group -= step * seen.T @ first
        self.group_bias -= step * first.sum(axis=0)
        self.place -= step * seen.T @ second
        by_group = np.zeros((SIDE, len(real)), np.float32)
        by_group[group, at] = 1
        self.place_bias -= rate * (by_group @ second) / np.maximum(by_group.sum(axis=1), 32)[:, None]
        self.hidden -= step * back.sum(axis=0)
        by_word = np.zeros_like(vectors)
        for k, s in enumerate(self.SHIFTS):
            by_word[s:s + n] += self.distance[k] * back
            self.distance[k] -= step * (vectors[s:s + n] * back).sum(axis=0)
        order = np.argsort(line, kind="stable")
        starts = np.flatnonzero(np.diff(line[order], prepend=-1))
        size = np.diff(starts, append=len(line))
        self.words[line[order[starts]]] -= rate * np.add.reduceat(by_word[order], starts) / np.maximum(size, 8)[:, None]


def pieces(line: np.ndarray) -> Iterator[np.ndarray]:
    """``line`` in batches that overlap by the window."""
    for at in range(0, len(line) - 2 * WINDOW, BATCH):
        yield line[at:at + BATCH + 2 * WINDOW]


class Lexicon(NamedTuple):
    """What tasks know of the frequent words, by rank."""

    ranks: dict[str, int]
    # The network's id of each word, and the log of the word's share of that id; one more row for other words.
    ids: np.ndarray
    shares: np.ndarray


def lexicon(counts: DataFrame) -> tuple[Lexicon, DataFrame]:
    """(the frequent words, (word, share) of all others), from the (word, n) of a corpus.

    The ``COMMON`` commonest words have an id of their own. Others share one of the last ``RARE`` ids
    by their length, and have a share of its chance as large as their share of its occurrences."""
    words = counts.agg(F.sum("n")).first()[0] or 0
    frequent, length = F.col("n") * KNOWN >= words, F.least(F.length("word"), F.lit(RARE))
    known = sorted(counts.where(frequent).collect(), key=lambda r: (-r["n"], r["word"]))
    totals = np.zeros(RARE + 1)
    for r in counts.where(~frequent).groupBy(length.alias("length")).agg(F.sum("n").alias("n")).collect():
        totals[r["length"]] = r["n"]
    for r in known[COMMON:]:
        totals[min(len(r["word"]), RARE)] += r["n"]
    totals = np.log(np.maximum(totals, 1))
    ids, shares = np.arange(len(known) + 1), np.zeros(len(known) + 1)
    for i, r in enumerate(known[COMMON:], COMMON):
        size = min(len(r["word"]), RARE)
        ids[i], shares[i] = VOCABULARY - size, log(r["n"]) - totals[size]
    ids[-1] = 0
    share = F.log("n") - F.array(*map(F.lit, totals.tolist()))[length]
    return Lexicon({r["word"]: i for i, r in enumerate(known)}, ids.astype(np.int16), shares), \
        counts.where(~frequent).select("word", share.alias("share"))


def coded(known: Lexicon, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[str]]]:
    """(ids of all texts with ``WINDOW`` edges around each, and per text its number of words,
    the sum of its known words' log-shares, and its other words)."""
    edge, parts, sizes, shares, others = np.full(WINDOW, EDGE, np.int16), [], [], [], []
    for text in texts:
        words = text.lower().split()
        ranks = np.fromiter(map(known.ranks.get, words, repeat(-1)), np.int32, len(words))
        ids, left = known.ids[ranks], np.flatnonzero(ranks < 0)
        others.append([words[i] for i in left.tolist()])
        ids[left] = [VOCABULARY - min(len(word), RARE) for word in others[-1]]
        parts += [edge, ids]
        sizes.append(len(words))
        shares.append(known.shares[ranks].sum())
    return np.concatenate([*parts, edge]), np.array(sizes), np.array(shares), others


def train(docs: DataFrame, known: Lexicon, text_col: str = "text", rounds: int = ROUNDS) -> np.ndarray:
    """Parameters learned from every document.

    In each round every task runs gradient steps over all of its documents from the same
    start; the networks are then averaged, weighted by their words. The average is a
    grouped sum over parameter positions, so only one network's size reaches the driver."""
    flat = Network().flat
    for turn in range(rounds):
        def local(batches: Iterator[pd.DataFrame], start=flat, rate=RATE * 0.5 ** turn) -> Iterator[pd.DataFrame]:
            network, seen = Network(start), 0
            for batch in batches:
                for texts in text_batches(batch[text_col]):
                    line, sizes, *_ = coded(known, texts)
                    for piece in pieces(line):
                        network.learn(piece, rate)
                    seen += int(sizes.sum())
            if seen:
                yield pd.DataFrame({"at": np.arange(len(network.flat)), "total": network.flat.astype(float) * seen,
                                    "words": float(seen)})

        found = docs.select(text_col).mapInPandas(local, "at int, total double, words double") \
            .groupBy("at").agg((F.sum("total") / F.sum("words")).alias("value")).toPandas()
        if not len(found):
            break
        flat = np.zeros(len(flat), np.float32)
        flat[found["at"]] = found["value"]
    return flat


def pseudo_likelihoods(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rounds: int = ROUNDS) -> DataFrame:
    """(``id_col``, n_words, log_likelihood, per_word) for every document.

    ``log_likelihood`` sums, over all words of the text, the log-chance of the word given its
    neighbours on both sides, under a network trained on all of ``docs``. The network names the
    commonest words and the lengths of all others, which their counts in ``docs`` then tell
    apart. ``per_word`` is the mean, comparable between lengths. Null and blank texts have no words, a
    likelihood of 0 and a null mean. Repeated rows and null ids come back as they are;
    an empty table gives an empty result; other columns aren't read.
    """
    known, others = lexicon(saved(word_counts(docs, text_col), "word-counts"))
    flat = train(docs, known, text_col, rounds)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = Network(flat)
        for batch in batches:
            done = 0
            for texts in text_batches(batch[text_col]):
                line, sizes, shares, left = coded(known, texts)
                chances = np.concatenate([np.zeros(0), *map(network.log_chances, pieces(line))])
                starts = np.cumsum(sizes + WINDOW) - sizes - WINDOW
                sums = np.append(0, np.cumsum(chances))
                yield pd.DataFrame({id_col: batch[id_col].iloc[done:done + len(texts)].to_numpy(), "n_words": sizes,
                                    "log_likelihood": sums[starts + sizes] - sums[starts] + shares, "_word": left})
                done += len(texts)

    own = [id_col, "n_words", "log_likelihood"]
    # Documents without other words get a key of their own, which no word equals, so that they don't meet in one task.
    scored = docs.select(id_col, text_col) \
        .mapInPandas(score, f"`{id_col}` {kind}, n_words long, log_likelihood double, _word array<string>") \
        .withColumn("_row", F.monotonically_increasing_id()) \
        .select("_row", *own, F.explode_outer("_word").alias("_word")) \
        .withColumn("_word", F.coalesce("_word", F.concat(F.lit(" "), F.col("_row"))))
    return scored.join(others, F.col("_word") == F.col("word"), "left") \
        .groupBy("_row", *own).agg(F.sum("share").alias("_share")) \
        .select(id_col, "n_words", (F.col("log_likelihood") + F.coalesce("_share", F.lit(0.0))).alias("log_likelihood")) \
        .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
