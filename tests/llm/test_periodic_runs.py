"""Periodic runs of words, against brute force."""

import numpy as np

from shelfline.llm.periodic_runs import periodic_runs


def plain_runs(words, least):
    """Every stretch by its definition, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts, least):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs, least).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, least)
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert got[i].collapsed == plain_collapse(words, runs)


def test_runs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(list("abé")[:k], n)) for k in (1, 2, 3) for n in range(0, 60, 2)]
    for _ in range(120):  # repeated pieces, some with a word changed, between other words
        piece = list(rng.choice(["a", "b", "c d", "x"], rng.integers(1, 9)))
        words = [*rng.choice(["a", "q"], 3), *piece * rng.integers(2, 9), *piece[:rng.integers(9)], "q"]
        if rng.random() < 0.4:
            words[rng.integers(len(words))] = "b"
        texts.append("\n ".join(words))
    texts += [None, "", " \t ", texts[-1]]
    for least in (12, 5, 2):
        check(spark, texts, least)


def test_very_long_and_empty(spark):
    docs = spark.createDataFrame([(1, "same " * 200_000), (None, "x y " * 50_000 + "z"), (None, None)],
                                 "doc_id long, text string")
    got = sorted(([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert got == [([], ""), ([(0, 100_000, 2)], "x y z"), ([(0, 200_000, 1)], "same")]
    assert periodic_runs(docs.limit(0)).count() == 0
