"""Benchmark passages in documents, against brute force."""

import re

import numpy as np

from shelfline.llm import decontamination

SCHEMA = "doc_id long, text string, n_words string"


def words_of(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[at:at + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return len(words), hit, found - {None}


def made_up_rows(rng):
    """Few different words, so that passages meet by chance, and passages put in on purpose."""
    def text(n):
        return " ".join(rng.choice(["a", "b", "The", "é", "x1"], n))
    items = [(i, text(n)) for i, n in enumerate([30, 12, 10, 9, 4, 25])]
    items += [(6, "unseen"), (7, None), (8, " -- "), (None, text(11)), (0, text(14)), (9, items[0][1]), (10, "zz yy xx")]
    texts = [text(n) for n in rng.integers(0, 60, 40)]
    texts += [None, "", "?!", "UNSEEN", f"{text(5)}, {items[0][1].upper()}! {items[1][1]}", "zz yy xx, zz-yy_xx; zz yy"]
    return items, [(i, t, "taken") for i, t in enumerate(texts)] + [(None, texts[0], None), (3, items[5][1], "")]


def check(spark, items, docs, window=10):
    found = decontamination.benchmark_spans(
        spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), window)
    got = sorted((str(r.doc_id), r.n_words, [w for s in r.spans for w in range(s.start, s.end)], sorted(r["items"]))
                 for r in found.collect())
    want = []
    for doc_id, text, _ in docs:
        n, hit, own = plain_search(text, items, window)
        want.append((str(doc_id), n, sorted(hit), sorted(own)))
    assert got == sorted(want)


def test_spans_match_brute_force(spark):
    rng = np.random.default_rng(5)
    for window in (10, 4):
        check(spark, *made_up_rows(rng), window)


def test_benchmark_in_several_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PHRASE_WORDS", 40)
    monkeypatch.setattr(decontamination, "ITEM_PIECE", 7)
    check(spark, *made_up_rows(np.random.default_rng(6)))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "One two", "")], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.benchmark_spans(docs, items).collect()] == [(1, 2, [], [])]
    assert decontamination.benchmark_spans(docs.limit(0), docs.withColumn("item_id", docs.doc_id)).count() == 0


def test_a_very_long_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = [(1, "w3 w4 " * 400_000 + passage + " w0" * 400_000, "")]
    found = decontamination.benchmark_spans(spark.createDataFrame(docs, SCHEMA),
                                            spark.createDataFrame([("q", passage)], "item_id string, text string")).first()
    assert (found.n_words, found.spans, found["items"]) == (1_200_012, [(800_000, 800_012)], ["q"])
