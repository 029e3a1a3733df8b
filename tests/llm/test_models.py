"""Classifiers, the language model, vector search and page texts."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import html_text, nearest, pseudo_likelihood, site_quality, toxicity
from tests.conftest import data_dir


@pytest.fixture
def large():
    return data_dir("sf0.1")


def unseen(labels, label):
    """Labels in two halves: one to fit on, the other to judge by."""
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    return labels.where(half == 0), {r["doc_id"]: r[label] for r in labels.where(half == 1).collect()}


def test_toxicity_of_unseen_documents(spark, large):
    docs, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    known, held = unseen(labels, "toxic")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, known).collect()}
    assert len(got) == docs.count()
    toxic = [got[d]["toxic"] for d, t in held.items() if t]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert not any(got[d]["toxic"] for d, t in held.items() if not t)


def test_ordinal_regression_shares_weights_across_ordered_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    grades = np.digitize(x @ [2.0, -1.0, 0.0] + rng.logistic(size=3000), [0.0, 1.5, 3.0])
    row, column = (i.ravel() for i in np.indices(x.shape))
    weights, thresholds = toxicity.fit_ordinal(row, column, x.ravel(), grades, 3)
    assert np.abs(weights - [2.0, -1.0, 0.0]).max() < 0.25
    assert np.abs(thresholds - [0.0, 1.5, 3.0]).max() < 0.25


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (2, "fine words", 3)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not any(r["toxic"] for r in toxicity.toxicity_scores(docs, labels).collect())
    assert toxicity.drop_toxic(docs, labels).count() == 3


def test_quality_of_unseen_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    known, held = unseen(labels, "quality")
    kept = {r["doc_id"] for r in site_quality.drop_poor(docs, known, F.col("source"), F.col("lang")).collect()}
    assert np.mean([(d in kept) == (q == 1) for d, q in held.items()]) >= 0.97


def test_sparse_sites_borrow_from_their_host_and_the_rest(spark):
    rows = [("good", "a", 0.9)] * 50 + [("bad", "a", 0.1)] * 50 + [("bad", "b", 0.9), ("new", "a", 0.1)]
    found = site_quality.site_posteriors(spark.createDataFrame(rows, "host string, path string, good double"))
    share = {(r["host"], r["path"]): (r["good"] + r["prior_good"]) / (r["docs"] + r["prior_docs"]) for r in found.collect()}
    assert share["good", "a"] > 0.8 and share["bad", "a"] < 0.2
    assert share["bad", "a"] < share["bad", "b"] < 0.9
    assert 0.1 < share["new", "a"] < 0.5


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "en", 1), (None, "", "s", None, 2), (2, "fine words", "s", "en", 3)] * 2,
                                 "doc_id long, text string, source string, lang string, good int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = site_quality.with_quality(docs, labels, F.col("source"), F.col("lang"))
    assert got.columns == [*docs.columns, "_quality"] and got.count() == 6
    assert site_quality.with_quality(docs.limit(0), labels, F.col("source"), F.col("lang")).count() == 0


def test_network_learns_to_predict_words_from_both_sides(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{a} {a}{b} {b}" for a, b in rng.choice(list("abcdefgh"), (200, 2))) for _ in range(60)]
    shuffled = [" ".join(rng.permutation(t.split())) for t in texts[:20]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + shuffled)] + [(900, None, 0), (None, " ", 0)],
                                 "doc_id long, text string, n_words int")
    got = {r["doc_id"]: r for r in pseudo_likelihood.pseudo_likelihoods(docs, rounds=3).collect()}
    assert len(got) == 82 and got[0]["n_words"] == 600
    assert got[900]["per_word"] is None and got[None]["log_likelihood"] == 0
    ordered, mixed = (np.mean([got[i]["per_word"] for i in own]) for own in (range(60), range(60, 80)))
    assert ordered > mixed
    assert pseudo_likelihood.pseudo_likelihoods(docs.limit(0)).count() == 0


@pytest.mark.parametrize("known", [1 << 20, 1200])
def test_rare_words_are_told_apart_by_their_counts(spark, monkeypatch, known):
    """Made-up words of one length, all outside the network's vocabulary: only their counts differ."""
    monkeypatch.setattr(pseudo_likelihood, "KNOWN", known)
    common = " ".join(f"c{i}" for i in range(pseudo_likelihood.COMMON)) + " "
    seldom = " ".join(f"seldom{i}" for i in range(10, 60))
    docs = spark.createDataFrame([(0, common * 12), *[(i, seldom) for i in range(1, 9)],
                                  (20, " ".join(f"gibber{i}" for i in range(10, 60)))], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudo_likelihood.pseudo_likelihoods(docs).collect()}
    assert len(got) == 10 and got[20]["n_words"] == 50
    assert abs(got[1]["per_word"] - got[20]["per_word"] - np.log(8)) < 1e-6


def test_network_chances_sum_to_one():
    network = pseudo_likelihood.Network()
    around = np.array([3, 4, 0, 5, 6])
    total = sum(np.exp(network.log_chances(np.r_[around[:2], word, around[3:]])[0])
                for word in range(pseudo_likelihood.VOCABULARY))
    assert abs(total - 1) < 1e-4


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 400)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 32)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:730] = x[0]
    rows = [(i, [float(v) for v in x[i]], 0) for i in range(1500)]
    odd = [(2000, None, 0), (2020, [0.0] * 24, 0), (2040, [float("inf")] * 24, 0), rows[20]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, own in found.items():
        own.sort()
        assert [r for r, _, _ in own] == list(range(1, 21))
        assert np.allclose([s for _, _, s in own], [x[query] @ x[v] for _, v, _ in own])
        want = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(x[query] @ x[i], 9), i))[:20]
        hits += len({v for _, v, _ in own} & set(want))
    assert hits >= 0.9 * 20 * len(found)
    few = nearest.nearest_vectors(vectors.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert len(few) == 4
    assert nearest.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_page_text_is_the_article(spark):
    page = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul><li><a href="/x">menu</a></ul></nav><!-- <p>hidden</p> -->
        <div class="ad">buy</div><article><h1>Head &amp; line</h1><p><b>First   part&nbsp;of it,
        which is long enough<br>to stand out.<p>Short.</p><form><input value=x>send</form>
        <div class="comments"><p>reader says</p></div></article><footer>end</footer>"""
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, "u", None, "x"), (None, None, "", "x"),
                                   (3, "u", "<div>a &lt; b</div>", "x"), (4, "u", "<a href=\"x", "x")],
                                  "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.page_texts(pages).collect()}
    want = "Head & line\n\nFirst part of it, which is long enough to stand out.\n\nShort."
    assert got == {1: (want, len(want)), 2: ("", 0), None: ("", 0), 3: ("a < b", 5), 4: ("", 0)}


def test_page_without_an_article_element():
    page = "<body><div><a href=a>one</a><a href=b>two</a><a href=c>three</a></div><div id=text><p>" \
        + "</p><p>".join(["A sentence of the page's main text, long enough to count."] * 4) + "</p></div></body>"
    assert html_text.main_text(page) == "\n\n".join(["A sentence of the page's main text, long enough to count."] * 4)


def test_page_text_in_several_sibling_containers():
    a, b = (f"{x} sentence of the page's main text. " * 11 for x in ("First", "Second"))
    page = f"<body><div><a href=a>one</a><a href=b>two</a></div><h1>Headline</h1><div><section><p>{a}</p><p>{a}</p></section>" \
        f"<section><p>{b}</p><p>{b}</p><p>{b}</p><p>{b}</p></section></div><div><a href=c>three</a></div></body>"
    assert html_text.main_text(page).split("\n\n") == ["Headline", *[a.strip()] * 2, *[b.strip()] * 4]


def test_only_whole_names_set_parts_of_a_page_aside():
    long = "A sentence of the page's main text, long enough to count."
    page = f"""<article class="post has-sidebar"><h2 id="search">Search</h2><p>{long}</p><p>{long} <a href="/find?id=share">Link</a></p>
        <section id="related-work"><p>{long}</p></section><div class="big ad"><p>buy</p></div><p id=share>send</p></article>"""
    assert html_text.main_text(page).split("\n\n") == ["Search", long, f"{long} Link", long]
    assert html_text.main_text(f"<div class=search><p>{long}</p><p>{long}</p></div><p>Short.</p>").startswith(long)


def test_parts_beside_an_article_element_are_never_the_article():
    short, advert = "A short note about nothing much, kept whole.", "Buy this now, it is the best you can get today. " * 20
    page = f"<body><div class=ad><p>{advert}</p></div><article><p>{short}</p><div class=comments><p>{advert}</p></div></article></body>"
    assert html_text.main_text(page) == short


def test_joined_names_set_parts_aside():
    long = "A sentence of the page's main text, long enough to count."
    for name in ("sidebar-box", "comment-list", "comments-section", "cookie-banner", "site_footer", "top-nav"):
        assert html_text.main_text(f"<article><p>{long}</p><div class='x {name}'><p>{long} No.</p></div></article>") == long
    for name in ("has-sidebar", "related-work", "binary-search", "advanced"):
        assert html_text.main_text(f"<article><p>{long}</p><div id={name}><p>Yes.</p></div></article>") == f"{long}\n\nYes."


def test_short_blocks_of_other_containers_stay():
    long = "A sentence of the page's main text, long enough to count."
    page = f"<div><a href=a>one</a> <a href=b>two</a></div><div><p>{long}</p><p>{long}</p><p>{long}</p></div>" \
        f"<div><p>{long}</p><p>Short one.</p></div><div><a href=c>three</a></div>"
    assert html_text.main_text(page).split("\n\n") == [long] * 4 + ["Short one."]


def test_broken_pages_take_time_in_proportion():
    start = time.perf_counter()
    text = html_text.main_text("<article><p>one" + "<b>x<h2>y" * 100_000 + "</i>" * 100_000 + "<td>z" * 50_000)
    assert text.startswith("one") and time.perf_counter() - start < 60
