"""Document quality: a text classifier's evidence combined with what its site is known for."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import saved
from shelfline.llm.samples import labelled_sample

SAMPLE_ROWS = 16384
FEATURES = ["words", "word_length", "distinct", "repeats", "capitals", "digits", "marks", "odd_marks", "lines",
            "distinct_lines"]


def features(text: str | None) -> list[float]:
    """Shape of a text: length, repetition, capitals, digits, punctuation and lines."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    if not words:
        return [0.0] * len(FEATURES)
    data = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = data[65:91].sum() + data[97:123].sum() + data[192:].sum() + 1
    marks = data[33:48].sum() + data[58:65].sum() + data[91:97].sum() + data[123:127].sum()
    plain = data[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]].sum()
    repeats = sum(map(eq, words, words[1:]))
    return [np.log1p(len(words)), np.log(len(text) / len(words)), np.log(len(set(words)) / len(words) ** 0.8),
            repeats / len(words), data[65:91].sum() / letters, data[48:58].sum() / letters, marks / len(words),
            (marks - plain + data[33]) / len(words), np.log1p(len(lines) / len(words)), len(set(lines)) / len(lines)]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros(x.shape[1])
    penalty = ridge * len(x) * np.r_[np.ones(x.shape[1] - 1), 1e-6]
    for _ in range(steps):
        chance = 1 / (1 + np.exp(np.clip(-x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(penalty + 1e-9)
        change = np.linalg.solve(curve, x.T @ (y - chance) - penalty * weights)
        weights += change
        if np.abs(change).max() < 1e-8:
            break
    return weights


@dataclass
class TextModel:
    """Logistic regression on standardised features; ``base`` is the share of good documents."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float

    def evidence(self, text: str | None) -> float:
        """Log-odds that the text alone adds to its site's; 0 for a text without words."""
        found = np.array(features(text))
        if not found.any():
            return 0.0
        score = (found - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return float(np.clip(score - np.log(self.base / (1 - self.base)), -30, 30))


def fit_text_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Fits the document classifier on at most ``sample_rows`` labelled documents.

    Only their features reach Spark's driver. Without a good and a bad document the text
    counts for nothing."""
    @F.pandas_udf("array<double>")
    def shape(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col) \
        .select("label", shape("text").alias("x")).collect()
    y = np.array([float(r["label"] > 0) for r in rows])
    base = (y.sum() + 1) / (len(y) + 2)
    nothing = np.zeros(len(FEATURES))
    if not 0 < y.sum() < len(y):
        return TextModel(nothing, nothing + 1, np.r_[nothing, np.log(base / (1 - base))], base)
    x = np.array([r["x"] for r in rows])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    return TextModel(centre, scale, fit_logistic((x - centre) / scale, y), base)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_posteriors(scores: DataFrame) -> DataFrame:
    """(host, path, docs, good, prior_docs, prior_good) from (host, path, good) per document.

    ``good`` is the classifier's chance, so every document counts and none needs a label.
    The share of good documents of a host is drawn to the global share, and that of a path
    to its host's, each as if ``prior_docs`` more documents had been seen. How many is
    estimated from how much hosts differ beyond chance: the more alike they are, the
    more they borrow from each other. Paths borrow as strongly from their host.
    """
    paths = saved(scores.groupBy("host", "path").agg(F.count(F.lit(1)).alias("docs"), F.sum("good").alias("good")),
                  "sites")
    hosts = paths.groupBy("host").agg(F.sum("docs").alias("host_docs"), F.sum("good").alias("host_good"))
    every = hosts.agg(F.sum("host_docs"), F.sum("host_good"), F.sum(F.col("host_docs") ** 2), F.count(F.lit(1)),
                      F.sum(F.col("host_good") ** 2 / F.col("host_docs"))).first()
    n, good, squares, count, between = (float(x or 0) for x in every)
    share = (good + 1) / (n + 2)
    spread = between - n * (good / n) ** 2 - (count - 1) * share * (1 - share) if n else 0.0
    variance = max(spread / max(n - squares / n, 1.0), 1e-4) if n else 1e-4
    strength = max(1.0, share * (1 - share) / variance - 1)
    host_share = (F.col("host_good") + F.lit(strength * share)) / (F.col("host_docs") + F.lit(strength))
    return paths.join(hosts, "host").select(
        "host", "path", "docs", "good", F.lit(strength).alias("prior_docs"),
        (host_share * F.lit(strength)).alias("prior_good"))


def with_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``docs`` with ``_quality``: the chance that a document is good, given its text and its site.

    The odds of a document are its site's, estimated without the document itself, times
    the classifier's evidence. ``host`` and ``path`` name the two levels of a site; null
    counts as a level of its own. Documents without words are judged by their site alone.
    Every row comes back once, repeated rows too; an empty table gives an empty result.

    Texts are scored twice, once for the sites' sums and once for the result, which
    is cheaper than shuffling or writing them.
    """
    model = fit_text_model(docs, labels, label_col, id_col, text_col)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(t) for t in texts], dtype="float64")

    own = 1 / (1 + F.exp(-(F.col("_evidence") + F.lit(float(np.log(model.base / (1 - model.base)))))))
    level = {"_host": F.coalesce(host.cast("string"), F.lit("")), "_path": F.coalesce(path.cast("string"), F.lit(""))}
    scores = docs.select(*(c.alias(n[1:]) for n, c in level.items()), evidence(F.col(text_col)).alias("_evidence"))
    sites = saved(site_posteriors(scores.select("host", "path", own.alias("good"))), "sites")
    sites = sites.select(*(F.col(c).alias(f"_{c}") for c in sites.columns))
    site = (F.greatest(F.col("_good") - own, F.lit(0.0)) + F.col("_prior_good")) \
        / (F.col("_docs") - 1 + F.col("_prior_docs"))
    site = F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6))
    return docs.withColumns(level).withColumn("_evidence", evidence(F.col(text_col))).join(sites, ["_host", "_path"]) \
        .withColumn("_quality", 1 / (1 + F.exp(-(F.col("_evidence") + _odds(site))))) \
        .select(*(F.col(f"`{c}`") for c in docs.columns), "_quality")


def drop_poor(docs: DataFrame, labels: DataFrame, host: Column, path: Column, least: float = 0.5,
              **columns: str) -> DataFrame:
    """The documents whose quality is at least ``least``, with all their columns."""
    return with_quality(docs, labels, host, path, **columns).where(F.col("_quality") >= least).drop("_quality")
