"""Severity of toxic language by cumulative-link ordinal regression on sparse terms."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.samples import labelled_sample

WORD = re.compile(r"[^\W\d_]+")
# Beginnings of words are terms too, so that unseen inflections of a known stem count.
STEMS = (4, 5, 6)
SAMPLE_ROWS = 16384
VOCABULARY = 2048
# A term must occur in this share of the toxic documents, and in three of them: words
# that only a few copies of one text share say nothing about others.
LEAST_SHARE = 0.03
# Log-odds of toxic against clean documents from which on a term is telling.
LEAST_ODDS = 1.5
GRADES = 3
RIDGE = 3e-5
# A document is toxic from this chance on, so that doubtful ones are left alone.
LEAST_CHANCE = 0.7
# Terms are rated per text, as if each text had so many more words: one word says little in a short one.
MORE_WORDS = 400


def terms(text: str | None, beginnings: Container[str] | None = None) -> dict[str, float]:
    """The rate, in percent, of each word and of each beginning of longer words ("stem~") in a text.

    Different words count once, so a word repeated for its own sake weighs no more. With
    ``beginnings``, only words that start with one of those four letters are looked at."""
    words = set(WORD.findall((text or "").lower()))
    chosen = words if beginnings is None else [word for word in words if word[:STEMS[0]] in beginnings]
    found = Counter(t for word in chosen for t in (word, *(f"{word[:size]}~" for size in STEMS if len(word) > size)))
    return {t: 100 * n / (len(words) + MORE_WORDS) for t, n in found.items()}


@dataclass
class SeverityModel:
    """One weight per term, shared by all grades, and one threshold per grade above 0."""
    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self):
        self.beginnings = {term.rstrip("~")[:STEMS[0]] for term in self.weights}

    def at_least(self, text: str | None) -> np.ndarray:
        """The chances that a text's grade is at least 1, 2, ..."""
        score = sum(self.weights.get(term, 0.0) * rate for term, rate in terms(text, self.beginnings).items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_ordinal(row: np.ndarray, column: np.ndarray, value: np.ndarray, grades: np.ndarray, columns: int,
                steps: int = 600, ridge: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of P(grade >= k) = logistic(weights . x - thresholds[k - 1]).

    ``row``, ``column`` and ``value`` are the entries of a sparse matrix. The thresholds
    stay ordered because each is the one below plus a positive step."""
    levels = int(grades.max(initial=1))
    parameters = np.r_[np.zeros(columns), 1.0, np.full(levels - 1, 0.0)]
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, first, gaps = parameters[:columns], parameters[columns], np.exp(parameters[columns + 1:])
        thresholds = first + np.r_[0.0, np.cumsum(gaps)]
        score = np.bincount(row, value * weights[column], len(grades))
        chance = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        # A grade's probability is the difference of neighbouring chances.
        bounds = np.c_[np.ones(len(grades)), chance, np.zeros(len(grades))]
        at = np.arange(len(grades))
        own = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-9)
        slope = np.c_[np.zeros(len(grades)), chance * (1 - chance), np.zeros(len(grades))]
        lower, upper = slope[at, grades] / own, slope[at, grades + 1] / own
        by_score = (upper - lower) / len(grades)
        by_threshold = np.array([(lower[grades == k].sum() - upper[grades == k - 1].sum())
                                 for k in range(1, levels + 1)]) / len(grades)
        from_here = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.r_[np.bincount(column, value * by_score[row], columns) + ridge * weights,
                         from_here[0], from_here[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        parameters = parameters - 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(parameters[columns + 1:])
    return parameters[:columns], parameters[columns] + np.r_[0.0, np.cumsum(gaps)]


def fit_severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fits the model on at most ``sample_rows`` labelled documents, up to half of them toxic and half clean.

    Terms are counted over the sample by Spark; the ``VOCABULARY`` terms that tell the
    labels apart best are kept. Labels above 1 are grades already. A yes/no label is
    refined: toxic documents are graded 1 to 3 by the rate of such terms in them.
    Without a toxic and a clean document nothing is toxic."""
    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col, by_class=True)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {True: Counter(), False: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                found[label > 0].update(terms(text).keys())
            names = [t for t in found[True]]
            yield pd.DataFrame({"term": names, "toxic": [found[True][t] for t in names], "clean": 0})
            names = [t for t in found[False]]
            yield pd.DataFrame({"term": names, "toxic": 0, "clean": [found[False][t] for t in names]})

    sizes = sample.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    if not sizes[0] or not sizes[1]:
        return SeverityModel({}, np.array([50.0]))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[0] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[1] + 1))
    vocabulary = sample.mapInPandas(count, "term string, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where(F.col("toxic") >= max(min(3, sizes[0]), LEAST_SHARE * sizes[0])) \
        .where(odds >= LEAST_ODDS) \
        .select("term", (odds * F.sqrt("toxic")).alias("evidence")) \
        .orderBy(F.desc("evidence"), "term").limit(VOCABULARY).collect()
    names = {r["term"]: i for i, r in enumerate(vocabulary)}

    @F.pandas_udf("array<struct<term:int,rate:double>>")
    def entries(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"term": names[t], "rate": rate} for t, rate in terms(text).items() if t in names]
                          for text in texts])

    rows = sample.select("label", entries("text").alias("found")).collect()
    row, column = (np.array(x, np.int64) for x in (
        [i for i, r in enumerate(rows) for _ in r["found"]], [f["term"] for r in rows for f in r["found"]]))
    rate = np.array([f["rate"] for r in rows for f in r["found"]])
    grades = np.array([max(0, r["label"]) for r in rows])
    if grades.max() == 1:
        amount = np.bincount(row, rate, len(rows)) if len(row) else np.zeros(len(rows))
        cuts = np.quantile(amount[grades == 1], [k / GRADES for k in range(1, GRADES)])
        grades = np.where(grades == 1, 1 + (amount[:, None] > cuts).sum(axis=1), 0)
    weights, thresholds = fit_ordinal(row, column, rate, grades, len(names), ridge=RIDGE)
    # The sample holds more toxic documents than all labels do; their true share moves the thresholds.
    every = labels.agg(F.count_if(F.col(label_col) > 0), F.count_if(F.col(label_col) <= 0)).first()
    thresholds = thresholds + np.log(sizes[0] / sizes[1]) - np.log(every[0] / every[1])
    return SeverityModel({t: float(weights[i]) for t, i in names.items()}, thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """Struct of ``severity``, the expected grade, and ``toxic``, whether grade 1 or more is likely enough.

    Null and empty texts hold no terms and are clean."""
    @F.pandas_udf("severity double, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = [model.at_least(t) for t in texts]
        return pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [bool(c[0] >= LEAST_CHANCE) for c in chances]})

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """(``id_col``, severity, toxic) for every row of ``docs``, by its whole text.

    Repeated rows and null ids come back as they are; an empty table gives an empty result."""
    model = fit_severity(docs, labels, label_col, id_col, text_col)
    return docs.select(id_col, severity(F.col(text_col), model).alias("s")).select(id_col, "s.severity", "s.toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               label_col: str = "toxic") -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    model = fit_severity(docs, labels, label_col, id_col, text_col)
    return docs.where(~severity(F.col(text_col), model)["toxic"])
