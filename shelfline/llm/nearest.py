"""Nearest vectors by inner product: stable projections in a kd-tree, verified until a
chi-square test says that nearer ones are unlikely to be left."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.groups import saved
from shelfline.llm.vectors import matrix, usable

DIMENSIONS = 8
LEAF_ROWS = 256
BLOCK_ROWS = 16384
QUERY_ROWS = 4096
# Scores are compared at this precision inside a task, so that equal vectors tie.
STEPS = 1 << 42


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable of even ``freedom`` stays below with chance ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if 1 - beyond < share else (low, x)
    return high


def kd_leaves(points: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row indices cut at the median of the widest dimension until at most ``rows`` are left."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        own = open_.pop()
        if len(own) <= rows:
            leaves.append(own)
            continue
        spread = np.ptp(points[own], axis=0)
        order = own[np.argsort(points[own, int(spread.argmax())], kind="stable")]
        open_ += [order[:len(own) // 2], order[len(own) // 2:]]
    return leaves


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """(query position, row position) of each query's ``k`` nearest rows in one block.

    One more coordinate gives all rows the length of the longest, so that the largest inner
    product is the smallest distance. Rows are projected onto ``DIMENSIONS`` random
    directions; a squared projected distance is the true one times a chi-square variable.
    Each query takes leaves in order of projected distance and verifies every row in them by
    its true inner product. It stops when a row as near as its k-th would lie closer than
    the next leaf with chance ``sure``."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    longest = math.sqrt(float((rows * rows).sum(axis=1).max()))
    unit = rows / longest
    lift = np.sqrt(np.maximum(0, 1 - (unit * unit).sum(axis=1)))
    wanted = queries / np.sqrt((queries * queries).sum(axis=1))[:, None]
    axes = np.random.default_rng(7).standard_normal((rows.shape[1] + 1, DIMENSIONS))
    flat, seen = np.c_[unit, lift] @ axes, wanted @ axes[:-1]
    leaves = kd_leaves(flat, LEAF_ROWS)
    low, high = (np.array([f(flat[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    away = np.zeros((len(queries), len(leaves)))
    for d in range(DIMENSIONS):
        q = seen[:, d, None]
        away += np.maximum(0, np.maximum(low[:, d] - q, q - high[:, d])) ** 2
    visit = np.argsort(away, axis=1)
    # A score and the row's place share one integer: larger is nearer, then the smaller id.
    shift = len(rows).bit_length()
    place = (1 << shift) - 1 - np.arange(len(rows))
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    quantile, active = chi_square_quantile(sure, DIMENSIONS), np.arange(len(queries))
    scale = min(STEPS, 1 << (61 - shift))
    for step in range(len(leaves)):
        turn = visit[active, step]
        worst = best[active, k - 1]
        reach = np.where(worst == np.iinfo(np.int64).min, np.inf, 2 - 2 * (worst >> shift) / scale)
        go = away[active, turn] <= quantile * np.maximum(reach, 0)
        active, turn = active[go], turn[go]
        if not len(active):
            break
        by_leaf = np.argsort(turn, kind="stable")
        for own in np.split(by_leaf, np.flatnonzero(np.diff(turn[by_leaf])) + 1):
            at, leaf = active[own], leaves[turn[own[0]]]
            keys = np.rint(wanted[at] @ unit[leaf].T * scale).astype(np.int64) << shift | place[leaf]
            keys[query_ids[at, None] == ids[leaf]] = np.iinfo(np.int64).min
            both = np.c_[best[at], keys]
            both.partition(both.shape[1] - k, axis=1)
            best[at] = np.sort(both[:, -k:], axis=1)[:, ::-1]
    query, rank = np.nonzero(best != np.iinfo(np.int64).min)
    return query, order[(1 << shift) - 1 - (best[query, rank] & ((1 << shift) - 1))]


def _search(k: int, sure: float):
    def within(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        queries, rows = queries.drop_duplicates("id"), rows.drop_duplicates("id")
        q, x = matrix(queries["vector"]), matrix(rows["vector"])
        i, j = search_block(q, queries["id"].to_numpy(), x, rows["id"].to_numpy(), k, sure)
        return pd.DataFrame({"query_id": queries["id"].to_numpy()[i], "id": rows["id"].to_numpy()[j],
                             "score": np.einsum("nd,nd->n", q[i], x[j])})
    return within


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 20, sure: float = 0.98) -> DataFrame:
    """(query_id, rank, ``id_col``, score): the ``k`` nearest other rows of each query.

    ``is_query`` picks the query rows; every row is searched. ``score`` is the inner product
    of the original vectors in double precision; ties go to the smaller id. ``sure`` is the
    chance with which a true neighbour is found before a block's search stops.

    Rows are dealt to blocks and queries to chunks by hash; each pair of a chunk and a block
    is one task of bounded size with its own kd-tree. Only the best ``k`` rows of each block
    are merged, and Spark cuts them to ``k`` per query before they are shuffled.

    Vectors that are null, all zero or hold a null or non-finite component take no part;
    nor do rows without an id. All others must have one length. Repeated rows of an id count
    once. With fewer than ``k`` other rows a query gets them all; an empty table gives an
    empty result.
    """
    rows = saved(vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, chunks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asking // QUERY_ROWS))

    def dealt(name: str, parts: int):
        return F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    asked = rows.where("asks").select("id", "vector", dealt("chunk", chunks), every("block", blocks))
    searched = rows.select("id", "vector", dealt("block", blocks), every("chunk", chunks))
    found = asked.groupBy("chunk", "block").cogroup(searched.groupBy("chunk", "block")) \
        .applyInPandas(_search(k, sure), "query_id long, id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
