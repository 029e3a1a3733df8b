"""Near-copies among embeddings: exact threshold pairs from two cover trees walked together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.groups import block_pairs, connected_groups, link, saved
from shelfline.llm.vectors import matrix, usable

BLOCK_ROWS = 8192
LEVELS = 5
# Rounding of distances must never cut off a pair that lies right on the threshold.
SLACK = 1e-7
PAIRS_AT_ONCE = 1 << 18


@dataclass
class Level:
    """Nodes of one level: each one's point, farthest descendant, and children in the next."""
    point: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray


def cover_tree(unit: np.ndarray) -> list[Level]:
    """A cover tree over unit vectors: covering radii 1, 1/2, 1/4 ..., then the points.

    A node is the first child of itself, so the levels are nested. ``radius`` is the true
    distance to a node's farthest descendant, at most twice the level's covering radius."""
    n = len(unit)
    if not n:
        return []
    members = [np.arange(n)]
    levels: list[Level] = []
    for depth in range(LEVELS + 1):
        reach = 1 - 0.5 * (2.0 ** -depth) ** 2
        points, radii, below, starts = [], [], [], [0]
        for group in members:
            while len(group):
                if depth == LEVELS:
                    points.extend(group.tolist())
                    radii.extend([0.0] * len(group))
                    break
                near = unit[group] @ unit[group[0]]
                inside = near >= reach
                inside[0] = True
                points.append(group[0])
                radii.append(float(np.sqrt(max(0.0, 2 - 2 * near[inside].min()))))
                below.append(group[inside])
                group = group[~inside]
            starts.append(len(points))
        if levels:
            levels[-1].first, levels[-1].last = np.array(starts[:-1]), np.array(starts[1:])
        levels.append(Level(np.array(points), np.array(radii), np.array([]), np.array([])))
        members = below
    return levels


def _children(level: Level, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``nodes``, child) for every child of ``nodes``."""
    size = level.last[nodes] - level.first[nodes]
    parent = np.repeat(np.arange(len(nodes)), size)
    return parent, np.arange(len(parent)) - np.repeat(np.cumsum(size) - size, size) + level.first[nodes][parent]


def threshold_pairs(left: np.ndarray, right: np.ndarray | None, least: float):
    """Yields index pairs with cosine >= ``least``; ``right`` None compares ``left`` with itself.

    Node pairs whose centres lie farther apart than the threshold plus both radii can't
    hold such a pair and are dropped with all their descendants."""
    lengths = [np.sqrt((x * x).sum(axis=1)) for x in (left, left if right is None else right)]
    a = left / lengths[0][:, None]
    b, raw = (a, left) if right is None else (right / lengths[1][:, None], right)
    tree_a = cover_tree(a)
    tree_b = tree_a if right is None else cover_tree(b)
    if not tree_a or not tree_b:
        return
    limit = np.sqrt(max(0.0, 2 - 2 * least)) + SLACK

    def walk(depth: int, i: np.ndarray, j: np.ndarray):
        x, y = tree_a[depth], tree_b[depth]
        if depth == LEVELS:
            if right is None:  # a point doesn't meet itself
                i, j = i[i != j], j[i != j]
            p, q = x.point[i], y.point[j]
            cosine = np.einsum("nd,nd->n", left[p], raw[q]) / (lengths[0][p] * lengths[1][q])
            yield p[cosine >= least], q[cosine >= least]
            return
        for at in range(0, len(i), PAIRS_AT_ONCE // 8):
            own, other = i[at:at + PAIRS_AT_ONCE // 8], j[at:at + PAIRS_AT_ONCE // 8]
            parent, child = _children(x, own)
            for cut in range(0, len(parent), PAIRS_AT_ONCE // 8):
                up, low = parent[cut:cut + PAIRS_AT_ONCE // 8], child[cut:cut + PAIRS_AT_ONCE // 8]
                pair, kid = _children(y, other[up])
                for k in range(0, len(pair), PAIRS_AT_ONCE):
                    ci, cj = low[pair[k:k + PAIRS_AT_ONCE]], kid[k:k + PAIRS_AT_ONCE]
                    yield from walk(depth + 1, *_near(depth + 1, ci, cj))

    def _near(depth: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x, y = tree_a[depth], tree_b[depth]
        if right is None:  # each unordered pair of nodes once; a node also with itself
            i, j = i[i <= j], j[i <= j]
        gap = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nd->n", a[x.point[i]], b[y.point[j]])))
        keep = gap <= limit + x.radius[i] + y.radius[j]
        return i[keep], j[keep]

    top_a, top_b = tree_a[0], tree_b[0]
    for at in range(0, len(top_a.point), 1024):  # the top levels meet by matrix products
        rows = top_a.point[at:at + 1024]
        gap = np.sqrt(np.maximum(0, 2 - 2 * (a[rows] @ b[top_b.point].T)))
        i, j = np.nonzero(gap <= limit + top_a.radius[at:at + 1024, None] + top_b.radius)
        i += at
        if right is None:
            i, j = i[i <= j], j[i <= j]
        yield from walk(0, i, j)


def _links(least: float):
    def within(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["own_block", "id"]).drop_duplicates("id")
        ids, vectors = group["id"].to_numpy(), matrix(group["vector"])
        alone = group["block_a"].iat[0] == group["block_b"].iat[0]
        cut = len(group) if alone else int((group["own_block"] == group["block_a"]).sum())
        root, links = np.arange(len(group)), np.zeros(len(group), np.int64)
        for i, j in threshold_pairs(vectors[:cut], None if alone else vectors[cut:], least):
            j = j if alone else j + cut
            links += np.bincount(i, minlength=len(root)) + np.bincount(j, minlength=len(root))
            link(root, i, j)
        met = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[met], "n_links": links[met], "root": ids[root[met]]})
    return within


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  label_col: str | None = "label", least: float = 0.98) -> DataFrame:
    """One row per vector: ``id_col``, n_links, component_id, kept.

    Two vectors are linked when their cosine, in double precision, is at least ``least``
    and, with a ``label_col``, their labels are equal and not null. ``component_id`` is the
    smallest id reachable over links; ``kept`` marks the vector that has it.

    A label's vectors are cut into blocks and every pair of blocks is one task's cover-tree
    walk. Each task returns a count and one link per vector, so a large group of
    near-copies is counted in full but never written out as pairs.

    Vectors that are null, all zero or hold a null or non-finite component, and vectors
    without a label, link with nothing. Vectors of different lengths belong under different
    labels. Repeated rows of an id count as one vector; rows without an id are dropped; an
    empty table gives an empty result.
    """
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"))
    near = block_pairs(rows.where(F.col("label").isNotNull() & usable(F.col("vector"))),
                       ["label"], F.col("id"), BLOCK_ROWS)
    found = saved(near.groupBy("label", "block_a", "block_b")
                  .applyInPandas(_links(least), "id long, n_links long, root long"), "vector-links")
    groups = connected_groups(found.select("id", "root"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return rows.select("id").distinct().join(counts, "id", "left") \
        .join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")) \
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
