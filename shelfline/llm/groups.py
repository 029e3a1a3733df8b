"""Groups of linked rows: blocks of pairs for tasks, groups within a task, groups across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.components import connected_groups
from shelfline.sources.tables import saved

__all__ = ["block_pairs", "connected_groups", "link", "saved"]


def block_pairs(rows: DataFrame, keys: list[str], spread_by: Column, block_rows: int) -> DataFrame:
    """Deals the pairs of rows that share ``keys`` to groups of bounded size.

    The rows of a key are cut into blocks of about ``block_rows``. Each pair of blocks,
    and each block with itself, is one group (``keys``, ``block_a``, ``block_b``); a row
    appears in every group its ``own_block`` takes part in. So a key holding a third of all
    rows becomes many tasks of at most two blocks each, and every pair meets exactly once.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > block_rows) \
        .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks"))
    placed = rows.join(large, keys, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))) \
        .withColumn("own_block", F.pmod(F.xxhash64(spread_by, F.lit("block")), F.col("_blocks")).cast("int"))
    return placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumn("block_a", F.least("own_block", "_other")) \
        .withColumn("block_b", F.greatest("own_block", "_other")).drop("_other", "_blocks")


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a[i]`` and ``b[i]`` for every i, in place.

    ``root`` holds the smallest index of each row's group, before and after."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root[:] = root[root]
