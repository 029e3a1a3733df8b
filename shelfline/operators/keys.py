"""Key-based relational operators: referential filters, upserts and key audits.

All of them are joins or aggregations on key columns, so Spark shuffles on the key
and Catalyst chooses broadcast or sort-merge by size. Joins read distinct keys on the
build side; hot keys on the probe side (a single rater or book holding a large share
of the rows) are salted over several tasks when the caller names them. Aggregations
pre-aggregate per map task before the shuffle, so a hot key never meets an
unbounded group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import salted_join


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples of ``df`` (partial and final hash aggregate)."""
    return df.select(*keys).where(_not_null(keys)).distinct()


def dealt(keys: DataFrame) -> DataFrame:
    """``keys`` as a join's build side of which each task holds its own share.

    Spark judges a table by the size of its compressed files, and may send millions of keys
    whole to every executor. For key sets that grow with the data, not for small batches."""
    return keys.hint("shuffle_hash")


def _key_join(child: DataFrame, build: DataFrame, keys: Sequence[str], how: str, hot: list | None) -> DataFrame:
    if len(keys) == 1:
        return salted_join(child, build, keys[0], hot or [], how)
    return child.join(build, list(keys), how)


def keep_referenced(child: DataFrame, parent: DataFrame, keys: Sequence[str], hot: list | None = None) -> DataFrame:
    """Rows of ``child`` whose key equals a key of ``parent`` exactly.

    A semi join: each child row appears at most once however many parent rows match,
    repeated child rows all stay, and NULL keys never match. The parent side is
    reduced to distinct keys first, which are dealt to the tasks. ``hot`` names keys holding a large share of the
    child's rows; their rows are salted over several tasks (see
    :mod:`shelfline.operators.skew`).
    """
    return _key_join(child, dealt(distinct_keys(parent, keys)), keys, "left_semi", hot)


def drop_referenced(child: DataFrame, parent: DataFrame, keys: Sequence[str], hot: list | None = None,
                    few: bool = False) -> DataFrame:
    """Rows of ``child`` whose key matches no key of ``parent``; NULL keys never match,
    so child rows with a NULL key are kept. ``hot`` as in :func:`keep_referenced`. With ``few``,
    every task gets all keys of ``parent``: the child's rows stay where they are, however often a key occurs."""
    if few:
        return child.join(F.broadcast(distinct_keys(parent, keys)), list(keys), "left_anti")
    return _key_join(child, distinct_keys(parent, keys), keys, "left_anti", hot)


def append_rows(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Every target row plus every staged row (UNION ALL), staged columns bound by name
    and cast to the target's types."""
    staged = staged.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    return target.unionByName(staged)


def upsert(target: DataFrame, staged: DataFrame, keys: Sequence[str], hot: list | None = None,
           few: bool = False) -> DataFrame:
    """Delete-then-insert merge of ``staged`` into ``target`` on ``keys``.

    Every target row whose key equals a staged key is removed, then every staged row
    is added. Whole rows are replaced, never merged column by column; one staged key
    removes all target rows with that key; repeated staged rows all stay; NULL keys
    never match, so they pile up on both sides. Columns keep the target's order and
    staged columns are cast to the target's types. ``hot`` names keys holding a large
    share of the target's rows, to be salted in the delete step. ``few`` says that ``staged`` is
    small enough for every task to hold its keys; no key needs salting then.
    """
    kept = drop_referenced(target, staged, keys, hot, few).select(*target.columns)
    return append_rows(kept, staged)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row count."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counted.where(any_null | (F.col("row_count") > 1))
