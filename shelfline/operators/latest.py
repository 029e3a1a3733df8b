"""Last-writer-wins selection and ordered upserts, as aggregations.

Applying deliveries one after another as delete-then-insert upserts by key has a
closed form: for each non-NULL key, the rows of the last delivery that holds the key
survive; target rows whose key no delivery holds stay; NULL-key rows from everywhere
stay. So a whole replay is one aggregation (the last delivery per key, partially
aggregated per map task, so a hot key costs one row per task) and two joins on the
composite key (key, delivery), which spreads a hot key's deliveries over partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import SALT, replicate, salt, salted_join


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order`` (compared left to right,
    NULL lowest). Ties on every ``order`` column keep one of the tied rows, which are
    then equal in all ``order`` columns; put every non-key column in ``order`` to make
    the choice deterministic."""
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_o_{c}") for c in others])
    best = (df.where(_not_null(keys))
            .groupBy(*keys).agg(F.max(ranked).alias("_best")))
    return best.select(*keys, *[F.col(f"_best._o_{c}").alias(c) for c in others]).select(*df.columns)


def apply_in_order(target: DataFrame, deliveries: DataFrame, keys: Sequence[str],
                   order: Sequence[str], columns: Sequence[str], hot: list | None = None,
                   target_hot: list | None = None) -> DataFrame:
    """Final table after upserting every delivery into ``target`` in ``order``.

    ``deliveries`` holds cleaned rows of all deliveries with the ``order`` columns
    identifying each delivery (for example batch day, arrival time, file). Result
    columns are ``columns``.

    Deliveries are read twice: once for the last delivery per key, once by a left
    join that keeps the rows of that delivery together with every NULL-key row.
    Order columns compare NULL-safely, so a delivery whose batch day is unknown
    still wins or loses as one. ``hot`` and ``target_hot`` name keys holding a large
    share of the deliveries' or the target's rows; those are salted across tasks
    (single-column keys).
    """
    last = _last_delivery(deliveries, keys, order)
    staged = _rows_of(deliveries, last, keys, order, columns, hot)
    if len(keys) == 1:
        untouched = salted_join(target, last.select(*keys), keys[0], target_hot or [], "left_anti")
    else:
        untouched = target.join(last.select(*keys), list(keys), "left_anti")
    return untouched.select(*columns).unionByName(staged)


def last_delivered(deliveries: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                   hot: list | None = None) -> DataFrame:
    """For each key the rows of the last delivery holding it, and every NULL-key row."""
    return _rows_of(deliveries, _last_delivery(deliveries, keys, order), keys, order, columns, hot)


def _last_delivery(deliveries: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    return deliveries.where(_not_null(keys)).groupBy(*keys).agg(F.max(F.struct(*order)).alias("_last"))


def _rows_of(deliveries: DataFrame, last: DataFrame, keys: Sequence[str], order: Sequence[str],
             columns: Sequence[str], hot: list | None) -> DataFrame:
    salted = bool(hot) and len(keys) == 1
    d_src = salt(deliveries, keys[0], hot) if salted else deliveries
    l_src = replicate(last, keys[0], hot) if salted else last
    d, lt = d_src.alias("_d"), l_src.alias("_l")
    match = [F.col(f"_d.{k}") == F.col(f"_l.{k}") for k in keys]
    if salted:
        match.append(F.col(f"_d.{SALT}") == F.col(f"_l.{SALT}"))
    match += [F.col(f"_d.{c}").eqNullSafe(F.col(f"_l._last.{c}")) for c in order]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    return d.join(lt, cond, "left") \
        .where(~_not_null([f"_d.{k}" for k in keys]) | F.col("_l._last").isNotNull()) \
        .select([F.col(f"_d.{c}").alias(c) for c in columns])


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
