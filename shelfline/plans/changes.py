"""What a warehouse load would change, shown before it is committed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.keys import upsert
from shelfline.operators.skew import hot_keys
from shelfline.plans.datasets import DATASETS
from shelfline.plans.snapshot import Snapshot
from shelfline.sources.tables import new_run_dir

# Columns that identify a record; a rater has one record per book, though ratings are replaced by rater.
RECORDS = {"books": ("isbn",), "users": ("user_id",), "ratings": ("user_id", "isbn")}
STATES = ("added", "lost", "changed", "unchanged")


def _digests(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Each row as its record's keys and 128 bits of digest, marked as before or after."""
    # NULLs are hashed as such, so a value that moves to another column shows.
    values = [v for c in df.columns if c not in keys for v in (F.col(c), F.col(c).isNull())]
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).select(
        *keys, F.xxhash64(F.lit(1), *values).alias("_a"), F.xxhash64(F.lit(2), *values).alias("_b"),
        F.lit(side == "before").alias("_before"), F.lit(side == "after").alias("_after"))


def record_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, state) of every record: added, lost, changed or unchanged between two versions of a table.

    A record is all rows that share ``keys``. It is unchanged if its different rows are the same, in
    whatever order and number. Rows with a NULL key are left out. Only keys and digests are shuffled,
    and repeated rows meet as one per task.
    """
    rows = _digests(before, keys, "before").unionByName(_digests(after.select(*before.columns), keys, "after")) \
        .groupBy(*keys, "_a", "_b").agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    state = F.when(~F.max("_before"), "added").when(~F.max("_after"), "lost") \
        .when(F.min(F.col("_before") & F.col("_after")), "unchanged").otherwise("changed")
    return rows.groupBy(*keys).agg(state.alias("state"))


def load_changes(before: dict[str, DataFrame], staged: dict[str, DataFrame], out: str) -> DataFrame:
    """Counts the records that merging ``staged`` would add, lose, change and leave, per table.

    The merge is only planned: no table changes. Every record's state is written to ``<out>/<table>``, and
    the rows of lost ratings to ``<out>/lost_ratings``.
    """
    parts = []
    for name, target in before.items():
        key = DATASETS[name].key
        after = upsert(target, staged[name], key, hot_keys(target, key[0]))
        record_changes(target, after, RECORDS[name]).write.parquet(f"{out}/{name}")
        states = target.sparkSession.read.parquet(f"{out}/{name}")
        parts.append(states.agg(*[F.count(F.when(F.col("state") == s, 1)).alias(s) for s in STATES])
                     .select(F.lit(name).alias("table_name"), *STATES))
        if name == "ratings":
            lost = states.where(F.col("state") == "lost").select(*RECORDS[name])
            target.join(lost, list(RECORDS[name]), "left_semi").select("user_id", "isbn", "rating") \
                .write.parquet(f"{out}/lost_ratings")
    return reduce(DataFrame.unionByName, parts)


def load_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the delivered books, users and ratings would do to the warehouse."""
    snap = Snapshot(spark, tables_dir)
    staged = {"books": snap.kept_books(), "users": snap.cleaned_users(), "ratings": snap.kept_ratings()}
    return load_changes({name: snap.table(f"wh_{name}") for name in RECORDS}, staged, new_run_dir(spark, "changes"))
