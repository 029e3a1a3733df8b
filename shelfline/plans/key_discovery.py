"""The smallest sets of columns that identify a table's rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.snapshot import Snapshot
from shelfline.sources.tables import new_run_dir

LEAST_SHARE = 0.99
# Sketches of this size estimate distinct values with a relative standard error of 0.8%; a set is
# counted exactly unless its estimate is this much too low.
SKETCH_LOG_SIZE = 14
MARGIN = 0.05


def candidate_keys(df: DataFrame, work: str, least_share: float = LEAST_SHARE) -> Iterator[tuple[str, int, int, int]]:
    """(columns, distinct values, distinct rows, rows with a NULL among them) of each smallest identifying set.

    A set of columns identifies the rows if it has at least ``least_share`` as many different values as
    there are different rows, NULL counting as a value. Sets are tried by size, and none that holds a
    key already found. One pass over the distinct rows (written to ``work``) estimates all sets of a
    size without a shuffle; only sets that may be keys are counted exactly.
    """
    df.distinct().write.parquet(work)
    rows = df.sparkSession.read.schema(df.schema).parquet(work)
    total, keys = rows.count(), []
    for size in range(1, len(df.columns) + 1) if total else ():
        sets = [c for c in combinations(df.columns, size) if not any(set(key) <= set(c) for key in keys)]
        if not sets:
            return
        # NULLs are hashed as such: xxhash64 alone skips them.
        estimates = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(
            F.xxhash64(*[v for c in columns for v in (F.col(c), F.col(c).isNull())]), SKETCH_LOG_SIZE)) for columns in sets]).first()
        for columns, estimate in zip(sets, estimates):
            if estimate < (1 - MARGIN) * least_share * total:
                continue
            different = rows.select(*columns).distinct().count()
            if different >= least_share * total:
                keys.append(columns)
                any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
                yield ",".join(columns), different, total, rows.where(any_null).count()


def candidate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate keys of the warehouse's books, users and ratings."""
    snap, work = Snapshot(spark, tables_dir), new_run_dir(spark, "keys")
    found = [(name, *key) for name in ("books", "users", "ratings")
             for key in candidate_keys(snap.table(f"wh_{name}"), f"{work}/{name}")]
    return spark.createDataFrame(found, "table_name STRING, key_columns STRING, distinct_keys BIGINT, "
                                        "distinct_rows BIGINT, null_rows BIGINT")
