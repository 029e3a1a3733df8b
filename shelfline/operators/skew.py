"""Hot keys: finding them, and splitting them across tasks in key joins.

A referential check joins the delivered rows (the probe side, possibly billions of
rows, one key holding a third of them) with a set of distinct keys (the build
side). Hash partitioning sends every row of a hot key to one task. Salting splits
it: each probe row of a hot key gets one of ``SALTS`` salts from a hash of the row,
and the build side carries every hot key once per salt. The join then runs on
(key, salt); each hot key's rows spread over ``SALTS`` tasks, other keys keep salt 0.

Hot keys are counted exactly, with partial aggregation, at every table size. At most
``1 / HOT_SHARE`` keys can reach the share, which bounds the list on the driver and the
extra build rows at ``SALTS / HOT_SHARE``. Rows without a key match nothing but still pass
through left and anti joins, so they are spread over the salts as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
HOT_SHARE = 0.005
SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL values of ``key`` that hold at least ``share`` of the rows."""
    least = share * df.count()
    return [r[0] for r in df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where((F.col("count") > 1) & (F.col("count") >= least)).select(key).collect()]


def salt(df: DataFrame, key: str, hot: list, salts: int = SALTS) -> DataFrame:
    """Adds ``_salt``: a hash of the row, modulo ``salts``, for hot and NULL keys; 0 otherwise."""
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    spread = F.col(key).isNull() | F.col(key).isin(hot)
    value = F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))
    return df.withColumn(SALT, value.cast("int"))


def replicate(df: DataFrame, key: str, hot: list, salts: int = SALTS) -> DataFrame:
    """Adds ``_salt``: every salt for hot keys (one row each), 0 otherwise."""
    every = F.sequence(F.lit(0), F.lit(salts - 1))
    return df.withColumn(SALT, F.explode(F.when(F.col(key).isin(hot), every).otherwise(F.array(F.lit(0)))))


def salted_join(probe: DataFrame, keys: DataFrame, key: str, hot: list, how: str,
                condition=None, salts: int = SALTS) -> DataFrame:
    """``probe`` joined with a build side of distinct keys (semi, anti or left join),
    with the ``hot`` keys split over ``salts`` tasks.

    ``condition`` optionally adds a predicate over columns whose names differ between
    the two sides; it needs a semi or anti join.
    """
    if how == "left_semi":
        probe = probe.where(F.col(key).isNotNull())
    if condition is None and how == "left_semi" and not hot:
        return probe.join(keys, key, how)
    if condition is None:
        return salt(probe, key, hot, salts).join(replicate(keys, key, hot, salts), [key, SALT], how).drop(SALT)
    p, b = salt(probe, key, hot, salts).alias("_p"), replicate(keys, key, hot, salts).alias("_b")
    cond = (F.col(f"_p.{key}") == F.col(f"_b.{key}")) & (F.col(f"_p.{SALT}") == F.col(f"_b.{SALT}"))
    return p.join(b, cond & condition, how).select(*[F.col(f"_p.{c}") for c in probe.columns])
