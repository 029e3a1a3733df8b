"""Row filters on a typed column; rows whose value is NULL never pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_sentinel(df: DataFrame, col: str, value=0) -> DataFrame:
    """Drops rows whose ``col`` equals the sentinel ``value`` (or is NULL)."""
    return df.where(F.col(col) != value)


def keep_below(df: DataFrame, col: str, bound) -> DataFrame:
    """Keeps rows whose ``col`` is strictly below ``bound``; there is no lower bound."""
    return df.where(F.col(col) < bound)
