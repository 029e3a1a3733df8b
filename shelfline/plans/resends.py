"""Deliveries that repeat most of another one's records, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.snapshot import DELIVERY

LEAST_OVERLAP = 0.45
# Two deliveries are compared if one of so many minima over their records agrees: at half
# overlap that fails once in four billion pairs.
MINIMA = 32
# 4,096 hashes are kept per delivery; smaller deliveries are compared exactly, and an overlap of a half
# has a standard error of 0.008.
SKETCH_LOG_SIZE = 12


def similar_deliveries(rows: DataFrame, least: float = LEAST_OVERLAP) -> DataFrame:
    """(file_a, landed_a, file_b, landed_b, overlap) of deliveries that share most records.

    A delivery is the rows with one ``src_file`` and ``landed_at``; its records are the different rows of
    its other columns. ``overlap`` estimates the records in both by those in either. One aggregation
    reduces each delivery to a sketch and its minima, whatever its size; only deliveries that share a
    minimum meet.
    """
    values = [v for c in rows.columns if c not in DELIVERY for v in (F.col(c), F.col(c).isNull())]
    record = rows.select(*DELIVERY, F.xxhash64(*values).alias("record"))
    summaries = record.groupBy(*DELIVERY).agg(
        F.theta_sketch_agg("record", SKETCH_LOG_SIZE).alias("sketch"),
        F.array(*[F.min(F.xxhash64("record", F.lit(i))) for i in range(MINIMA)]).alias("minima"))
    keyed = summaries.select(F.struct("src_file", "landed_at").alias("delivery"), F.posexplode("minima").alias("i", "least"))
    meet = keyed.alias("a").join(keyed.alias("b"), ["i", "least"]).where(F.col("a.delivery") < F.col("b.delivery")) \
        .select(F.col("a.delivery").alias("a"), F.col("b.delivery").alias("b")).distinct()
    sketches = summaries.select(F.struct("src_file", "landed_at").alias("delivery"), "sketch")
    both = meet.join(sketches.select(F.col("delivery").alias("a"), F.col("sketch").alias("sketch_a")), "a") \
        .join(sketches.select(F.col("delivery").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")) \
        / F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", SKETCH_LOG_SIZE))
    return both.select(F.col("a.src_file").alias("file_a"), F.col("a.landed_at").alias("landed_a"),
                       F.col("b.src_file").alias("file_b"), F.col("b.landed_at").alias("landed_b"),
                       overlap.alias("overlap")).where(F.col("overlap") >= least)
