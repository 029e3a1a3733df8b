"""Loads that build on each other: zones and a warehouse that last between runs.

Everything a run needs to know about earlier ones lies below the lake's root: the processed zone, and
the warehouse in buckets (:class:`shelfline.sources.catalog.BucketedTables`). So each run can be a start of
its own, in another session or on another cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.datasets import DATASETS, WAREHOUSE_DDL, FileSpec, load_registry
from shelfline.plans.lake import load_landing_files
from shelfline.plans.snapshot import Snapshot
from shelfline.plans.warehouse import row_counts
from shelfline.sources import zones
from shelfline.sources.catalog import BucketedTables, schema_name
from shelfline.sources.processed import ProcessedZone
from shelfline.sources.tables import new_run_dir


def lasting_warehouse(spark: SparkSession, root: str) -> BucketedTables:
    """The warehouse stored below ``root``, by that folder's name in the catalog."""
    return BucketedTables(spark, schema_name(root, "warehouse"), f"{root.rstrip('/')}/warehouse", WAREHOUSE_DDL,
                          {name: DATASETS[name].key[0] for name in WAREHOUSE_DDL})


def found_lake(spark: SparkSession, root: str, tables: dict[str, str]) -> None:
    """Starts a lake at ``root`` from existing warehouse tables, given by their paths.

    Their books also count as processed, so that a first delivery without books can be checked."""
    warehouse = lasting_warehouse(spark, root)
    for name, path in tables.items():
        warehouse.adopt(name, path)
    ProcessedZone(spark, f"{root.rstrip('/')}/processed").write(
        "books", warehouse.read("books").select(*DATASETS["books"].cleaned_columns))


def delivery_months(files: DataFrame, registry: list[FileSpec]) -> list[date]:
    """First days of the months in which files were delivered."""
    month = F.trunc(F.col("modified_at").cast("timestamp_ntz"), "month")
    return sorted(row[0] for row in zones.delivered(files, registry).select(month).distinct().collect())


def run_month(spark: SparkSession, files: DataFrame, registry: list[FileSpec], root: str, month: date) -> DataFrame:
    """Loads what was delivered in ``month`` into the lake at ``root``; returns the tables' row counts.

    Only delivered datasets are rewritten and merged. Ratings without a books delivery are checked
    against the books that an earlier run processed. A month that was loaded before isn't loaded again,
    and one that stopped half-way is completed.
    """
    warehouse, log = lasting_warehouse(spark, root), ProcessedZone(spark, f"{root.rstrip('/')}/processed").log
    run_id = f"{month:%Y-%m}"
    own = files.where(F.trunc(F.col("modified_at").cast("timestamp_ntz"), "month") == F.lit(month))
    if "loaded" not in log.done_steps(run_id):
        load_landing_files(spark, own, registry, root, warehouse, run_id)
        ProcessedZone(spark, log.root).log.record("runs", "", run_id, "loaded")
    return row_counts(warehouse).select(F.lit(month).alias("run_month"), "table_name", "row_count")


def monthly_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's load in turn; how many rows each warehouse table holds after each."""
    snap, root = Snapshot(spark, tables_dir), new_run_dir(spark, "monthly")
    files, registry = snap.table("landing_files"), load_registry(snap.table("dataset_specs"))
    found_lake(spark, root, {name: snap.path(f"wh_{name}") for name in WAREHOUSE_DDL})
    counts = [tuple(row) for month in delivery_months(files, registry)
              for row in run_month(spark, files, registry, root, month).collect()]
    return spark.createDataFrame(counts, "run_month DATE, table_name STRING, row_count BIGINT")
