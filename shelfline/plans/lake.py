"""The lake run: promote deliveries, check headers, clean and write the processed zone.

1. Delivered landing files (registered name, non-empty, not hidden) are promoted:
   a new version of the working zone holds exactly those files, so stale copies from
   earlier runs are never mistaken for deliveries. Landing is only read.
2. Each promoted file's header must be an ordering of its dataset's header (ignoring
   case); other files are rejected and listed in the rejected zone.
3. Accepted records are bound by header name and cleaned, books first, so ratings
   are checked against this run's processed books, or against books processed
   earlier when none were delivered.
4. Only delivered datasets are rewritten in the processed zone.

The run returns a per-dataset report and the names of the delivered datasets, which
the warehouse load takes next. Every step writes complete outputs before the next
reads them. With a run id, a restarted run takes over what its earlier steps wrote, as long as
landing and registry are the same, and skips upserts that already committed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.skew import hot_keys
from shelfline.plans import cleaning
from shelfline.plans.datasets import BOOKS, DATASETS, RUN_ORDER, FileSpec, load_registry
from shelfline.plans.snapshot import Snapshot
from shelfline.plans.steps import RunStopped, step_done
from shelfline.plans.warehouse import TABLES, open_staging, row_counts, run_warehouse_load, seeded_warehouse
from shelfline.sources import delimited, zones
from shelfline.sources.catalog import CatalogTables
from shelfline.sources.processed import ProcessedZone
from shelfline.sources.tables import new_run_dir
from shelfline.sources.versioned import Commit, VersionedTables

ZONE_DDL = "path STRING, length BIGINT, modified_at TIMESTAMP_NTZ, body STRING"


REJECTED_DDL = "path STRING, dataset STRING"


@dataclass
class LakeRun:
    report: DataFrame
    delivered: list[str]
    processed: ProcessedZone


def lake_tables(spark: SparkSession, lake_root: str) -> VersionedTables:
    """The lake's own tables: the working zone and the list of rejected files."""
    return VersionedTables(spark, f"{lake_root.rstrip('/')}/zones", {"working": ZONE_DDL, "rejected": REJECTED_DDL})


def _chosen(files: DataFrame, registry: list[FileSpec]) -> DataFrame:
    """The delivered landing files under their paths in the working zone."""
    return zones.delivered(files, registry).select(
        F.concat(F.lit(zones.WORKING + "/"), F.col("below")).alias("path"),
        "length", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"), "body")


def promote(files: DataFrame, registry: list[FileSpec], tables: VersionedTables, run_id: str | None = None) -> DataFrame:
    """Publishes a new working zone holding exactly the delivered landing files."""
    tables.commit("working", _chosen(files, registry), run_id=run_id, step="promote")
    return tables.read("working")


def _same_files(some: DataFrame, others: DataFrame) -> bool:
    """Whether both list the same files, by path, size and time; bodies aren't read."""
    listing = ["path", "length", "modified_at"]
    both = some.select(*listing, F.lit(1).alias("n")).unionByName(others.select(*listing, F.lit(-1).alias("n")))
    return both.groupBy(*listing).agg(F.sum("n").alias("n")).where(F.col("n") != 0).isEmpty()


def run_lake(spark: SparkSession, files: DataFrame, registry: list[FileSpec], lake_root: str,
             stop_after: str | None = None, run_id: str | None = None) -> LakeRun:
    """Promotes, checks and cleans ``files``. A run that stopped and is started again with its
    ``run_id`` goes on after its last complete step; if the delivered files have changed since, it starts anew."""
    lake_root = lake_root.rstrip("/")
    processed = ProcessedZone(spark, f"{lake_root}/processed")
    tables = lake_tables(spark, lake_root)
    # Files are read by the registry, so another one makes another run.
    run = run_id and f"{run_id} {sorted((s.file_name, s.dataset, s.sep) for s in registry)}"

    def written_before(head: Commit | None) -> bool:
        return run is not None and head is not None and head.run_id == run

    done = written_before(tables.head("working")) and _same_files(tables.read("working"), _chosen(files, registry))
    working = tables.read("working") if done else promote(files, registry, tables, run)
    step_done("promote", stop_after)

    promoted = zones.delivered(working, registry, zone=zones.WORKING)
    accepted = F.lit(False)
    for name in RUN_ORDER:
        accepted = F.when(F.col("dataset") == name, zones.header_ok(promoted, name)).otherwise(accepted)
    checked = promoted.select("path", "dataset", "sep", "body", accepted.alias("accepted"))
    # Once a step is done anew, so are all that follow it.
    done = done and written_before(tables.head("rejected"))
    if not done:
        tables.commit("rejected", checked.where(~F.col("accepted")).select("path", "dataset"), run_id=run, step="check")
    statuses = tables.read("rejected")
    delivered = sorted({r.dataset for r in promoted.select("dataset").distinct().collect()})

    written = {}
    for name in RUN_ORDER:
        if name not in delivered:
            continue
        done = done and written_before(processed.log.head(name))
        if not done:
            accepted = checked.where((F.col("dataset") == name) & F.col("accepted")).select("path", "body", "sep")
            raw = delimited.bind(delimited.parsed(accepted), DATASETS[name])
            if name == "ratings":
                # Written once parsed, so that counting the hot ISBNs doesn't parse the files again.
                location = new_run_dir(spark, "parsed-ratings")
                raw.write.parquet(location)
                raw = spark.read.schema(raw.schema).parquet(location)
            write_clean(spark, processed, name, raw, run)
        written[name] = processed.read(name, DATASETS[name].cleaned_schema)
        step_done(f"clean:{name}", stop_after)

    per_dataset = promoted.groupBy("dataset").agg(F.count(F.lit(1)).alias("files_delivered")) \
        .join(statuses.groupBy("dataset").agg(F.count(F.lit(1)).alias("files_rejected")), "dataset", "left")
    rows = reduce(DataFrame.unionByName,
                  [df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(n).alias("dataset"), "rows_written")
                   for n, df in written.items()]) if written else \
        spark.createDataFrame([], "dataset STRING, rows_written BIGINT")
    report = per_dataset.join(rows, "dataset", "left").select(
        "dataset", "files_delivered",
        F.coalesce("files_rejected", F.lit(0)).cast("bigint").alias("files_rejected"),
        F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))
    return LakeRun(report, delivered, processed)


def write_clean(spark: SparkSession, processed: ProcessedZone, name: str, raw: DataFrame,
                run_id: str | None = None) -> None:
    """Cleans the delivered rows of dataset ``name`` and replaces its processed data. Ratings are
    read twice and need the processed books."""
    if name == "ratings":
        clean = cleaning.clean_ratings(raw, _reference_books(spark, processed), hot_isbns=hot_keys(raw, "isbn"))
    else:
        clean = {"books": cleaning.clean_books, "users": cleaning.clean_users}[name](raw)
    processed.write(name, clean, run_id)


def _reference_books(spark: SparkSession, processed: ProcessedZone) -> DataFrame:
    """Books that ratings are checked against: the processed books of this run, or of
    an earlier run when this one delivered none. Without any, ratings cannot be
    checked and the run stops."""
    if processed.location("books") is None:
        raise RuntimeError("ratings delivered but no processed books exist to check them against")
    return processed.read("books", BOOKS.cleaned_schema)


def run_landing_to_warehouse(spark: SparkSession, snap: Snapshot, lake_root: str, warehouse,
                             run_id: str, stop_after: str | None = None) -> LakeRun:
    """lake run, then the warehouse load limited to the datasets it delivered."""
    return load_landing_files(spark, snap.table("landing_files"), load_registry(snap.table("dataset_specs")),
                              lake_root, warehouse, run_id, stop_after)


def load_landing_files(spark: SparkSession, files: DataFrame, registry: list[FileSpec], lake_root: str,
                       warehouse: CatalogTables, run_id: str, stop_after: str | None = None) -> LakeRun | None:
    """The same for a table of files; a run that already merged all tables does nothing."""
    done = warehouse.done_steps(run_id)
    lake = None
    if not {f"upsert:{n}" for n in TABLES} <= done:
        lake = run_lake(spark, files, registry, lake_root, stop_after, run_id)
        staging = open_staging(spark, lake_root)
        run_warehouse_load(spark, lake.processed, staging, warehouse, lake.delivered, run_id=run_id,
                           stop_after=stop_after)
    return lake


# ---------------------------------------------------------------- jobs

def lake_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    registry = load_registry(snap.table("dataset_specs"))
    return run_lake(spark, snap.table("landing_files"), registry, new_run_dir(spark, "lake")).report


def landing_to_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    root = new_run_dir(spark, "lake")
    warehouse = seeded_warehouse(spark, snap, root)
    run_landing_to_warehouse(spark, snap, root, warehouse, run_id="run-1")
    return row_counts(warehouse)


# Steps a run can be stopped after, in run order.
STOP_POINTS = ("promote", "clean:books", "clean:users", "clean:ratings", "staging",
               "upsert:books", "upsert:ratings")


def rerun_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops the full run after each step in turn, restarting it from the state the
    stop left each time, then completes it; the result equals one clean run."""
    snap = Snapshot(spark, tables_dir)
    root = new_run_dir(spark, "lake")
    warehouse = seeded_warehouse(spark, snap, root)
    for step in STOP_POINTS:
        try:
            run_landing_to_warehouse(spark, snap, root, warehouse, run_id="run-1", stop_after=step)
        except RunStopped:
            pass
    run_landing_to_warehouse(spark, snap, root, warehouse, run_id="run-1")
    return row_counts(warehouse)


def _files_and_registry(spark: SparkSession, tables_dir: str):
    snap = Snapshot(spark, tables_dir)
    return snap.table("landing_files"), load_registry(snap.table("dataset_specs"))


def scan_books_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.scan_dataset(*_files_and_registry(spark, tables_dir), "books")


def scan_users_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.scan_dataset(*_files_and_registry(spark, tables_dir), "users")


def scan_ratings_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.scan_dataset(*_files_and_registry(spark, tables_dir), "ratings")


def csv_scan_inferred_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.inference_report(*_files_and_registry(spark, tables_dir))


def manifest_pending_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.pending_files(Snapshot(spark, tables_dir).table("landing_files"))


def stale_working_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.stale_working_files(Snapshot(spark, tables_dir).table("landing_files"))


def delivery_file_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifies every landing file and quarantines the rejected ones before promotion."""
    files, registry = _files_and_registry(spark, tables_dir)
    checked = zones.classify(files, registry)
    quarantine = new_run_dir(spark, "quarantine")
    checked.where(F.col("status") == "rejected").join(files.select("path", "body"), "path") \
        .write.parquet(quarantine)
    return checked
