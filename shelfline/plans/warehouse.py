"""Staging and warehouse: reset, bulk load, setup, drop and per-table upserts.

Both areas are schemas of the session's catalog with the tables books, users and ratings
(:mod:`shelfline.sources.catalog`). An upsert computes delete-then-insert
(:func:`shelfline.operators.keys.upsert`) into a new folder and then points the table
there, so it is atomic per table and a failed write leaves the old rows readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.keys import upsert
from shelfline.operators.skew import hot_keys
from shelfline.plans.cleaning_jobs import publish_books, publish_ratings, publish_users
from shelfline.plans.datasets import DATASETS, WAREHOUSE_DDL
from shelfline.plans.snapshot import Snapshot
from shelfline.plans.steps import step_done
from shelfline.sources.catalog import CatalogTables, schema_name
from shelfline.sources.processed import ProcessedZone
from shelfline.sources.tables import new_run_dir

TABLES = ("books", "users", "ratings")
# Upserts run books first, then ratings, then users.
UPSERT_ORDER = ("books", "ratings", "users")
# The keys of so many staged rows at most are sent to every task, a few megabytes.
FEW_ROWS = 100_000
STAGING_DDL = {name: DATASETS[name].cleaned_ddl for name in TABLES}


def open_warehouse(spark: SparkSession, root: str, schema: str | None = None) -> CatalogTables:
    """The warehouse schema, by default named after the lake's root."""
    return CatalogTables(spark, schema or schema_name(root, "warehouse"), f"{root.rstrip('/')}/warehouse", WAREHOUSE_DDL)


def open_staging(spark: SparkSession, root: str, schema: str | None = None) -> CatalogTables:
    return CatalogTables(spark, schema or schema_name(root, "staging"), f"{root.rstrip('/')}/staging", STAGING_DDL)


def reset_staging(staging: CatalogTables, names=TABLES) -> None:
    """Drops the staging tables and creates them empty, with their schema if it is missing."""
    staging.create_empty_tables(list(names), step="reset")


def bulk_load(spark: SparkSession, staging: CatalogTables, processed: ProcessedZone, name: str) -> None:
    """Appends every processed part file of dataset ``name`` to its staging table.

    Columns bind by header name; NULL and the empty string stay distinct; text that
    does not parse in an integer column fails the load and commits nothing.
    """
    rows = processed.read(name, DATASETS[name].cleaned_schema)
    staging.commit(name, staging.read(name).unionByName(rows), step=f"load:{name}")


def ensure_warehouse(warehouse: CatalogTables, names=TABLES) -> None:
    """Creates the schema and its tables where missing; existing tables keep their rows."""
    missing = [name for name in names if not warehouse.exists(name)]
    if missing:
        warehouse.create_empty_tables(missing)


def drop_warehouse(warehouse: CatalogTables, names=TABLES) -> dict[str, bool]:
    return {name: warehouse.drop(name) for name in names}


def upsert_table(warehouse: CatalogTables, name: str, staged: DataFrame,
                 keys=None, run_id: str | None = None, step: str | None = None, few: bool = False) -> None:
    """Merges ``staged`` into ``name`` by ``keys``, rewriting only what the warehouse has to.

    With ``few`` staged rows the table is read once, by the merge itself; otherwise its hot keys
    are counted first."""
    keys = list(keys or DATASETS[name].key)
    target = warehouse.affected(name, staged)
    hot = hot_keys(target, keys[0]) if len(keys) == 1 and not few else None
    merged = upsert(target, staged, keys, hot, few)
    warehouse.commit(name, merged, run_id=run_id, step=step or f"upsert:{name}")


def import_tables(warehouse: CatalogTables, tables: dict[str, DataFrame]) -> None:
    """Copies existing tables into a warehouse."""
    for name, df in tables.items():
        warehouse.commit(name, df, step=f"import:{name}")


def row_counts(area: CatalogTables, names=TABLES) -> DataFrame:
    """One row per table: its name and current row count (0 when it does not exist)."""
    spark = area.spark
    parts = []
    for name in names:
        if area.exists(name):
            parts.append(area.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, 0)], "table_name STRING, row_count BIGINT"))
    return reduce(DataFrame.unionByName, parts)


def seeded_warehouse(spark: SparkSession, snap: Snapshot, root: str, names=TABLES) -> CatalogTables:
    """A warehouse whose current tables are those ``wh_*`` tables that the snapshot has,
    adopted in place (no copy)."""
    warehouse = open_warehouse(spark, root)
    for name in names:
        warehouse.adopt(name, snap.path(f"wh_{name}"))
    return warehouse


def publish_all(spark: SparkSession, snap: Snapshot, processed: ProcessedZone) -> None:
    books = publish_books(spark, snap.table("book_rows"), processed)
    publish_users(spark, snap.table("user_rows"), processed)
    publish_ratings(spark, snap.table("rating_rows"), books, processed)


def load_staging(spark: SparkSession, staging: CatalogTables, processed: ProcessedZone, names=TABLES) -> None:
    reset_staging(staging, TABLES)
    for name in names:
        bulk_load(spark, staging, processed, name)


def run_warehouse_load(spark: SparkSession, processed: ProcessedZone, staging: CatalogTables,
                       warehouse: CatalogTables, names=TABLES, run_id: str | None = None,
                       stop_after: str | None = None) -> None:
    """Resets and loads staging, ensures the warehouse and upserts each loaded dataset.

    Steps that ``run_id`` already committed are skipped, so a restarted run never
    applies an upsert twice.
    """
    done = warehouse.done_steps(run_id) if run_id else set()
    pending = [n for n in UPSERT_ORDER if n in names and f"upsert:{n}" not in done]
    if not pending:
        return
    load_staging(spark, staging, processed, pending)
    step_done("staging", stop_after)
    ensure_warehouse(warehouse)
    for name in pending:
        staged = staging.read(name)
        if rows := staged.count():
            upsert_table(warehouse, name, staged, run_id=run_id, few=rows <= FEW_ROWS)
        step_done(f"upsert:{name}", stop_after)


# ---------------------------------------------------------------- jobs

def staging_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    root = new_run_dir(spark, "lake")
    processed = ProcessedZone(spark, f"{root}/processed")
    publish_all(spark, snap, processed)
    staging = open_staging(spark, root)
    load_staging(spark, staging, processed)
    return row_counts(staging)


def warehouse_setup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = seeded_warehouse(spark, Snapshot(spark, tables_dir), new_run_dir(spark, "lake"))
    ensure_warehouse(warehouse)
    ensure_warehouse(warehouse)
    return row_counts(warehouse)


def warehouse_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    warehouse = seeded_warehouse(spark, Snapshot(spark, tables_dir), new_run_dir(spark, "lake"))
    existed = drop_warehouse(warehouse)
    return spark.createDataFrame([(n, existed[n]) for n in TABLES], "table_name STRING, existed BOOLEAN")


def _upsert_job(spark: SparkSession, tables_dir: str, name: str, staged_of, keys=None) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    warehouse = seeded_warehouse(spark, snap, new_run_dir(spark, "lake"), [name])
    upsert_table(warehouse, name, staged_of(snap), keys)
    return warehouse.read(name)


def upsert_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, "books", lambda s: s.kept_books())


def upsert_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, "users", lambda s: s.cleaned_users())


def upsert_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, "ratings", lambda s: s.kept_ratings())


def upsert_ratings_by_pair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, "ratings", lambda s: s.kept_ratings(), ["user_id", "isbn"])


def warehouse_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    root = new_run_dir(spark, "lake")
    processed = ProcessedZone(spark, f"{root}/processed")
    publish_all(spark, snap, processed)
    warehouse = seeded_warehouse(spark, snap, root)
    run_warehouse_load(spark, processed, open_staging(spark, root), warehouse)
    return row_counts(warehouse)


