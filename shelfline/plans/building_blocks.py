"""Single-operator jobs: each runs one cleaning, key, set or zone operator over the
snapshot tables, so the operator can be checked and timed on its own.

The full pipelines compose these same operators; here each one's output is
exposed directly (for example the integer read of every delivered year, or the
warehouse rows an upsert would delete).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.rules import lenient_int, null_outside, replace_text, split_parts
from shelfline.operators.filters import drop_sentinel, keep_below
from shelfline.operators.keys import append_rows, distinct_keys, drop_referenced, keep_referenced
from shelfline.plans import cleaning
from shelfline.plans.datasets import BOOKS, RATINGS, load_registry
from shelfline.plans.lake import lake_tables, promote
from shelfline.plans.snapshot import Snapshot
from shelfline.plans.warehouse import (TABLES, bulk_load, ensure_warehouse, load_staging, open_staging,
                                       publish_all, reset_staging, row_counts, seeded_warehouse)
from shelfline.sources import zones
from shelfline.sources.processed import ProcessedZone, read_processed, write_processed
from shelfline.sources.tables import new_run_dir

BOOK_ROWS_DDL = ("isbn STRING, title STRING, author STRING, pub_year STRING, publisher STRING, "
                 "image_url_s STRING, image_url_m STRING, image_url_l STRING, src_file STRING, "
                 "landed_at TIMESTAMP_NTZ")


# ---------------------------------------------------------------- files and zones

def csv_gzip_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered book rows written as gzip CSV and read back: a lossless round trip."""
    path = f"{new_run_dir(spark, 'processed')}/book_rows"
    write_processed(Snapshot(spark, tables_dir).table("book_rows"), path)
    return read_processed(spark, path, BOOK_ROWS_DDL)


def processed_rescan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned books written to the processed zone, then rescanned with their schema."""
    path = f"{new_run_dir(spark, 'processed')}/books"
    write_processed(Snapshot(spark, tables_dir).kept_books(), path)
    return read_processed(spark, path, BOOKS.cleaned_schema)


def staging_bulk_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed ratings (written ISBN first) bulk-loaded into the staging ratings
    table (user id first), binding columns by name."""
    root = new_run_dir(spark, "lake")
    processed = ProcessedZone(spark, f"{root}/processed")
    processed.write("ratings", Snapshot(spark, tables_dir).kept_ratings())
    staging = open_staging(spark, root)
    reset_staging(staging, ["ratings"])
    bulk_load(spark, staging, processed, "ratings")
    return staging.read("ratings").select("user_id", "isbn", "rating")


def zone_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing zone's listed files: delivery name, path below it and size."""
    return zones.manifest(Snapshot(spark, tables_dir).table("landing_files"), zones.LANDING)


def manifest_allowlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed landing files whose delivery name is registered exactly."""
    snap = Snapshot(spark, tables_dir)
    registry = load_registry(snap.table("dataset_specs"))
    return zones.allowed(zones.manifest(snap.table("landing_files"), zones.LANDING),
                         [s.file_name for s in registry])


def datasets_present_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered delivery names that have at least one listed landing file."""
    snap = Snapshot(spark, tables_dir)
    registry = load_registry(snap.table("dataset_specs"))
    return zones.present(zones.manifest(snap.table("landing_files"), zones.LANDING), registry)


def zone_promote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working zone after promoting the delivered landing files."""
    snap = Snapshot(spark, tables_dir)
    registry = load_registry(snap.table("dataset_specs"))
    working = promote(snap.table("landing_files"), registry, lake_tables(spark, new_run_dir(spark, "lake")))
    return working.select("path", "length")


# ---------------------------------------------------------------- cleaning steps

def cast_year_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("book_rows")
    return rows.select("isbn", "pub_year", lenient_int("pub_year").alias("year"))


def filter_year_nonzero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("book_rows")
    return drop_sentinel(rows.select("isbn", lenient_int("pub_year").alias("pub_year")), "pub_year",
                         cleaning.YEAR_SENTINEL)


def filter_year_before_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("book_rows")
    return keep_below(rows.select("isbn", lenient_int("pub_year").alias("pub_year")), "pub_year",
                      cleaning.YEAR_BEFORE)


def replace_publisher_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("book_rows")
    return rows.select("isbn", "publisher", replace_text("publisher", cleaning.PUBLISHER_UNKNOWN,
                                                           cleaning.PUBLISHER_REPLACEMENT).alias("replaced"))


def cast_age_int_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("user_rows")
    return rows.select("user_id", "age", lenient_int("age").alias("age_int"))


def null_age_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = Snapshot(spark, tables_dir).table("user_rows")
    return rows.select("user_id", null_outside(lenient_int("age"), cleaning.AGE_LOW, cleaning.AGE_HIGH).alias("age"))


def split_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma-separated piece of every location, with its position."""
    rows = Snapshot(spark, tables_dir).table("user_rows")
    return rows.select("user_id", "location", F.posexplode(F.split("location", ",")).alias("pos", "part"))


def location_parts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three location pieces as city, state and country, untrimmed."""
    rows = Snapshot(spark, tables_dir).table("user_rows")
    city, state, country = split_parts("location", ",", 3)
    return rows.select("user_id", "location", city.alias("city"), state.alias("state"), country.alias("country"))


def drop_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Snapshot(spark, tables_dir).table("user_rows").drop("location")


def project_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Snapshot(spark, tables_dir).table("rating_rows").select(*RATINGS.cleaned_columns)


# ---------------------------------------------------------------- keys and sets

def ratings_semi_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rating rows whose ISBN names a kept book, as delivered."""
    snap = Snapshot(spark, tables_dir)
    rows = snap.table("rating_rows")
    return keep_referenced(rows, snap.kept_books(), ["isbn"], snap.hot("rating_rows", "isbn")).select(*rows.columns)


def distinct_isbn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(Snapshot(spark, tables_dir).kept_books(), ["isbn"])


def delete_matching_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse books that survive the delete step of the books upsert."""
    snap = Snapshot(spark, tables_dir)
    return drop_referenced(snap.table("wh_books"), snap.kept_books(), ["isbn"]).select(*BOOKS.cleaned_columns)


def insert_select_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse books with every cleaned book appended, duplicates kept."""
    snap = Snapshot(spark, tables_dir)
    return append_rows(snap.table("wh_books"), snap.kept_books())


# ---------------------------------------------------------------- warehouse steps

def staging_reset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging loaded with this snapshot's cleaned batches, then reset twice: all three
    tables exist and are empty, whatever they held."""
    root = new_run_dir(spark, "lake")
    processed = ProcessedZone(spark, f"{root}/processed")
    publish_all(spark, Snapshot(spark, tables_dir), processed)
    staging = open_staging(spark, root)
    load_staging(spark, staging, processed)
    reset_staging(staging)
    reset_staging(staging)
    return row_counts(staging)


def warehouse_create_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensures the warehouse tables over existing ones (kept) and a missing one (created)."""
    snap = Snapshot(spark, tables_dir)
    warehouse = seeded_warehouse(spark, snap, new_run_dir(spark, "lake"), ["books", "users"])
    ensure_warehouse(warehouse)
    return row_counts(warehouse, TABLES)

