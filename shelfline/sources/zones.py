"""Zones of the lake as file tables, and the delivery rules applied to them.

A zone snapshot is a DataFrame of files: (path, length, modified_at, body), with
paths like ``landing/<name>/<...>/<file>``. That is the shape Spark's ``binaryFile``
source gives for a folder (see :func:`read_zone`), so a real landing bucket and a
table of delivered files are handled alike. The first path segment below the zone
is the delivery name, matched exactly against the dataset registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import path_segment
from shelfline.plans.datasets import DATASETS, FileSpec, header_matches, registry_frame
from shelfline.sources import delimited

LANDING = "landing"
WORKING = "working"


def read_zone(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Files below ``<root>/<zone>`` as (path, length, modified_at, body).

    Paths are made relative to ``root``. Spark's file listing already leaves out
    names starting with ``_`` or ``.``, which the delivery rules ignore anyway.
    """
    base = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{base}/{zone}")
    rel = F.regexp_replace("path", r"^.*?/" + zone + "/", zone + "/")
    return files.select(rel.alias("path"), "length", F.col("modificationTime").alias("modified_at"),
                        F.decode("content", "UTF-8").alias("body"))


def in_zone(files: DataFrame, zone: str) -> DataFrame:
    """Files of one zone with their delivery name, the path below that name and flags."""
    prefix = zone + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    base = F.element_at(F.split("path", "/"), -1)
    return files.where(F.col("path").startswith(prefix)).select(
        "*",
        path_segment("path", 1).alias("name"),
        F.regexp_replace(rest, r"^[^/]*/?", "").alias("file"),
        rest.alias("below"),
        (base.startswith("_") | base.startswith(".")).alias("hidden"),
    )


def listed(files: DataFrame) -> Column:
    """True for files the delivery rules consider at all: non-empty and not hidden."""
    return (F.col("length") > 0) & ~F.col("hidden")


def manifest(files: DataFrame, zone: str) -> DataFrame:
    """The zone's listed files: delivery name, path below it and size."""
    return in_zone(files, zone).where(listed(files)).select("name", "file", "length")


def allowed(manifest_rows: DataFrame, names: list[str]) -> DataFrame:
    """Manifest rows whose delivery name is exactly one of ``names``."""
    return manifest_rows.where(F.col("name").isin(names))


def present(manifest_rows: DataFrame, registry: list[FileSpec]) -> DataFrame:
    """Registered delivery names that have at least one listed file."""
    names = manifest_rows.sparkSession.createDataFrame([(s.file_name,) for s in registry], "name STRING")
    return manifest_rows.select("name").intersect(names)


def pending_files(files: DataFrame) -> DataFrame:
    """Landing files with no copy (same path below the zone) in the working zone."""
    landing = in_zone(files, LANDING).where(listed(files))
    working = in_zone(files, WORKING).where(listed(files)).select("below")
    return landing.join(working, "below", "left_anti").select("name", "file", "length")


def stale_working_files(files: DataFrame) -> DataFrame:
    """Working files whose path no longer exists in the landing zone."""
    working = in_zone(files, WORKING).where(listed(files))
    landing = in_zone(files, LANDING).where(listed(files)).select("below")
    return working.join(landing, "below", "left_anti").select("name", "file", "length", "modified_at")


def delivered(files: DataFrame, registry: list[FileSpec], zone: str = LANDING) -> DataFrame:
    """Delivered files of a zone with their registry entry: listed files whose
    delivery name equals a registered file name exactly."""
    spark = files.sparkSession
    specs = F.broadcast(registry_frame(spark, registry))  # a registry: bounded configuration
    return in_zone(files, zone).where(listed(files)).join(
        specs.withColumnRenamed("file_name", "name"), "name")


def classify(files: DataFrame, registry: list[FileSpec], zone: str = LANDING) -> DataFrame:
    """Every file of the zone with its status: unknown, ignored, rejected or accepted.

    ``records`` counts the data records of accepted files and is NULL otherwise.
    """
    spark = files.sparkSession
    specs = F.broadcast(registry_frame(spark, registry).withColumnRenamed("file_name", "name")
                        .withColumnRenamed("header", "spec_header"))
    z = in_zone(files, zone).join(specs, "name", "left")
    header = delimited.split_fields(delimited.header_line(F.col("body")), F.col("sep"))
    got = F.array_sort(F.transform(header, lambda h: F.lower(h)))
    want = F.array_sort(F.transform("spec_header", lambda h: F.lower(h)))
    status = (F.when(F.col("dataset").isNull(), "unknown")
              .when(~listed(z), "ignored")
              .when(F.coalesce(got != want, F.lit(True)), "rejected")
              .otherwise("accepted"))
    z = z.withColumn("status", status)
    accepted = z.where(F.col("status") == "accepted").select("path", "body", "sep")
    counts = delimited.records(accepted).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    out = z.join(counts, "path", "left").select(
        "path", "name", "dataset", "status",
        F.when(F.col("status") == "accepted", F.coalesce("records", F.lit(0))).cast("bigint").alias("records"))
    return out


def scan_dataset(files: DataFrame, registry: list[FileSpec], dataset: str, zone: str = LANDING) -> DataFrame:
    """Raw text rows of every delivered file of ``dataset``: path plus header-bound fields."""
    d = DATASETS[dataset]
    chosen = delivered(files, registry, zone).where(F.col("dataset") == dataset)
    return delimited.bind(delimited.parsed(chosen.select("path", "body", "sep")), d)


def header_ok(files: DataFrame, dataset: str) -> Column:
    """For delivered files: whether the first line is an ordering of the dataset header."""
    header = delimited.split_fields(delimited.header_line(F.col("body")), F.col("sep"))
    return header_matches(header, DATASETS[dataset].header)


# ---------------------------------------------------------------- type inference

def infer_types(raw: DataFrame, columns: list[str]) -> dict[str, str]:
    """The narrowest type every non-NULL value of each column parses as: int, bigint,
    double, boolean or string. One aggregation pass, like a CSV reader's inference."""
    checks = []
    for c in columns:
        v = F.col(c)
        checks += [
            F.min(F.when(v.isNull(), True).otherwise(v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("int").isNotNull())).alias(f"{c}__int"),
            F.min(F.when(v.isNull(), True).otherwise(v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull())).alias(f"{c}__bigint"),
            F.min(F.when(v.isNull(), True).otherwise(v.try_cast("double").isNotNull())).alias(f"{c}__double"),
            F.min(F.when(v.isNull(), True).otherwise(F.lower(v).isin("true", "false"))).alias(f"{c}__boolean"),
        ]
    row = raw.agg(*checks).first()
    out = {}
    for c in columns:
        out[c] = next((t for t in ("int", "bigint", "double", "boolean") if row[f"{c}__{t}"]), "string")
    return out


def read_inferred(files: DataFrame, registry: list[FileSpec], dataset: str) -> DataFrame:
    """Delivered rows of ``dataset`` with each column cast to its inferred type."""
    raw = scan_dataset(files, registry, dataset)
    cols = list(DATASETS[dataset].raw_columns)
    types = infer_types(raw, cols)
    return raw.select("path", *[F.col(c).try_cast(types[c]).alias(c) for c in cols])


def inference_report(files: DataFrame, registry: list[FileSpec]) -> DataFrame:
    """Per dataset column: the inferred type, its non-NULL values and how many of them
    the typed read would alter (for example ISBNs losing leading zeros)."""
    spark = files.sparkSession
    rows = []
    for dataset in DATASETS:
        raw = scan_dataset(files, registry, dataset)
        cols = list(DATASETS[dataset].raw_columns)
        types = infer_types(raw, cols)
        # One aggregation for all columns: the files are parsed once for the types and once for this.
        found = raw.agg(F.array(*[F.struct(
            F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("inferred_type"),
            F.count(c).alias("values"),
            F.count(F.when(F.col(c).try_cast(types[c]).cast("string") != F.col(c), 1)).alias("altered_values")) for c in cols]).alias("found"))
        rows.append(found.select(F.explode("found").alias("column")).select("column.*"))
    if not rows:
        return spark.createDataFrame([], "dataset STRING, column_name STRING, inferred_type STRING, "
                                         "values BIGINT, altered_values BIGINT")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
