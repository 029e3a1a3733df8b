"""Watching the landing zone as a stream of files.

Each micro-batch holds newly landed files (path, length, modified_at, body). The
batch's delivered files are header-checked, parsed and cleaned, and the results are
appended to the processed zone in a new folder per batch, committed under the
batch id; a batch redone after a restart is skipped once committed, and an attempt
that stopped before committing is never read, so each file counts exactly once. A ratings file is
checked against the books of accepted books files that landed no later than it;
the stream keeps a small index (ISBN, landing time) of the books it has accepted
for that, compacted each batch to one row per ISBN. A per-file log records each
file's dataset, status and rows written; the
rejected files are that log's side output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.skew import hot_keys, salted_join
from shelfline.plans import cleaning
from shelfline.plans.datasets import DATASETS, RUN_ORDER, FileSpec, load_registry
from shelfline.plans.snapshot import Snapshot
from shelfline.sources import delimited, zones
from shelfline.sources.processed import read_processed, write_processed
from shelfline.sources.tables import new_run_dir, saved
from shelfline.sources.versioned import VersionedTables
from shelfline.streaming.upserts import delivery_stream

LOG_DDL = "path STRING, dataset STRING, accepted BOOLEAN, rows_written BIGINT"
INDEX_DDL = "isbn STRING, file_landed TIMESTAMP_NTZ"


class LandingFileSink:
    def __init__(self, spark: SparkSession, registry: list[FileSpec], out: str):
        self.spark = spark
        self.registry = registry
        self.out = out.rstrip("/")
        self.log = VersionedTables(spark, self.out, {})
        # Earliest landing time of each ISBN of accepted books, compacted every batch.
        self.index = VersionedTables(spark, f"{self.out}/index", {"book_index": INDEX_DDL})

    def _parsed(self, files: DataFrame, dataset: str) -> DataFrame:
        raw = delimited.bind(delimited.parsed(files.select("path", "body", "sep")), DATASETS[dataset])
        landed = files.select("path", F.col("modified_at").alias("file_landed"))
        return raw.join(landed, "path")

    def _new(self, what: str, batch_id: int) -> str:
        return f"{self.out}/{what}/batch={batch_id:09d}/{uuid.uuid4().hex}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        step = f"batch:{batch_id}"
        # The file log is committed last: a batch with a file log is complete.
        if step in self.log.step_locations("file_log"):
            return
        files = zones.delivered(batch, self.registry)
        accepted = F.lit(False)
        for name in RUN_ORDER:
            accepted = F.when(F.col("dataset") == name, zones.header_ok(files, name)).otherwise(accepted)
        files = files.withColumn("accepted", accepted)
        ok = files.where("accepted")
        counts = []
        for name in RUN_ORDER:
            raw = self._parsed(ok.where(F.col("dataset") == name), name)
            if name == "books":
                clean = cleaning.clean_books(raw, ["path", "file_landed"])
                batch_books = clean.where(F.col("isbn").isNotNull()).select("isbn", "file_landed")
                if self.index.exists("book_index"):
                    batch_books = batch_books.unionByName(self.index.read("book_index"))
                # The minimum makes a redone batch harmless.
                self.index.commit("book_index", batch_books.groupBy("isbn").agg(
                    F.min("file_landed").alias("file_landed")), step=step)
            elif name == "users":
                clean = cleaning.clean_users(raw, ["path"])
            else:
                books = self.index.read("book_index").select("isbn", F.col("file_landed").alias("book_landed")) \
                    if self.index.exists("book_index") else self.spark.createDataFrame([], "isbn STRING, book_landed TIMESTAMP_NTZ")
                parsed = saved(raw.select("isbn", "user_id", "rating", "path", "file_landed"), "parsed-ratings")
                kept = salted_join(parsed, books, "isbn", hot_keys(parsed, "isbn"), "left_semi",
                                   condition=F.col("book_landed") <= F.col("file_landed"))
                clean = cleaning.type_ratings(kept, ["path"])
            location = self._new(f"processed/{name}", batch_id)
            write_processed(clean, location)
            self.log.record(f"processed/{name}", location, step=step)
            back = read_processed(self.spark, location, DATASETS[name].cleaned_ddl + ", path STRING")
            counts.append(back.groupBy("path").agg(F.count(F.lit(1)).alias("rows_written")))
        written = counts[0].unionByName(counts[1]).unionByName(counts[2])
        log_location = self._new("file_log", batch_id)
        files.select("path", "dataset", "accepted").join(written, "path", "left") \
            .select("path", "dataset", "accepted",
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written")) \
            .write.parquet(log_location)
        self.log.record("file_log", log_location, step=step)


def watch_landing(snap: Snapshot, out: str, checkpoint: str) -> DataFrame:
    """Runs the landing-file stream to the end of what has landed; returns the file log."""
    spark = snap.spark
    registry = load_registry(snap.table("dataset_specs"))
    schema = snap.table("landing_files").schema
    stream = delivery_stream(spark, snap.tables_dir, schema, "landing_files.parquet")
    query = stream.writeStream.foreachBatch(LandingFileSink(spark, registry, out)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    logs = list(VersionedTables(spark, out, {}).step_locations("file_log").values())
    if not logs:
        return spark.createDataFrame([], LOG_DDL)
    return spark.read.schema(LOG_DDL).parquet(*logs)


def stream_summary(file_log: DataFrame) -> DataFrame:
    return file_log.groupBy("dataset").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("files_accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("files_rejected"),
        F.sum("rows_written").cast("bigint").alias("rows_written"))


def landing_file_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream")
    log = watch_landing(Snapshot(spark, tables_dir), f"{root}/lake", f"{root}/checkpoints/landing")
    return stream_summary(log)
