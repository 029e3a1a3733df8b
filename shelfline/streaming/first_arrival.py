"""Ingesting each delivered ratings file once, remembering files across runs.

The rating rows arrive as a stream. For every micro-batch, files never ingested
before keep the rows of their earliest arrival in the batch; every other arrival of
a file (a re-send, in this batch or later) is dropped whole. The ingested files
(name and first arrival) are a versioned table committed after each batch's rows,
so a later run or a restart remembers them; a batch redone after a restart finds
its own commit and is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.snapshot import DELIVERY, Snapshot
from shelfline.sources.tables import new_run_dir
from shelfline.sources.versioned import VersionedTables
from shelfline.streaming.deliveries import table_stream
from shelfline.streaming.upserts import run_to_end

INGESTED_DDL = "src_file STRING, landed_at TIMESTAMP_NTZ"
ROWS_DDL = "user_id STRING, isbn STRING, rating STRING, src_file STRING, landed_at TIMESTAMP_NTZ"
STREAM_ID = "stream:first-arrival"
ROW_COLUMNS = ["user_id", "isbn", "rating", "src_file", "landed_at"]


class FirstArrivalSink:
    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.tables = VersionedTables(spark, self.out, {"ingested": INGESTED_DDL})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        step = f"batch:{batch_id}"
        if step in self.tables.done_steps(STREAM_ID):
            return
        arrivals = batch.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
        if self.tables.exists("ingested"):
            # A delivery split over two batches goes on, and one that landed before what was read first
            # takes its place; a later re-send of the file doesn't.
            seen = self.tables.read("ingested").withColumnRenamed("landed_at", "first_landed")
            arrivals = arrivals.join(seen, "src_file", "left") \
                .where(F.col("first_landed").isNull() | (F.col("landed_at") <= F.col("first_landed"))) \
                .select("src_file", "landed_at")
        location = f"{self.out}/rows/batch={batch_id:09d}/{uuid.uuid4().hex}"
        batch.join(arrivals, list(DELIVERY), "left_semi").select(*ROW_COLUMNS).write.parquet(location)
        self.tables.record("rows", location, STREAM_ID, f"rows:{batch_id}")
        ingested = arrivals if not self.tables.exists("ingested") else \
            self.tables.read("ingested").unionByName(arrivals).groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
        self.tables.commit("ingested", ingested, run_id=STREAM_ID, step=step)

    def rows(self) -> DataFrame:
        """Rows of each file's first arrival, from completed batches (the latest attempt of each)."""
        done = self.tables.done_steps(STREAM_ID)
        locations = [loc for step, loc in self.tables.step_locations("rows").items()
                     if "batch:" + step.removeprefix("rows:") in done]
        if not locations:
            return self.spark.createDataFrame([], ROWS_DDL)
        rows = self.spark.read.schema(ROWS_DDL).parquet(*locations)
        return rows.join(self.tables.read("ingested"), list(DELIVERY), "left_semi").select(*ROW_COLUMNS)


def ingest_first_arrivals(snap: Snapshot, out: str, checkpoint: str) -> DataFrame:
    sink = FirstArrivalSink(snap.spark, out)
    run_to_end(table_stream(snap, "rating_rows"), sink, checkpoint)
    return sink.rows()


def first_arrival_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream")
    return ingest_first_arrivals(Snapshot(spark, tables_dir), f"{root}/first-arrival", f"{root}/checkpoints/first")
