import pytest
from pyspark.sql import functions as F
from shelfline.plans.snapshot import Snapshot
from shelfline.streaming import files
from shelfline.streaming import streams_sql as sql
from tests.conftest import assert_same_bag, data_dir, duck


def test_landing_file_stream_matches_batch_rules(spark):
    from shelfline.plans.datasets import load_registry
    from shelfline.sources import zones
    tables = data_dir("sf0.01")
    snap = Snapshot(spark, tables)
    got = {r.dataset: (r.files_accepted, r.files_rejected, r.rows_written)
           for r in files.landing_file_stream_job(spark, tables).collect()}
    landing = snap.table("landing_files")
    reg = load_registry(snap.table("dataset_specs"))
    status = zones.classify(landing, reg).where(F.col("status").isin("accepted", "rejected")).collect()
    for d, (acc, rej, rows) in got.items():
        assert acc == sum(1 for r in status if r.dataset == d and r.status == "accepted")
        assert rej == sum(1 for r in status if r.dataset == d and r.status == "rejected")
    # Users keep every row; ratings are bounded by their accepted records.
    records = {d: sum(r.records for r in status if r.dataset == d and r.status == "accepted")
               for d in got}
    assert got["users"][2] == records["users"]
    assert got["ratings"][2] <= records["ratings"]
    assert got["books"][2] <= records["books"]


def test_landing_sink_applies_a_redone_batch_once(spark):
    from shelfline.plans.datasets import load_registry
    from shelfline.sources.tables import new_run_dir
    from shelfline.sources.versioned import VersionedTables
    tables = data_dir("sf0.001")
    snap = Snapshot(spark, tables)
    out = new_run_dir(spark, "test")
    sink = files.LandingFileSink(spark, load_registry(snap.table("dataset_specs")), out)
    batch = snap.table("landing_files")
    sink(batch, 0)
    sink(batch, 0)
    fresh = VersionedTables(spark, out, {})
    assert len(fresh.step_locations("file_log")) == 1
    logs = spark.read.parquet(*fresh.step_locations("file_log").values())
    assert logs.count() == logs.select("path").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_file_stream_rows_equal_batch_form(spark, scale):
    from shelfline.plans import cleaning
    from shelfline.plans.datasets import load_registry
    from shelfline.sources import zones
    tables = data_dir(scale)
    snap = Snapshot(spark, tables)
    landing = snap.table("landing_files")
    reg = load_registry(snap.table("dataset_specs"))
    landed = landing.select("path", F.col("modified_at").alias("file_landed"))
    books = cleaning.clean_books(zones.scan_dataset(landing, reg, "books").join(landed, "path"), ["file_landed"])
    users = cleaning.clean_users(zones.scan_dataset(landing, reg, "users"))
    first = books.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.min("file_landed").alias("book_landed"))
    ratings = zones.scan_dataset(landing, reg, "ratings").join(landed, "path").alias("r").join(
        first.alias("b"), (F.col("r.isbn") == F.col("b.isbn")) & (F.col("b.book_landed") <= F.col("r.file_landed")),
        "left_semi")
    want = {"books": books.count(), "users": users.count(), "ratings": ratings.count()}
    got = {r.dataset: r.rows_written for r in files.landing_file_stream_job(spark, tables).collect()}
    assert got == {d: n for d, n in want.items() if d in got}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_arrival_stream_matches_sql(spark, scale):
    from shelfline.plans.reports_sql import FIRST_ARRIVAL_RATINGS_SQL
    from shelfline.streaming import first_arrival
    tables = data_dir(scale)
    assert_same_bag(first_arrival.first_arrival_ratings_job(spark, tables), duck(tables, FIRST_ARRIVAL_RATINGS_SQL),
                    ["user_id", "isbn", "rating", "src_file", "landed_at"])


def test_first_arrival_remembers_files_across_runs(spark):
    from shelfline.sources.tables import new_run_dir
    from shelfline.streaming.first_arrival import FirstArrivalSink
    # Made-up deliveries: file a twice (a re-send in a later run), file b once.
    first = spark.createDataFrame([("1", "x", "5", "a", "2026-01-01 00:00:00"), ("2", "y", "6", "a", "2026-01-01 00:00:00")],
                                  "user_id string, isbn string, rating string, src_file string, landed_at string") \
        .withColumn("landed_at", F.to_timestamp_ntz("landed_at"))
    later = spark.createDataFrame([("3", "z", "7", "a", "2026-02-01 00:00:00"), ("4", "w", "8", "b", "2026-02-01 00:00:00")],
                                  "user_id string, isbn string, rating string, src_file string, landed_at string") \
        .withColumn("landed_at", F.to_timestamp_ntz("landed_at"))
    out = new_run_dir(spark, "test")
    FirstArrivalSink(spark, out)(first, 0)
    sink = FirstArrivalSink(spark, out)  # a later run reads what the first remembered
    sink(later, 1)
    sink(later, 1)  # a redone batch changes nothing
    assert sorted(r.user_id for r in sink.rows().collect()) == ["1", "2", "4"]
    # What landed before all that was read so far is the first arrival after all.
    sink(later.where("src_file = 'b'").withColumns({"user_id": F.lit("5"), "landed_at": F.lit("2026-01-15").cast("timestamp_ntz")}), 2)
    assert sorted(r.user_id for r in sink.rows().collect()) == ["1", "2", "5"]
