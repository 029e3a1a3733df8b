from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.operators.keys import upsert
from shelfline.plans import warehouse as wh
from shelfline.plans import warehouse_sql as sql
from shelfline.sources.processed import ProcessedZone
from shelfline.sources.tables import new_run_dir
from shelfline.sources.versioned import VersionedTables
from tests.conftest import assert_same_bag, duck

CASES = [
    (wh.upsert_books_job, sql.UPSERT_BOOKS_SQL,
     ["isbn", "title", "author", "pub_year", "publisher", "image_url_s", "image_url_m", "image_url_l"]),
    (wh.upsert_users_job, sql.UPSERT_USERS_SQL, ["user_id", "age", "city", "state", "country"]),
    (wh.upsert_ratings_job, sql.UPSERT_RATINGS_SQL, ["user_id", "isbn", "rating"]),
    (wh.upsert_ratings_by_pair_job, sql.UPSERT_RATINGS_BY_PAIR_SQL, ["user_id", "isbn", "rating"]),
    (wh.warehouse_setup_job, sql.WAREHOUSE_SETUP_SQL, ["table_name", "row_count"]),
    (wh.staging_load_job, sql.STAGING_LOAD_SQL, ["table_name", "row_count"]),
    (wh.warehouse_run_job, sql.WAREHOUSE_RUN_SQL, ["table_name", "row_count"]),
]


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, medium, job, query, columns):
    assert_same_bag(job(spark, medium), duck(medium, query), columns)


def test_upsert_edge_cases(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "k int, v string")
    staged = spark.createDataFrame([(1, "x"), (3, "y"), (3, "y"), (None, "m")], "k int, v string")
    got = sorted((tuple(r) for r in upsert(target, staged, ["k"]).collect()), key=str)
    assert got == sorted([(2, "c"), (None, "n"), (1, "x"), (3, "y"), (3, "y"), (None, "m")], key=str)
    same = upsert(target, staged.limit(0), ["k"]).collect()
    assert sorted(map(tuple, same), key=str) == sorted(map(tuple, target.collect()), key=str)


def test_upsert_twice_equals_once_without_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "c")], "k int, v string")
    staged = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    once = upsert(target, staged, ["k"])
    twice = upsert(once, staged, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_failed_write_keeps_old_version(spark):
    tables = VersionedTables(spark, new_run_dir(spark, "test"), {"t": "k INT, v STRING"})
    tables.commit("t", spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.range(3).select(F.col("id").cast("int").alias("k"),
                                F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        tables.commit("t", bad)
    assert [tuple(r) for r in tables.read("t").collect()] == [(1, "a")]


def test_drop_then_setup_starts_empty(spark, small):
    from shelfline.plans.snapshot import Snapshot
    warehouse = wh.seeded_warehouse(spark, Snapshot(spark, small), new_run_dir(spark, "test"))
    assert wh.drop_warehouse(warehouse) == {"books": True, "users": True, "ratings": True}
    assert wh.drop_warehouse(warehouse) == {"books": False, "users": False, "ratings": False}
    with pytest.raises(LookupError):
        warehouse.read("books")
    wh.ensure_warehouse(warehouse)
    assert {r.table_name: r.row_count for r in wh.row_counts(warehouse).collect()} == \
        {"books": 0, "users": 0, "ratings": 0}


def test_bulk_load_binds_by_name_and_rejects_bad_ints(spark):
    root = new_run_dir(spark, "test")
    staging = wh.open_staging(spark, root)
    wh.reset_staging(staging)
    processed = ProcessedZone(spark, f"{root}/processed")
    rows = spark.createDataFrame([("0X1", 7, 5), ("", None, 0), (None, 8, None)],
                                 "isbn string, user_id int, rating int")
    processed.write("ratings", rows)
    wh.bulk_load(spark, staging, processed, "ratings")
    got = sorted((tuple(r) for r in staging.read("ratings").collect()), key=str)
    assert got == sorted([("0X1", 7, 5), ("", None, 0), (None, 8, None)], key=str)
    bad = spark.createDataFrame([("0X1", "seven", "5")], "isbn string, user_id string, rating string")
    processed.write("ratings", bad)
    with pytest.raises(Exception):
        wh.bulk_load(spark, staging, processed, "ratings")
    assert staging.read("ratings").count() == 3


def test_register_views(spark, small):
    from shelfline.plans.snapshot import Snapshot
    warehouse = wh.seeded_warehouse(spark, Snapshot(spark, small), new_run_dir(spark, "test"))
    assert warehouse.register_views("wh_test") == ["wh_test_books", "wh_test_users", "wh_test_ratings"]
    n = spark.sql("SELECT count(*) AS n FROM wh_test_ratings").first().n
    assert n == spark.read.parquet(f"{small}/wh_ratings.parquet").count()


def test_drop_tells_which_tables_existed(spark, small, tmp_path):
    spark.read.parquet(f"{small}/wh_books.parquet").write.parquet(f"{tmp_path}/wh_books.parquet")
    got = {r.table_name: r.existed for r in wh.warehouse_drop_job(spark, str(tmp_path)).collect()}
    assert got == {"books": True, "users": False, "ratings": False}


def test_small_delivery_is_merged_without_counting_keys_first(spark, monkeypatch):
    old = [(None, 1, "old"), (None, 1, "old"), (7, 1, "old"), (7, 2, "old"), (8, 3, "old")]
    new = [(None, 9, "new"), (7, 9, "new"), (7, 9, "new"), (9, None, None)]
    counted, merged = [], []
    monkeypatch.setattr(wh, "hot_keys", lambda df, key: counted.append(key) or [7])
    for most in (len(new), len(new) - 1):
        monkeypatch.setattr(wh, "FEW_ROWS", most)
        root = new_run_dir(spark, "test")
        processed, tables = ProcessedZone(spark, f"{root}/processed"), wh.open_warehouse(spark, root)
        rows = [spark.createDataFrame(r, "user_id int, age int, city string").selectExpr("*", "'s' AS state", "'c' AS country")
                for r in (old, new)]
        tables.commit("users", rows[0])
        processed.write("users", rows[1])
        wh.run_warehouse_load(spark, processed, wh.open_staging(spark, root), tables, ["users"])
        merged.append(Counter((r.user_id, r.age, r.city) for r in tables.read("users").collect()))
        assert counted == ["user_id"] * (most < len(new))
    assert merged == [Counter([*old[:2], old[4], *new])] * 2


def test_keys_of_few_staged_rows_are_sent_to_every_task(spark):
    target, staged = spark.range(99).withColumn("v", F.lit(0)), spark.range(5).withColumn("v", F.lit(1))
    plan = upsert(target, staged, ["id"], few=True)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan and "_salt" not in plan
