"""Catalog tables: found by name, merged bucket by bucket, and kept beyond a catalog."""

import os
from collections import Counter

from pyspark.sql import functions as F

from shelfline.operators.keys import upsert
from shelfline.plans import mart, warehouse
from shelfline.sources.catalog import BucketedTables, schema_name
from shelfline.sources.tables import new_run_dir
from tests.conftest import assert_same_bag, data_dir, duck

DDL = {"t": "k BIGINT, v STRING"}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def bucketed(spark, root):
    return BucketedTables(spark, schema_name(root, "test"), root, DDL, {"t": "k"}, buckets=8)


def files_of(tables):
    return {r.bucket: r.files for r in tables.spark.table(tables.sql_name("t")).groupBy("bucket").agg(
        F.array_sort(F.collect_set("_metadata.file_path")).alias("files")).collect()}


def test_merge_rewrites_only_buckets_of_staged_keys(spark):
    tables = bucketed(spark, new_run_dir(spark, "test"))
    target = spark.range(200).select(F.when(F.col("id") > 9, F.col("id") % 50).alias("k"), F.lit("old").alias("v"))
    tables.commit("t", target)
    before = files_of(tables)
    staged = spark.createDataFrame([(12, "new"), (12, "new"), (77, None)], "k int, v string")
    warehouse.upsert_table(tables, "t", staged, ["k"], run_id="r", step="upsert:t")
    assert rows(tables.read("t")) == rows(upsert(target, staged, ["k"]))
    after = files_of(tables)
    assert len(before) == 8 and 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert tables.done_steps("r") == {"upsert:t"} and tables.done_steps("other") == set()
    warehouse.upsert_table(tables, "t", staged.limit(0), ["k"])
    assert files_of(tables) == after


def test_stored_tables_outlive_the_catalog(spark):
    root = new_run_dir(spark, "test")
    tables = bucketed(spark, root)
    tables.commit("t", spark.range(40).selectExpr("id AS k", "'a' AS v"))
    warehouse.upsert_table(tables, "t", spark.createDataFrame([(3, "b"), (50, "b")], "k long, v string"), ["k"])
    want = rows(tables.read("t"))
    # A version whose write stopped half-way has no success marker and doesn't count.
    spark.range(5).selectExpr("id AS k", "'lost' AS v", "1 AS bucket").write.partitionBy("bucket") \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/00000009~r~s~x")
    tables.drop("t")
    assert rows(bucketed(spark.newSession(), root).read("t")) == want


def test_mart_matches_sql_and_is_found_by_name(spark, medium):
    columns = ["user_id", "isbn", "rating", *mart.BOOK_COLUMNS, *mart.USER_COLUMNS]
    for folder in (medium, data_dir("odd"), medium):  # the last run replaces the tables of the one before
        assert_same_bag(mart.ratings_mart_job(spark, folder), duck(folder, mart.RATINGS_MART_SQL), columns)
        other = spark.newSession()
        for name, table in (("rated_books", "wh_ratings"), ("books", "wh_books"), ("users", "wh_users")):
            want = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
            assert other.sql(f"SELECT count(*) FROM ratings_mart.{name}").first()[0] == want


def test_staging_and_warehouse_are_schemas(spark):
    root = new_run_dir(spark, "test")
    staging, wh = warehouse.open_staging(spark, root), warehouse.open_warehouse(spark, root, "shop")
    warehouse.reset_staging(staging)
    warehouse.ensure_warehouse(wh)
    assert {t.name for t in spark.catalog.listTables("shop")} >= {"books", "users", "ratings"}
    wh.commit("users", spark.createDataFrame([(1, 20)], "user_id int, age int").selectExpr(
        "*", "'c' AS city", "'s' AS state", "'x' AS country"))
    warehouse.ensure_warehouse(wh)
    assert spark.newSession().table("shop.users").count() == 1
    assert spark.table(staging.sql_name("users")).count() == 0
    assert warehouse.drop_warehouse(wh) == {"books": True, "users": True, "ratings": True}
    assert not spark.catalog.tableExists("shop.users")
