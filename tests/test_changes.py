"""What a load would change, against plain Python."""

from collections import Counter, defaultdict

import pytest

from shelfline.plans import changes, warehouse
from shelfline.sources.tables import new_run_dir
from tests.conftest import data_dir


def records(rows, keys):
    found = defaultdict(set)
    for row in rows:
        key = tuple(row[k] for k in keys)
        if None not in key:
            found[key].add(tuple(row))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_match_the_loaded_tables(spark, scale):
    folder = data_dir(scale)
    got = {r.table_name: tuple(r)[1:] for r in changes.load_changes_job(spark, folder).collect()}
    jobs = {"books": warehouse.upsert_books_job, "users": warehouse.upsert_users_job, "ratings": warehouse.upsert_ratings_job}
    for name, job in jobs.items():
        after = job(spark, folder)
        before = spark.read.parquet(f"{folder}/wh_{name}.parquet").select(*after.columns)
        old, new = (records(df.collect(), changes.RECORDS[name]) for df in (before, after))
        both = old.keys() & new.keys()
        same = sum(old[k] == new[k] for k in both)
        assert got[name] == (len(new.keys() - both), len(old.keys() - both), len(both) - same, same)


def test_lost_ratings_are_listed(spark):
    ddl = "user_id long, isbn string, rating int"
    # Made-up ratings: the load names user 1 again, but only one of their books.
    target = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (1, "b", 6), (2, "a", None), (None, "z", 1), (1, None, 3)], ddl)
    staged = spark.createDataFrame([(1, "a", 7), (3, "a", 1)], ddl)
    out = new_run_dir(spark, "test")
    got = changes.load_changes({"ratings": target}, {"ratings": staged}, out).collect()
    assert [tuple(r) for r in got] == [("ratings", 1, 1, 1, 1)]
    assert Counter(tuple(r) for r in spark.read.parquet(f"{out}/lost_ratings").collect()) == {(1, "b", 6): 2}


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    ddl = "k int, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (2, "x", None)], ddl)
    after = spark.createDataFrame([(1, None, "x"), (2, "x", None), (2, "x", None)], ddl)
    assert {r.k: r.state for r in changes.record_changes(before, after, ["k"]).collect()} == {1: "changed", 2: "unchanged"}
