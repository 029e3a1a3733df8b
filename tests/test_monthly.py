"""Loads that build on each other, each a start of its own."""

from collections import Counter
from datetime import date, datetime

import pytest

from shelfline.plans import lake, monthly
from shelfline.plans.datasets import DATASETS, FileSpec
from shelfline.plans.steps import RunStopped
from shelfline.sources.tables import new_run_dir

# Made-up deliveries: books in January, ratings alone in February, a rejected books file and users in March.
FILES = [
    ("landing/Books.csv/1", datetime(2026, 1, 5), "ISBN;Book-Title;Book-Author;Year-Of-Publication;Publisher;Image-URL-S;"
     "Image-URL-M;Image-URL-L\nb1;one;a;1999;N/A;;;\nb2;two;a;0;p;;;\n"),
    ("landing/Ratings/1", datetime(2026, 2, 1), "User-ID;ISBN;Book-Rating\n1;b1;5\n1;b2;6\n2;b0;7\n"),
    ("landing/Ratings/2", datetime(2026, 2, 28, 23, 59), "User-ID;ISBN;Book-Rating\n1;b1;5\n"),
    ("landing/Books.csv/2", datetime(2026, 3, 1), "ISBN;Title\nb9;nine\n"),
    ("landing/Users.csv/1", datetime(2026, 3, 2), "User-ID;Location;Age\n1;a, b, c;33\n"),
    ("landing/Ratings/3", datetime(2026, 4, 2), "User-ID;ISBN;Book-Rating\n2;b1;5\n"),
    ("landing/Other/1", datetime(2026, 5, 2), "x\n"),
]


@pytest.fixture
def start(spark, tmp_path):
    """Files, registry and the root of a lake founded on one book and two ratings."""
    files = spark.createDataFrame([(path, len(body), at, body) for path, at, body in FILES],
                                  "path string, length long, modified_at timestamp_ntz, body string")
    names = {"Books.csv": "books", "Users.csv": "users", "Ratings": "ratings"}
    registry = [FileSpec(n, d, ";", DATASETS[d].header, DATASETS[d].key, DATASETS[d].parent) for n, d in names.items()]
    old = {"books": [("b0", "zero", "a", 1990, "p", None, None, None)], "users": [],
           "ratings": [(1, "b7", 1), (3, "b0", 2)]}
    for name, rows in old.items():
        spark.createDataFrame(rows, monthly.WAREHOUSE_DDL[name]).write.parquet(f"{tmp_path}/{name}")
    root = new_run_dir(spark, "test")
    monthly.found_lake(spark, root, {name: f"{tmp_path}/{name}" for name in old})
    return files, registry, root


def test_each_month_builds_on_the_stored_state(spark, start):
    files, registry, root = start
    months = monthly.delivery_months(files, registry)
    assert months == [date(2026, m, 1) for m in (1, 2, 3, 4)]
    counts = [{r.table_name: r.row_count for r in
               monthly.run_month(spark.newSession(), files, registry, root, month).collect()} for month in months]
    # b1 is the only processed book from January on; March's rejected file leaves none for April's rating.
    assert counts == [{"books": 2, "users": 0, "ratings": 2}, {"books": 2, "users": 0, "ratings": 3},
                      {"books": 2, "users": 1, "ratings": 3}, {"books": 2, "users": 1, "ratings": 3}]
    again = monthly.run_month(spark, files, registry, root, months[1])
    assert {r.table_name: r.row_count for r in again.collect()} == counts[-1]


def test_a_stopped_month_is_completed(spark, start):
    files, registry, root = start
    january = monthly.delivery_months(files, registry)[0]
    for step in ("clean:books", "upsert:books"):
        with pytest.raises(RunStopped):
            lake.load_landing_files(spark, files.where("modified_at < '2026-02-01'"), registry, root,
                                    monthly.lasting_warehouse(spark, root), "2026-01", stop_after=step)
    monthly.run_month(spark, files, registry, root, january)
    books = monthly.lasting_warehouse(spark, root).read("books")
    assert Counter(r.isbn for r in books.collect()) == {"b0": 1, "b1": 1}
