"""Lake run cases: partial and empty deliveries, replaced processed data, readers."""

import pytest
from pyspark.sql import functions as F

from shelfline.plans import lake
from shelfline.plans.datasets import load_registry
from shelfline.plans.steps import RunStopped
from shelfline.sources.processed import ProcessedZone
from shelfline.sources.tables import new_run_dir

SPECS_DDL = ("file_name string, dataset string, sep string, header array<string>, "
             "key_columns array<string>, parent string")
FILES_DDL = "path string, length bigint, modified_at timestamp_ntz, body string"


def _registry(spark):
    return load_registry(spark.createDataFrame([
        ("Books.csv", "books", ";", ["ISBN", "Book-Title", "Book-Author", "Year-Of-Publication", "Publisher",
                                     "Image-URL-S", "Image-URL-M", "Image-URL-L"], ["isbn"], None),
        ("Book-Ratings.csv", "ratings", ";", ["User-ID", "ISBN", "Book-Rating"], ["user_id"], "books"),
    ], SPECS_DDL))


def _files(spark, bodies):
    return spark.createDataFrame([(p, len(b.encode()), None, b) for p, b in bodies.items()], FILES_DDL)


# Made-up deliveries: two books, then ratings of one known and one unknown book.
BOOKS = ("ISBN;Book-Title;Book-Author;Year-Of-Publication;Publisher;Image-URL-S;Image-URL-M;Image-URL-L\n"
         "0001;A;X;1999;P;s;m;l\n0002;B;Y;0;P;s;m;l\n")
RATINGS = "User-ID;ISBN;Book-Rating\n1;0001;5\n2;0002;7\n3;0001;0\n"


def test_ratings_only_delivery_uses_books_processed_earlier(spark):
    registry = _registry(spark)
    root = new_run_dir(spark, "test")
    first = lake.run_lake(spark, _files(spark, {"landing/Books.csv/d1/a.csv": BOOKS}), registry, root)
    assert first.delivered == ["books"]
    second = lake.run_lake(spark, _files(spark, {"landing/Book-Ratings.csv/d2/r.csv": RATINGS}), registry, root)
    assert second.delivered == ["ratings"]
    ratings = second.processed.read("ratings", "isbn STRING, user_id INT, rating INT")
    assert sorted(map(tuple, ratings.collect())) == [("0001", 1, 5), ("0001", 3, 0)]
    # The books of the first run are still the processed books.
    assert second.processed.read("books", "isbn STRING").count() == 1


def test_ratings_without_any_books_stop_the_run(spark):
    with pytest.raises(RuntimeError):
        lake.run_lake(spark, _files(spark, {"landing/Book-Ratings.csv/d2/r.csv": RATINGS}),
                      _registry(spark), new_run_dir(spark, "test"))


def test_empty_and_unknown_deliveries_change_nothing(spark):
    registry = _registry(spark)
    files = _files(spark, {"landing/Books.csv/d1/empty.csv": "", "landing/Other.csv/x.csv": "a;b\n1;2\n",
                           "landing/Books.csv/d1/_SUCCESS": ""})
    run = lake.run_lake(spark, files, registry, new_run_dir(spark, "test"))
    assert run.delivered == []
    assert run.report.count() == 0


def test_second_processed_write_replaces_the_first(spark):
    zone = ProcessedZone(spark, new_run_dir(spark, "test"))
    zone.write("books", spark.createDataFrame([("1",)], "isbn string"))
    zone.write("books", spark.createDataFrame([("2",), ("3",)], "isbn string"))
    assert sorted(r.isbn for r in zone.read("books", "isbn STRING").collect()) == ["2", "3"]


def test_rejected_file_is_listed_and_not_parsed(spark):
    registry = _registry(spark)
    files = _files(spark, {"landing/Books.csv/d1/a.csv": BOOKS,
                           "landing/Books.csv/d1/b.csv": BOOKS.replace(";", ",")})
    root = new_run_dir(spark, "test")
    run = lake.run_lake(spark, files, registry, root)
    report = {r.dataset: (r.files_delivered, r.files_rejected, r.rows_written) for r in run.report.collect()}
    assert report == {"books": (2, 1, 1)}
    rejected = lake.lake_tables(spark, root).read("rejected").select("path").collect()
    assert [r.path for r in rejected] == ["working/Books.csv/d1/b.csv"]
    assert run.processed.read("books", "isbn STRING").where(F.col("isbn") == "0001").count() == 1


def test_restarted_run_goes_on_after_its_last_complete_step(spark, monkeypatch):
    registry, root, cleaned = _registry(spark), new_run_dir(spark, "test"), []
    write_clean = lake.write_clean
    monkeypatch.setattr(lake, "write_clean", lambda s, zone, name, *more: cleaned.append(name) or write_clean(s, zone, name, *more))
    bodies = {"landing/Books.csv/d1/a.csv": BOOKS, "landing/Book-Ratings.csv/d2/r.csv": RATINGS}

    def ratings(run_id, stop_after=None):
        run = lake.run_lake(spark, _files(spark, bodies), registry, root, stop_after, run_id)
        return sorted(tuple(r) for r in run.processed.read("ratings", "isbn STRING, user_id INT").collect())

    with pytest.raises(RunStopped):
        ratings("r", "clean:books")
    assert ratings("r") == ratings("r") == [("0001", 1), ("0001", 3)]
    assert cleaned == ["books", "ratings"]
    # Another delivery, another registry or another run starts anew.
    bodies["landing/Books.csv/d3/b.csv"] = BOOKS.replace("0001", "0002")
    assert ratings("r") == [("0001", 1), ("0001", 3), ("0002", 2)]
    registry = registry[:1]
    assert lake.run_lake(spark, _files(spark, bodies), registry, root, None, "r").delivered == ["books"]
    lake.run_lake(spark, _files(spark, bodies), registry, root, None, "s")
    assert cleaned == ["books", "ratings"] * 2 + ["books"] * 2


def test_read_zone_gives_the_file_table_shape(spark, tmp_path):
    from shelfline.sources import zones
    # Made-up zone folder: a delivery, a marker file and an unregistered name.
    root = tmp_path / "lake"
    (root / "landing" / "Book-Ratings.csv" / "d1").mkdir(parents=True)
    (root / "landing" / "Book-Ratings.csv" / "d1" / "r.csv").write_text(RATINGS)
    (root / "landing" / "Book-Ratings.csv" / "d1" / "_SUCCESS").write_text("")
    (root / "landing" / "Other").mkdir()
    (root / "landing" / "Other" / "x.txt").write_text("note\n")
    files = zones.read_zone(spark, str(root), "landing")
    assert files.columns == ["path", "length", "modified_at", "body"]
    rows = {r.path: r for r in files.collect()}
    assert set(rows) == {"landing/Book-Ratings.csv/d1/r.csv", "landing/Other/x.txt"}
    assert rows["landing/Book-Ratings.csv/d1/r.csv"].body == RATINGS
    scanned = zones.scan_dataset(files, _registry(spark), "ratings").collect()
    assert sorted((r.user_id, r.isbn, r.rating) for r in scanned) == [("1", "0001", "5"), ("2", "0002", "7"),
                                                                       ("3", "0001", "0")]
