"""Delivered-file parsing, zone manifests and the lake run, checked against a
brute-force parse of the same bodies with Python's csv module."""

import csv
import io
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfline.plans import cleaning, lake
from shelfline.plans.datasets import DATASETS, load_registry
from shelfline.sources import zones
from shelfline.sources.tables import new_run_dir
from shelfline.sources.zones_sql import MANIFEST_PENDING_SQL, STALE_WORKING_FILES_SQL
from tests.conftest import assert_same_bag, data_dir, duck


def brute_records(body, sep):
    rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=sep, quotechar='"',
                                  quoting=csv.QUOTE_NOTNULL) if r]
    return rows[0], rows[1:]


def brute_scan(spark, tables_dir, dataset):
    """Every delivered file of ``dataset`` parsed with the csv module, bound by header."""
    reg = {s.file_name: s for s in load_registry(spark.read.parquet(f"{tables_dir}/dataset_specs.parquet"))}
    d = DATASETS[dataset]
    out = []
    for f in spark.read.parquet(f"{tables_dir}/landing_files.parquet").collect():
        parts = f.path.split("/")
        if parts[0] != "landing" or len(parts) < 3:
            continue
        spec = reg.get(parts[1])
        if spec is None or spec.dataset != dataset or f.length == 0 or parts[-1][:1] in ("_", "."):
            continue
        header, recs = brute_records(f.body, spec.sep)
        lowered = [h.lower() if h is not None else None for h in header]
        if sorted(x or "" for x in lowered) != sorted(h.lower() for h in d.header):
            continue
        for rec in recs:
            row = [f.path]
            for h in d.header:
                i = lowered.index(h.lower())
                row.append(rec[i] if i < len(rec) else None)
            out.append(tuple(row))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


@pytest.mark.parametrize("dataset", ["books", "users", "ratings"])
def test_scan_matches_csv_module(spark, tables, dataset):
    reg = load_registry(spark.read.parquet(f"{tables}/dataset_specs.parquet"))
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    got = zones.scan_dataset(files, reg, dataset)
    assert_same_bag(got, brute_scan(spark, tables, dataset), ["path", *DATASETS[dataset].raw_columns])


def test_manifests_match_sql(spark, tables):
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    assert_same_bag(zones.pending_files(files), duck(tables, MANIFEST_PENDING_SQL), ["name", "file", "length"])
    assert_same_bag(zones.stale_working_files(files), duck(tables, STALE_WORKING_FILES_SQL),
                    ["name", "file", "length", "modified_at"])


def test_classify_matches_brute_force(spark, tables):
    reg_list = load_registry(spark.read.parquet(f"{tables}/dataset_specs.parquet"))
    reg = {s.file_name: s for s in reg_list}
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    want = []
    for f in files.collect():
        parts = f.path.split("/")
        if parts[0] != "landing":
            continue
        name = parts[1] if len(parts) > 1 else None
        spec = reg.get(name)
        if spec is None:
            want.append((f.path, name, None, "unknown", None))
        elif f.length == 0 or parts[-1][:1] in ("_", "."):
            want.append((f.path, name, spec.dataset, "ignored", None))
        else:
            header, recs = brute_records(f.body, spec.sep)
            ok = sorted((h or "").lower() for h in header) == sorted(h.lower() for h in spec.header)
            want.append((f.path, name, spec.dataset, "accepted" if ok else "rejected", len(recs) if ok else None))
    assert_same_bag(zones.classify(files, reg_list), want, ["path", "name", "dataset", "status", "records"])


def test_parser_edge_cases(spark):
    # Made-up delivery bodies covering the dialect's corners.
    bodies = {
        "landing/ratings.csv/a.csv": 'User-ID;ISBN;Book-Rating\r\n1;"0X;1";\r\n2;"";" 8"\r\n',
        "landing/ratings.csv/b.csv": 'isbn;user-id;book-rating\n"a\nb";3;"x""y"\n\n4x;4;4',
        "landing/ratings.csv/c.csv": 'User-ID,ISBN,Book-Rating\n1,2,3\n',
        "landing/ratings.csv/d.csv": 'User-ID;ISBN\n1;2\n',
        "landing/ratings.csv/_SUCCESS": 'User-ID;ISBN;Book-Rating\n9;9;9\n',
        "landing/ratings.csv/e.csv": 'User-ID;ISBN;Book-Rating\n5;"' + "long title " * 5000 + '";1\n',
    }
    files = spark.createDataFrame([(p, len(b), None, b) for p, b in bodies.items()],
                                  "path string, length bigint, modified_at timestamp, body string")
    reg = load_registry(spark.createDataFrame(
        [("ratings.csv", "ratings", ";", ["User-ID", "ISBN", "Book-Rating"], ["user_id"], "books")],
        "file_name string, dataset string, sep string, header array<string>, key_columns array<string>, parent string"))
    got = Counter(tuple(r) for r in zones.scan_dataset(files, reg, "ratings").collect())
    want = Counter([
        ("landing/ratings.csv/a.csv", "1", "0X;1", None),
        ("landing/ratings.csv/a.csv", "2", "", " 8"),
        ("landing/ratings.csv/b.csv", "3", "a\nb", 'x"y'),
        ("landing/ratings.csv/b.csv", "4", "4x", "4"),
        ("landing/ratings.csv/e.csv", "5", "long title " * 5000, "1"),
    ])
    assert got == want
    status = {r.path: (r.status, r.records) for r in zones.classify(files, reg).collect()}
    assert status["landing/ratings.csv/c.csv"] == ("rejected", None)
    assert status["landing/ratings.csv/d.csv"] == ("rejected", None)
    assert status["landing/ratings.csv/_SUCCESS"] == ("ignored", None)
    assert status["landing/ratings.csv/b.csv"] == ("accepted", 2)


def test_lake_run_report(spark, tables):
    reg = load_registry(spark.read.parquet(f"{tables}/dataset_specs.parquet"))
    files = spark.read.parquet(f"{tables}/landing_files.parquet")
    root = new_run_dir(spark, "test")
    run = lake.run_lake(spark, files, reg, root)
    report = {r.dataset: (r.files_delivered, r.files_rejected, r.rows_written) for r in run.report.collect()}
    classified = zones.classify(files, reg).where(F.col("status").isin("accepted", "rejected")).collect()
    raw = {d: spark.createDataFrame([r[1:] for r in brute_scan(spark, tables, d)],
                                    ", ".join(f"{c} string" for c in DATASETS[d].raw_columns))
           for d in ("books", "users", "ratings")}
    books = cleaning.clean_books(raw["books"])
    expected_rows = {"books": books.count(), "users": cleaning.clean_users(raw["users"]).count(),
                     "ratings": cleaning.clean_ratings(raw["ratings"], books).count()}
    for d in {r.dataset for r in classified}:
        delivered = sum(1 for r in classified if r.dataset == d)
        rejected = sum(1 for r in classified if r.dataset == d and r.status == "rejected")
        assert report[d] == (delivered, rejected, expected_rows[d])
    working = lake.lake_tables(spark, root).read("working").select("path").collect()
    assert sorted(p.path.replace("working/", "landing/", 1) for p in working) == \
        sorted(r.path for r in classified)


def test_landing_to_warehouse_and_rerun_agree(spark):
    from shelfline.plans.snapshot import Snapshot
    from shelfline.plans.warehouse import seeded_warehouse
    tables = data_dir("sf0.001")
    snap = Snapshot(spark, tables)
    finals = []
    for stops in ([], list(lake.STOP_POINTS)):
        root = new_run_dir(spark, "test")
        warehouse = seeded_warehouse(spark, snap, root)
        for step in stops:
            try:
                lake.run_landing_to_warehouse(spark, snap, root, warehouse, "r", stop_after=step)
            except lake.RunStopped:
                pass
        lake.run_landing_to_warehouse(spark, snap, root, warehouse, "r")
        finals.append({n: Counter(tuple(r) for r in warehouse.read(n).collect())
                       for n in ("books", "users", "ratings")})
    assert finals[0] == finals[1]


def test_inferred_types(spark):
    tables = data_dir("sf0.01")
    files, reg = lake._files_and_registry(spark, tables)
    report = {(r.dataset, r.column_name): r.inferred_type for r in zones.inference_report(files, reg).collect()}
    assert report[("ratings", "isbn")] == "string"
    assert report[("books", "title")] == "string"
