import pytest
from pyspark.sql import functions as F

from shelfline.plans import reports
from shelfline.plans import reports_sql as sql
from shelfline.plans.snapshot import Snapshot
from tests.conftest import assert_same_bag, duck

CASES = [
    (reports.book_rating_summary_job, sql.BOOK_RATING_SUMMARY_SQL,
     ["isbn", "ratings", "implicit", "explicit", "mean_explicit"]),
    (reports.top_rated_books_job, sql.TOP_RATED_BOOKS_SQL,
     ["book_rank", "isbn", "explicit_ratings", "mean_rating", "title"]),
    (reports.country_rating_summary_job, sql.COUNTRY_RATING_SUMMARY_SQL,
     ["country", "raters", "ratings", "mean_explicit"]),
    (reports.heavy_raters_job, sql.HEAVY_RATERS_SQL, ["user_id", "share"]),
    (reports.latest_books_job, sql.LATEST_BOOKS_SQL,
     ["isbn", "title", "author", "pub_year", "publisher", "image_url_s", "image_url_m",
      "image_url_l", "src_file", "landed_at"]),
    (reports.latest_users_job, sql.LATEST_USERS_SQL,
     ["user_id", "age", "city", "state", "country", "src_file", "landed_at"]),
    (reports.delivery_report_job, sql.DELIVERY_REPORT_SQL,
     ["dataset", "src_file", "landed_at", "rows_in", "rows_out"]),
    (reports.resent_files_job, sql.RESENT_FILES_SQL,
     ["dataset", "src_file", "arrivals", "first_landed", "last_landed"]),
    (reports.duplicate_rating_lines_job, sql.DUPLICATE_RATING_LINES_SQL,
     ["user_id", "isbn", "rating", "src_file", "landed_at", "copies"]),
    (reports.first_arrival_ratings_job, sql.FIRST_ARRIVAL_RATINGS_SQL,
     ["user_id", "isbn", "rating", "src_file", "landed_at"]),
    (reports.isbn_near_misses_job, sql.ISBN_NEAR_MISSES_SQL, ["raw_isbn", "book_isbn", "ratings"]),
    (reports.unknown_raters_job, sql.UNKNOWN_RATERS_SQL, ["user_id", "ratings"]),
    (reports.warehouse_orphan_ratings_job, sql.WAREHOUSE_ORPHAN_RATINGS_SQL,
     ["user_id", "isbn", "rating", "no_book", "no_user"]),
    (reports.primary_key_audit_job, sql.PRIMARY_KEY_AUDIT_SQL, ["table_name", "key_value", "row_count"]),
    (reports.staging_key_audit_job, sql.STAGING_KEY_AUDIT_SQL, ["dataset", "key_value", "row_count"]),
    (reports.ratings_against_warehouse_books_job, sql.RATINGS_AGAINST_WAREHOUSE_BOOKS_SQL,
     ["isbn", "user_id", "rating"]),
    (reports.rater_history_job, sql.RATER_HISTORY_SQL, ["user_id", "batch_day", "ratings", "implicit_share"]),
    (reports.publisher_rating_summary_job, sql.PUBLISHER_RATING_SUMMARY_SQL,
     ["publisher", "rated_books", "ratings", "explicit", "mean_explicit"]),
]


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, medium, job, query, columns):
    assert_same_bag(job(spark, medium), duck(medium, query), columns)


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, job, query, columns):
    from tests.conftest import data_dir
    odd = data_dir("odd")
    assert_same_bag(job(spark, odd), duck(odd, query), columns)


def test_distinct_estimates_within_five_percent(spark, medium):
    got = {(r.src_file, r.landed_at): r.estimate
           for r in reports.approx_distinct_isbns_per_delivery_job(spark, medium).collect()}
    exact = duck(medium, "SELECT src_file, landed_at, count(DISTINCT isbn) FROM rating_rows GROUP BY ALL")
    assert len(got) == len(exact)
    for src, landed, n in exact:
        assert abs(got[(src, landed)] - n) <= 0.05 * n


def test_age_quantiles_within_rank_error(spark, medium):
    ages = sorted(r.age for r in Snapshot(spark, medium).cleaned_users().where(F.col("age").isNotNull()).collect())
    n = len(ages)
    got = reports.approx_age_quantiles_job(spark, medium).collect()
    assert [r.quantile for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in got:
        below = sum(1 for a in ages if a < r.age)
        at_or_below = sum(1 for a in ages if a <= r.age)
        assert below <= r.quantile * n + n / 100
        assert at_or_below >= r.quantile * n - n / 100


def test_heavy_raters_share_bounds(spark):
    # Made-up ratings: one rater with half the rows, one just under one percent.
    rows = [("b", 1, 5)] * 500 + [("b", 2, 5)] * 9 + [("b", i, 5) for i in range(3, 494)]
    df = spark.createDataFrame(rows, "isbn string, user_id int, rating int")
    from shelfline.sources.tables import new_run_dir
    got = {r.user_id: r.share for r in reports.heavy_raters(df, new_run_dir(spark, "test")).collect()}
    assert set(got) == {1}
    assert abs(got[1] - 0.5) < 1e-9


def test_latest_rows_is_aggregate_not_window(spark, small):
    plan = reports.latest_users_job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_rater_activity(spark, medium):
    got = {r.user_id: r for r in reports.rater_activity_job(spark, medium).collect()}
    from shelfline.plans.reports_sql import CLEAN_RATINGS, KEPT_BOOKS
    exact = duck(medium, f"""WITH {KEPT_BOOKS}, {CLEAN_RATINGS}
        SELECT user_id, count(*), count(*) FILTER (WHERE rating BETWEEN 1 AND 10),
               count(*) FILTER (WHERE rating = 0), count(DISTINCT isbn), min(landed_at), max(landed_at)
        FROM clean_ratings WHERE user_id IS NOT NULL GROUP BY user_id""")
    assert len(got) == len(exact)
    for uid, n, ex, im, books, first, last in exact:
        r = got[uid]
        assert (r.ratings, r.explicit, r.implicit, r.first_landed, r.last_landed) == (n, ex, im, first, last)
        assert abs(r.books_estimate - books) <= max(1, 0.05 * books)


def test_raters_are_dealt_to_tasks_before_sketches_are_made(spark):
    # Made-up ratings: raters 0 to 9 rate three books each, all of them twice.
    rows = spark.range(60).select((F.col("id") % 10).alias("user_id"), (F.col("id") % 30).cast("string").alias("isbn"),
                                  (F.col("id") % 2).alias("rating"), F.lit("2026-01-01").alias("landed_at"))
    found = reports.rater_activity(rows)
    assert sorted((r.user_id, r.ratings, r.explicit, r.implicit, r.books_estimate) for r in found.collect()) == \
        [(u, 6, 6 * (u % 2), 6 - 6 * (u % 2), 3) for u in range(10)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_rating_lines_are_dealt_to_tasks_before_they_are_counted(spark):
    rows = spark.range(300).select(*[(F.col("id") % 299).cast("string").alias(c) for c in ("user_id", "isbn", "rating", "src_file", "landed_at")])
    found = reports.duplicate_rating_lines(rows)
    assert [(r.isbn, r.copies) for r in found.collect()] == [("0", 2)]
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_summary_scans_only_needed_columns(spark, small):
    df = reports.book_rating_summary_job(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<isbn:string,rating:string>" in plan
    assert "PushedFilters: [IsNotNull(isbn)]" in plan
