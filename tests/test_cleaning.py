from pyspark.sql import functions as F

from shelfline.functions.rules import lenient_int, null_outside, replace_text, split_parts, strict_int
from shelfline.plans import cleaning


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_year_rules(spark):
    values = ["0", "-5", "1999", "1999.0", "2005", "2006", "soon", "", None, " 2001 ", "99999999999"]
    df = _one_col(spark, values).select(lenient_int("v").alias("y"))
    kept = [r.y for r in df.where(cleaning.keeps_book(F.col("y"))).collect()]
    assert kept == [-5, 1999, 1999, 2005, 2001]


def test_age_rules(spark):
    values = ["4", "4.9", "5", "33.0", "90", "90.9", "91", "old", "", None, " 33.0 "]
    got = [r.a for r in _one_col(spark, values).select(null_outside(lenient_int("v"), 5, 90).alias("a")).collect()]
    assert got == [None, None, 5, 33, 90, 90, None, None, None, None, 33]


def test_strict_int(spark):
    values = ["8", " 8", "8.0", "", None, "-1", "11", "x", "99999999999"]
    got = [r.i for r in _one_col(spark, values).select(strict_int("v").alias("i")).collect()]
    assert got == [8, 8, None, None, None, -1, 11, None, None]


def test_publisher_replacement(spark):
    values = ["N/A", "N/A Press N/A", "n/a", "A &amp; B", None]
    got = [r.p for r in _one_col(spark, values).select(replace_text("v", "N/A", "other").alias("p")).collect()]
    assert got == ["other", "other Press other", "n/a", "A &amp; B", None]


def test_location_parts(spark):
    values = ["a, b, c", "a, b", "a,b,c,d", "a,,", "", None]
    df = _one_col(spark, values)
    raw = [tuple(r) for r in df.select(*split_parts("v", ",", 3)).collect()]
    assert raw == [("a", " b", " c"), ("a", " b", None), ("a", "b", "c"), ("a", "", ""),
                   ("", None, None), (None, None, None)]
    trimmed = [tuple(r) for r in df.select(*split_parts("v", ",", 3, trim=True)).collect()]
    assert trimmed[0] == ("a", "b", "c")


def test_ratings_semi_join_exact(spark):
    # Made-up keys: exact text match, duplicates kept, NULLs never match.
    ratings = spark.createDataFrame(
        [(k, "1", "5") for k in ["01X", "01X", "01x", "1X", "02", "99", None]],
        "isbn string, user_id string, rating string")
    books = spark.createDataFrame([(k,) for k in ["01X", "01X", "02", None]], "isbn string")
    got = sorted(r.isbn for r in cleaning.clean_ratings(ratings, books).collect())
    assert got == ["01X", "01X", "02"]
    assert cleaning.clean_ratings(ratings, books.limit(0)).count() == 0


def test_cleaning_plans_have_no_python_and_books_no_shuffle(spark, small):
    from shelfline.plans.snapshot import Snapshot
    snap = Snapshot(spark, small)
    books_plan = snap.kept_books()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in books_plan
    ratings_plan = snap.kept_ratings()._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in ratings_plan
    for plan in (books_plan, ratings_plan):
        assert "Python" not in plan


def test_salted_joins_equal_plain_joins(spark):
    """Made-up rows where one key holds a third of the child: salting changes nothing
    in the result, only the partitioning."""
    from shelfline.operators.keys import drop_referenced, keep_referenced
    from shelfline.operators.skew import hot_keys
    child = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string"))).alias("isbn"),
        (F.col("id") % 5).alias("v"))
    parent = spark.createDataFrame([("HOT",), ("k1",), ("k2",), ("k2",), (None,)], "isbn string")
    hot = hot_keys(child, "isbn", share=0.01)
    assert "HOT" in hot
    for op in (keep_referenced, drop_referenced):
        plain = sorted(map(tuple, op(child, parent, ["isbn"]).collect()), key=str)
        salted = sorted(map(tuple, op(child, parent, ["isbn"], hot).collect()), key=str)
        assert plain == salted
