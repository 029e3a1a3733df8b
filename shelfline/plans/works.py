"""Works instead of ISBNs: a work's editions and misspelled ISBNs, with all ratings given to any of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import isbn_normal_form
from shelfline.operators.components import connected_groups
from shelfline.plans.cleaning import is_explicit, type_ratings
from shelfline.plans.snapshot import Snapshot
from shelfline.sources.tables import new_run_dir


def _plain(text: str) -> Column:
    """Text in lower case with single spaces; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def isbn_works(books: DataFrame) -> DataFrame:
    """(isbn, work_isbn) of every ISBN of ``books``; a work is named by its least ISBN.

    ISBNs belong together if their normal forms are equal, or if a title and author are, apart from case and
    white space. Links chain. Each group is linked to its least ISBN only, so a title shared by
    very many books gives one link for each.
    """
    rows = books.where(F.col("isbn").isNotNull()).select(
        "isbn", isbn_normal_form("isbn").alias("form"), _plain("title").alias("title"), _plain("author").alias("author")).distinct()
    links = None
    for keys in (["form"], ["title", "author"]):
        known = rows.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).select(*keys, "isbn").distinct()
        least = known.groupBy(*keys).agg(F.min("isbn").alias("least"))
        own = known.join(least, keys).select("isbn", "least")
        links = own if links is None else links.unionByName(own)
    groups = connected_groups(links)
    return rows.select("isbn").distinct().join(groups, F.col("isbn") == F.col("node"), "left") \
        .select("isbn", F.coalesce("component", "isbn").alias("work_isbn"))


def rated_works(works: DataFrame, rating_rows: DataFrame) -> DataFrame:
    """Ratings per work of :func:`isbn_works`, also those whose ISBN is spelled differently.

    Ratings are counted per ISBN and then per normal form before they meet the works, so popular books
    cost one row each."""
    typed = type_ratings(rating_rows.where(F.col("isbn").isNotNull()))
    scored = is_explicit("rating")
    counts = typed.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(scored).alias("explicit"), F.sum(F.when(scored, F.col("rating"))).alias("score"))
    counts = counts.groupBy(isbn_normal_form("isbn").alias("form")).agg(*[F.sum(c).alias(c) for c in ("ratings", "explicit", "score")])
    forms = works.groupBy(isbn_normal_form("isbn").alias("form")).agg(F.min("work_isbn").alias("work_isbn"), F.count(F.lit(1)).alias("isbns"))
    return forms.join(counts, "form", "left").groupBy("work_isbn").agg(
        F.sum("isbns").alias("isbns"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        F.coalesce(F.sum("explicit"), F.lit(0)).alias("explicit"), (F.sum("score") / F.sum("explicit")).alias("mean_explicit"))


def rated_works_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of every work among the kept books. Each ISBN's work is written beside the result."""
    snap, out = Snapshot(spark, tables_dir), new_run_dir(spark, "works")
    isbn_works(snap.kept_books()).write.parquet(out)
    return rated_works(spark.read.parquet(out), snap.table("rating_rows"))
