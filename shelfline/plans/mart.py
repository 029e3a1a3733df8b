"""Warehouse tables for SQL users: books, users and ratings by name, and each rating with its book and rater."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators.latest import latest_rows
from shelfline.operators.skew import hot_keys, salted_join
from shelfline.plans.datasets import WAREHOUSE_DDL
from shelfline.plans.snapshot import Snapshot
from shelfline.sources.catalog import CatalogTables
from shelfline.sources.tables import new_run_dir

SCHEMA = "ratings_mart"
JOINED = "rated_books"
BOOK_COLUMNS = ("title", "author", "pub_year", "publisher")
USER_COLUMNS = ("age", "city", "state", "country")
MART_DDL = WAREHOUSE_DDL | {
    JOINED: "user_id BIGINT, isbn STRING, rating INT, title STRING, author STRING, pub_year INT, publisher STRING, "
            "age INT, city STRING, state STRING, country STRING"}


def with_book_and_rater(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Every rating once, with its book's and its rater's columns, NULL where there is none.

    Keys may repeat: the greatest book of an ISBN counts, compared by title, author, year and
    publisher, and the greatest user of an id by age, city, state and country; NULL is lowest.
    So a rating never multiplies. Heavy raters and popular books are salted across tasks.
    """
    book = latest_rows(books.select("isbn", *BOOK_COLUMNS), ["isbn"], BOOK_COLUMNS)
    user = latest_rows(users.select("user_id", *USER_COLUMNS), ["user_id"], USER_COLUMNS)
    ratings = ratings.select("user_id", "isbn", "rating")
    joined = salted_join(ratings, book, "isbn", hot_keys(ratings, "isbn"), "left")
    joined = salted_join(joined, user, "user_id", hot_keys(ratings, "user_id"), "left")
    return joined.select("user_id", "isbn", "rating", *BOOK_COLUMNS, *USER_COLUMNS)


def publish_mart(tables: CatalogTables) -> DataFrame:
    """Replaces the joined table by one of the current books, users and ratings."""
    tables.commit(JOINED, with_book_and_rater(*(tables.read(name) for name in ("ratings", "books", "users"))))
    return tables.read(JOINED)


def ratings_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse tables and ``rated_books`` in the schema ``ratings_mart``; returns the latter."""
    snap = Snapshot(spark, tables_dir)
    tables = CatalogTables(spark, SCHEMA, new_run_dir(spark, "mart"), MART_DDL)
    for name in WAREHOUSE_DDL:
        tables.adopt(name, snap.path(f"wh_{name}"))
    return publish_mart(tables)


# Reference SQL (DuckDB) over the warehouse tables.
RATINGS_MART_SQL = """
SELECT r.user_id, r.isbn, r.rating, title, author, pub_year, publisher, age, city, state, country
FROM wh_ratings r
LEFT JOIN (SELECT * FROM wh_books QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY
             title DESC NULLS LAST, author DESC NULLS LAST, pub_year DESC NULLS LAST, publisher DESC NULLS LAST) = 1) b
  ON r.isbn = b.isbn
LEFT JOIN (SELECT * FROM wh_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
             age DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) = 1) u
  ON r.user_id = u.user_id
"""
