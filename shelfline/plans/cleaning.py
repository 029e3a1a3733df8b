"""Cleaning of delivered books, users and ratings.

Each cleaner is a narrow ``DataFrame -> DataFrame`` transform over raw text rows
(row-wise expressions only, so books and users clean without any shuffle); ratings
add one semi join against the cleaned books. ``carry`` names extra raw columns (such
as ``src_file`` and ``landed_at``) to pass through for lineage-aware reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.rules import lenient_int, null_outside, replace_text, split_parts, strict_int
from shelfline.operators.keys import keep_referenced

# Year rule: books need a year that is not 0 and lies before 2006; no lower bound.
YEAR_BEFORE = 2006
YEAR_SENTINEL = 0
# Publisher rule: every "N/A" becomes "other".
PUBLISHER_UNKNOWN = "N/A"
PUBLISHER_REPLACEMENT = "other"
# Age rule: ages outside 5..90 (inclusive) become NULL; the row stays.
AGE_LOW, AGE_HIGH = 5, 90
# Rating values that count as explicit scores; 0 is an implicit rating.
EXPLICIT_LOW, EXPLICIT_HIGH = 1, 10


def book_year(raw_year: Column | str = "pub_year") -> Column:
    return lenient_int(raw_year)


def keeps_book(year: Column) -> Column:
    """True when a book with this (already read) year survives cleaning."""
    return F.coalesce(year.isNotNull() & (year != YEAR_SENTINEL) & (year < YEAR_BEFORE),
                      F.lit(False))


def clean_books(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    year = book_year()
    return raw.select(
        "isbn", "title", "author",
        year.alias("pub_year"),
        replace_text("publisher", PUBLISHER_UNKNOWN, PUBLISHER_REPLACEMENT).alias("publisher"),
        "image_url_s", "image_url_m", "image_url_l", *carry,
    ).where(keeps_book(F.col("pub_year")))


def user_age(raw_age: Column | str = "age") -> Column:
    return null_outside(lenient_int(raw_age), AGE_LOW, AGE_HIGH)


def clean_users(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    city, state, country = split_parts("location", ",", 3, trim=True)
    return raw.select(
        strict_int("user_id").alias("user_id"),
        user_age().alias("age"),
        city.alias("city"), state.alias("state"), country.alias("country"),
        *carry,
    )


def type_ratings(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Ratings with integer ids and scores, in the order isbn, user_id, rating."""
    return raw.select("isbn", strict_int("user_id").alias("user_id"),
                      strict_int("rating").alias("rating"), *carry)


def clean_ratings(raw: DataFrame, books: DataFrame, carry: Sequence[str] = (),
                  hot_isbns: list | None = None) -> DataFrame:
    """Ratings whose ISBN equals, exactly as text, an ISBN of ``books``; ``hot_isbns``
    (books rated very often) are salted across tasks."""
    rows = raw.select("isbn", "user_id", "rating", *carry)  # whole rows are hashed to salt hot books
    return type_ratings(keep_referenced(rows, books, ["isbn"], hot_isbns), carry)


def is_explicit(rating: Column | str = "rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.between(EXPLICIT_LOW, EXPLICIT_HIGH)
