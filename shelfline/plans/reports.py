"""Reports over the cleaned lake: rating summaries, rankings, latest rows, audits.

Aggregations pre-aggregate on the map side before any join, so the heavy rater and
the books popular everywhere reduce to one row per map task before they meet a
shuffle or a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.keys import batch_day, isbn_normal_form
from shelfline.operators.keys import distinct_keys, drop_referenced, key_violations, keep_referenced
from shelfline.operators.latest import latest_rows
from shelfline.operators.skew import salted_join
from shelfline.plans import cleaning
from shelfline.plans.cleaning import is_explicit
from shelfline.plans.datasets import load_registry
from shelfline.plans.snapshot import DELIVERY, Snapshot
from shelfline.sources.tables import new_run_dir

TOP_BOOKS = 20
HEAVY_SHARE = 0.01


# ---------------------------------------------------------------- rating summaries

def book_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per ISBN: all ratings, implicit zeros, explicit 1..10 scores and their mean."""
    explicit = is_explicit("rating")
    return ratings.groupBy("isbn").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(F.col("rating") == 0, 1)).alias("implicit"),
        F.count(F.when(explicit, 1)).alias("explicit"),
        F.avg(F.when(explicit, F.col("rating"))).alias("mean_explicit"),
    )


def kept_book_summary(snap: Snapshot) -> DataFrame:
    """:func:`book_rating_summary` of the ratings that cleaning keeps. Ratings are reduced to one row
    per ISBN before they meet the books, so popular books need no salting."""
    ratings = cleaning.type_ratings(snap.table("rating_rows").where(F.col("isbn").isNotNull()))
    return keep_referenced(book_rating_summary(ratings), snap.kept_books(), ["isbn"])


def top_rated_books(summary: DataFrame, book_rows: DataFrame, k: int = TOP_BOOKS) -> DataFrame:
    """The ``k`` books of ``summary`` with most explicit ratings (ties by ISBN), with their latest title.

    The ranking is a top-k (each task keeps its best ``k``), never a global sort. Titles are looked
    up only for the ``k`` winners.
    """
    counts = summary.where(F.col("explicit") > 0).select(
        "isbn", F.col("explicit").alias("explicit_ratings"), F.col("mean_explicit").alias("mean_rating"))
    top = counts.orderBy(F.desc("explicit_ratings"), F.asc("isbn")).limit(k)
    # The winners are at most k rows, so broadcasting them is bounded by k.
    top_b = F.broadcast(top.select("isbn"))
    titles = latest_books(book_rows.join(top_b, "isbn", "left_semi")).select("isbn", "title")
    ranked = top.join(F.broadcast(titles), "isbn", "left")
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("book_rank"),
        "isbn", "explicit_ratings", "mean_rating", "title")


def _rank_window():
    from pyspark.sql import Window
    # Runs over the k ranked rows only.
    return Window.orderBy(F.desc("explicit_ratings"), F.asc("isbn"))


def country_rating_summary(ratings: DataFrame, users_latest: DataFrame) -> DataFrame:
    """Per rater country (from the rater's latest user row, case-folded): distinct raters,
    ratings and mean explicit score. Ratings are first reduced to one row per rater,
    so the join is between two tables keyed by user id, free of rater skew."""
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(is_explicit("rating"), F.col("rating"))).alias("explicit_sum"),
        F.count(F.when(is_explicit("rating"), 1)).alias("explicit_n"))
    country = F.lower(F.regexp_replace("country", r"^\s+|\s+$", ""))
    homes = users_latest.select("user_id", F.when(country != "", country).alias("country"))
    joined = per_user.join(homes, "user_id", "left")
    return joined.groupBy("country").agg(
        F.count("user_id").alias("raters"),
        F.sum("n").alias("ratings"),
        (F.sum("explicit_sum") / F.sum("explicit_n")).alias("mean_explicit"))


def heavy_raters(ratings: DataFrame, work: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Raters holding at least ``share`` of all rows, with their exact share.

    One pass over the ratings: a partial aggregation to one row per rater (the NULL
    rater included, for the total), written to ``work``; the total and the filter
    then read that much smaller table.
    """
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{work}/rater_counts")
    counts = ratings.sparkSession.read.parquet(f"{work}/rater_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return ratings.sparkSession.createDataFrame([], "user_id INT, share DOUBLE")
    return counts.where(F.col("user_id").isNotNull() & (F.col("n") >= F.lit(share * total))) \
        .select("user_id", (F.col("n") / F.lit(float(total))).alias("share"))


# Tasks that rows are dealt to where a task has to hold something for nearly every row. Spark
# writes to up to 200 tasks without holding rows in memory.
TASKS = 200

# ---------------------------------------------------------------- sketches

DISTINCT_RSD = 0.01
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000


def approx_distinct_isbns_per_delivery(rating_rows: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct ISBNs per delivery (1% relative std. error)."""
    return rating_rows.groupBy(*DELIVERY).agg(
        F.approx_count_distinct("isbn", DISTINCT_RSD).cast("double").alias("estimate"))


def approx_age_quantiles(users: DataFrame) -> DataFrame:
    """Greenwald-Khanna quantile estimates of non-NULL ages (rank error 1/10000)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = users.agg(F.percentile_approx("age", qs, QUANTILE_ACCURACY).alias("ages"))
    return est.select(F.posexplode("ages").alias("i", "age")) \
        .select(qs[F.col("i")].alias("quantile"), F.col("age").cast("int").alias("age")) \
        .where(F.col("age").isNotNull())


# ---------------------------------------------------------------- latest rows

BOOK_TIEBREAK = ("title", "author", "pub_year", "publisher", "image_url_s", "image_url_m", "image_url_l")
USER_TIEBREAK = ("age", "city", "state", "country")


def latest_books(book_rows: DataFrame) -> DataFrame:
    kept = cleaning.clean_books(book_rows, DELIVERY)
    return latest_rows(kept, ["isbn"], ["landed_at", "src_file", *BOOK_TIEBREAK])


def latest_users(user_rows: DataFrame) -> DataFrame:
    users = cleaning.clean_users(user_rows, DELIVERY)
    return latest_rows(users, ["user_id"], ["landed_at", "src_file", *USER_TIEBREAK])


# ---------------------------------------------------------------- deliveries

def delivery_report(snap: Snapshot) -> DataFrame:
    """Rows delivered and rows kept by cleaning, per delivery of each dataset."""
    books = snap.table("book_rows").select(
        *DELIVERY, cleaning.keeps_book(cleaning.book_year()).alias("kept"))
    books = books.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows_in"),
                                         F.count(F.when(F.col("kept"), 1)).alias("rows_out"))
    users = snap.table("user_rows").groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows_in")) \
        .withColumn("rows_out", F.col("rows_in"))
    # Pre-aggregate ratings by delivery and ISBN, then flag ISBNs of kept books: each
    # hot ISBN meets the join once per delivery instead of once per rating.
    per_isbn = snap.table("rating_rows").groupBy(*DELIVERY, "isbn").agg(F.count(F.lit(1)).alias("n"))
    known = distinct_keys(snap.kept_books(), ["isbn"]).withColumn("known", F.lit(True))
    ratings = per_isbn.join(known, "isbn", "left").groupBy(*DELIVERY).agg(
        F.sum("n").alias("rows_in"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("rows_out"))
    parts = [books.withColumn("dataset", F.lit("books")),
             users.withColumn("dataset", F.lit("users")),
             ratings.withColumn("dataset", F.lit("ratings"))]
    cols = ["dataset", *DELIVERY, "rows_in", "rows_out"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts]) \
        .withColumn("rows_in", F.col("rows_in").cast("bigint")) \
        .withColumn("rows_out", F.col("rows_out").cast("bigint"))


def resent_files(snap: Snapshot) -> DataFrame:
    """Delivered files that arrived at two or more distinct times."""
    parts = []
    for dataset, table in (("books", "book_rows"), ("users", "user_rows"), ("ratings", "rating_rows")):
        arrivals = snap.table(table).select(*DELIVERY).distinct().groupBy("src_file").agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
        parts.append(arrivals.where(F.col("arrivals") >= 2).select(
            F.lit(dataset).alias("dataset"), "src_file", "arrivals", "first_landed", "last_landed"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_rating_lines(rating_rows: DataFrame) -> DataFrame:
    """Groups of exactly equal delivered rating rows (NULLs equal), with their size.

    Few rows are repeated, so counting holds nearly all rows of a task in memory. They are dealt
    to ``TASKS`` tasks first, as a part of a file may have tens of millions."""
    cols = ["user_id", "isbn", "rating", *DELIVERY]
    return rating_rows.select(*cols).repartition(TASKS, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def first_arrival_ratings(rating_rows: DataFrame) -> DataFrame:
    """Rows of the first arrival of each delivered ratings file; re-sends are dropped."""
    first = rating_rows.groupBy("src_file").agg(F.min("landed_at").alias("landed_at"))
    return rating_rows.join(first, list(DELIVERY), "left_semi") \
        .select("user_id", "isbn", "rating", *DELIVERY)


# ---------------------------------------------------------------- key quality

def isbn_near_misses(rating_rows: DataFrame, kept_books: DataFrame) -> DataFrame:
    """Rated ISBNs without an exact book that match a kept book after normalisation."""
    counts = rating_rows.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("ratings"))
    books = distinct_keys(kept_books, ["isbn"])
    misses = drop_referenced(counts, books, ["isbn"]).select(
        F.col("isbn").alias("raw_isbn"), "ratings", isbn_normal_form("isbn").alias("nf"))
    targets = books.select(F.col("isbn").alias("book_isbn"), isbn_normal_form("isbn").alias("nf"))
    return misses.join(targets, "nf").select("raw_isbn", "book_isbn", "ratings")


def unknown_raters(kept_ratings: DataFrame, users: DataFrame, wh_users: DataFrame) -> DataFrame:
    """Raters of kept ratings found neither in the delivered nor in the warehouse users."""
    counts = kept_ratings.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"))
    known = users.select(F.col("user_id").cast("bigint").alias("uid")) \
        .unionByName(wh_users.select(F.col("user_id").cast("bigint").alias("uid")))
    return drop_referenced(counts.withColumn("uid", F.col("user_id").cast("bigint")), known, ["uid"]) \
        .select("user_id", "ratings")


def warehouse_orphan_ratings(wh_ratings: DataFrame, wh_books: DataFrame, wh_users: DataFrame,
                             hot_isbns: list | None = None, hot_users: list | None = None) -> DataFrame:
    """Warehouse ratings whose book or rater the warehouse does not hold; hot books and
    raters of the ratings are salted across tasks."""
    books = distinct_keys(wh_books, ["isbn"]).withColumn("has_book", F.lit(True))
    users = distinct_keys(wh_users, ["user_id"]).withColumn("has_user", F.lit(True))
    flagged = salted_join(wh_ratings, books, "isbn", hot_isbns or [], "left")
    flagged = salted_join(flagged, users, "user_id", hot_users or [], "left")
    out = flagged.select("user_id", "isbn", "rating",
                         F.col("has_book").isNull().alias("no_book"),
                         F.col("has_user").isNull().alias("no_user"))
    return out.where(F.col("no_book") | F.col("no_user"))


def primary_key_audit(snap: Snapshot) -> DataFrame:
    """NULL and repeated declared keys of the warehouse tables."""
    parts = []
    for name, table in (("books", "wh_books"), ("users", "wh_users"), ("ratings", "wh_ratings")):
        key = "isbn" if name == "books" else "user_id"
        v = key_violations(snap.table(table).select(key), [key])
        parts.append(v.select(F.lit(name).alias("table_name"),
                              F.col(key).cast("string").alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def staging_key_audit(snap: Snapshot) -> DataFrame:
    """NULL and repeated registered upsert keys in the cleaned batches."""
    registry = load_registry(snap.table("dataset_specs"))
    keys = {}
    for spec in registry:
        keys.setdefault(spec.dataset, spec.key_columns)
    staged = {"books": snap.kept_books(), "users": snap.cleaned_users(), "ratings": snap.kept_ratings()}
    parts = []
    for dataset in ("books", "users", "ratings"):
        if dataset not in keys:
            continue
        key = list(keys[dataset])
        v = key_violations(staged[dataset].select(*key), key)
        value = F.concat_ws("|", *[F.col(k).cast("string") for k in key]) if len(key) > 1 \
            else F.col(key[0]).cast("string")
        parts.append(v.select(F.lit(dataset).alias("dataset"), value.alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def ratings_against_warehouse_books(snap: Snapshot) -> DataFrame:
    """Ratings checked against the warehouse books merged with this batch's books.

    An upsert by ISBN replaces rows with rows of the same ISBN, so the merged table's
    ISBNs are exactly the warehouse ISBNs plus the batch's; the check needs only that
    key set, not the merged rows.
    """
    keys = snap.table("wh_books").select("isbn").unionByName(snap.kept_books().select("isbn"))
    return cleaning.type_ratings(keep_referenced(snap.table("rating_rows"), keys, ["isbn"],
                                                 snap.hot("rating_rows", "isbn")))


# ---------------------------------------------------------------- jobs

def book_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_book_summary(Snapshot(spark, tables_dir))


def top_rated_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return top_rated_books(kept_book_summary(snap), snap.table("book_rows"))


def country_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return country_rating_summary(snap.kept_ratings(), latest_users(snap.table("user_rows")))


def heavy_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_raters(Snapshot(spark, tables_dir).kept_ratings(), new_run_dir(spark, "reports"))


def approx_distinct_isbns_per_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_isbns_per_delivery(Snapshot(spark, tables_dir).table("rating_rows"))


def approx_age_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_age_quantiles(Snapshot(spark, tables_dir).cleaned_users())


def latest_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_books(Snapshot(spark, tables_dir).table("book_rows"))


def latest_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_users(Snapshot(spark, tables_dir).table("user_rows"))


def delivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_report(Snapshot(spark, tables_dir))


def resent_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_files(Snapshot(spark, tables_dir))


def duplicate_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rating_lines(Snapshot(spark, tables_dir).table("rating_rows"))


def first_arrival_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_arrival_ratings(Snapshot(spark, tables_dir).table("rating_rows"))


def isbn_near_misses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return isbn_near_misses(snap.table("rating_rows"), snap.kept_books())


def unknown_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return unknown_raters(snap.kept_ratings(), snap.cleaned_users(), snap.table("wh_users"))


def warehouse_orphan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return warehouse_orphan_ratings(snap.table("wh_ratings"), snap.table("wh_books"), snap.table("wh_users"),
                                    snap.hot("wh_ratings", "isbn"), snap.hot("wh_ratings", "user_id"))


def primary_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_key_audit(Snapshot(spark, tables_dir))


def staging_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging_key_audit(Snapshot(spark, tables_dir))


def ratings_against_warehouse_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_against_warehouse_books(Snapshot(spark, tables_dir))


# ---------------------------------------------------------------- added reports

def publisher_rating_summary(summary: DataFrame, book_rows: DataFrame) -> DataFrame:
    """Per publisher (of each book's latest cleaned row): rated books, ratings,
    explicit ratings and their mean, from the ``summary`` of each book's ratings."""
    per_book = summary.withColumn(
        "explicit_sum", F.col("mean_explicit") * F.col("explicit"))
    books = latest_books(book_rows).select("isbn", "publisher")
    joined = per_book.join(books, "isbn", "left")
    return joined.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("rated_books"),
        F.sum("ratings").alias("ratings"),
        F.sum("explicit").alias("explicit"),
        (F.sum("explicit_sum") / F.sum("explicit")).alias("mean_explicit"))


def rater_activity(ratings: DataFrame) -> DataFrame:
    """Per rater of kept ratings: ratings, explicit and implicit counts, distinct
    books, and the first and last delivery time.

    The sketch that estimates the number of books takes kilobytes per rater. So ratings are summed
    per rater and book, and raters dealt to ``TASKS`` tasks, before any sketch is made."""
    rated = ratings.where(F.col("user_id").isNotNull()).groupBy("user_id", "isbn").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(F.when(is_explicit("rating"), 1)).alias("explicit"),
        F.count(F.when(F.col("rating") == 0, 1)).alias("implicit"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))
    return rated.repartition(TASKS, "user_id").groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in ("ratings", "explicit", "implicit")],
        F.approx_count_distinct("isbn", DISTINCT_RSD).alias("books_estimate"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))


def publisher_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = Snapshot(spark, tables_dir)
    return publisher_rating_summary(kept_book_summary(snap), snap.table("book_rows"))


def rater_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_activity(Snapshot(spark, tables_dir).kept_ratings(["landed_at"]))


def rater_history(ratings: DataFrame) -> DataFrame:
    """Per rater and batch day of kept ratings: ratings and the share that are implicit,
    to spot bulk imports (many implicit ratings on one day)."""
    day = batch_day("src_file")
    return ratings.where(F.col("user_id").isNotNull()).withColumn("batch_day", day) \
        .groupBy("user_id", "batch_day").agg(
            F.count(F.lit(1)).alias("ratings"),
            (F.count(F.when(F.col("rating") == 0, 1)) / F.count(F.lit(1))).alias("implicit_share"))


def rater_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_history(Snapshot(spark, tables_dir).kept_ratings(["src_file"]))
