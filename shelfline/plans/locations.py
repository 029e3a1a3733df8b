"""Missing states and countries of users, suggested by the complete locations of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.skew import hot_keys, salted_join
from shelfline.plans.reports import latest_users
from shelfline.plans.snapshot import Snapshot

PARTS = ("city", "state", "country")
MISSING = ("", "n/a")
# Every so-manieth complete location is hidden to measure suggestions.
HELD_OUT = 5


def known_parts(users: DataFrame) -> DataFrame:
    """(user_id, city, state, country) in lower case, NULL where missing."""
    return users.select("user_id", *[F.when(~F.lower(c).isin(*MISSING), F.lower(c)).alias(c) for c in PARTS])


def commonest(complete: DataFrame, given: str, wanted: str) -> DataFrame:
    """Per value of ``given``: the commonest ``wanted``, the lower of equally common ones, with support and confidence."""
    counts = complete.groupBy(given, wanted).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(given).agg(F.min(F.struct(-F.col("n"), F.col(wanted).alias("value"))).alias("top"), F.sum("n").alias("n")) \
        .select(given, F.col("top.value").alias("_value"), F.col("n").alias("_n"), (-F.col("top.col1") / F.col("n")).alias("_share"))


def _complete(users: DataFrame, complete: DataFrame, given: str, wanted: str) -> DataFrame:
    """Fills ``wanted`` by ``given``, adding its support and confidence where it was missing."""
    joined = salted_join(users, commonest(complete, given, wanted), given, hot_keys(users, given), "left")
    missing = F.col(wanted).isNull()
    return joined.select(
        *[c for c in users.columns if c != wanted], F.coalesce(wanted, "_value").alias(wanted),
        F.when(missing, F.coalesce("_n", F.lit(0))).alias(f"{wanted}_support"),
        F.when(missing, F.col("_share")).alias(f"{wanted}_confidence"))


def completed_locations(users: DataFrame, complete: DataFrame) -> DataFrame:
    """Users of :func:`known_parts` without state or country, with suggestions learned from ``complete`` ones.

    First the state is suggested by the city, then the country by the state, known or suggested. Support
    is the number of complete locations with that city or state, confidence the share of them that agree.
    """
    lacking = users.where(F.col("state").isNull() | F.col("country").isNull())
    filled = _complete(_complete(lacking, complete, "city", "state"), complete, "state", "country")
    return filled.select("user_id", "city", *[f"{c}{part}" for c in ("state", "country") for part in ("", "_support", "_confidence")])


def with_all_parts(users: DataFrame) -> DataFrame:
    return users.where(" AND ".join(f"{c} IS NOT NULL" for c in PARTS))


def suggestion_accuracy(users: DataFrame) -> DataFrame:
    """(part, hidden, suggested, right): suggestions for a fifth of the complete locations, learned from the rest.

    State and country are hidden together. ``right`` counts suggestions equal to what was hidden."""
    complete = with_all_parts(users)
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT)) == 0
    hidden = complete.where(held_out)
    found = completed_locations(hidden.withColumns({c: F.lit(None).cast("string") for c in ("state", "country")}),
                                complete.where(~held_out))
    truth = hidden.select("user_id", F.col("state").alias("true_state"), F.col("country").alias("true_country"))
    return found.join(truth, "user_id").select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("part"), F.col(c).alias("got"), F.col(f"true_{c}").alias("want")) for c in ("state", "country")
    ])).alias("s")).groupBy("s.part").agg(F.count(F.lit(1)).alias("hidden"), F.count("s.got").alias("suggested"),
                                          F.count_if(F.col("s.got") == F.col("s.want")).alias("right"))


def completed_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the latest row of every user whose state or country is missing."""
    users = known_parts(latest_users(Snapshot(spark, tables_dir).table("user_rows")))
    return completed_locations(users, with_all_parts(users))
