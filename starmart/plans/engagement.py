"""How users rate over time: whether they stay, and who foresaw their ratings best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import exact_mean, round_half_away, utc_date
from starmart.operators.metrics import prediction_error, scorable
from starmart.plans.recommender import STAR_RANGE
from starmart.sources.tables import RawSources


def _ratings(src: RawSources, *columns: str) -> DataFrame:
    return src.rating_history.select(*columns).union(src.additional_ratings.select(*columns))


def user_retention(src: RawSources) -> DataFrame:
    """For users grouped by the month of their first rating, the share active in each month since.

    ``cohort_month``, ``months_since``, ``cohort_users``, ``active_users`` and ``retention``, up to the
    last month with any activity. Rows are reduced to users' active months first.
    """
    rows = _ratings(src, "userId", "tstamp").where("userId IS NOT NULL AND tstamp IS NOT NULL")
    day = utc_date("tstamp", src.rating_history.schema["tstamp"].dataType)
    active = rows.select("userId", (F.year(day) * 12 + F.month(day) - 1).cast("long").alias("month")).distinct()
    active = active.withColumn("first", F.min("month").over(Window.partitionBy("userId")))  # a user has one row a month
    counts = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_users")).checkpoint()
    last = counts.agg(F.max("month").alias("last"))
    cohorts = counts.where("month = first").select("first", F.col("active_users").alias("cohort_users"))
    # One row a month on either side: both are bounded by the calendar.
    months = cohorts.join(F.broadcast(last), F.lit(True)).select("first", "cohort_users", F.explode(F.sequence("first", "last")).alias("month"))
    found = months.join(counts, ["first", "month"], "left").na.fill(0, ["active_users"])
    return found.select(
        F.make_date((F.floor(F.col("first") / 12)).cast("int"), (F.col("first") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_since"),
        "cohort_users",
        "active_users",
        round_half_away(F.col("active_users") / F.col("cohort_users"), 4).alias("retention"),
    )


def outcomes(src: RawSources) -> DataFrame:
    """Every scorable belief with its ``outcome``: the first valid rating that the user gave the movie later.

    Ratings of one instant count as their mean. Beliefs without an outcome are left out.
    """
    pair = ["userId", "movieId"]
    later = _ratings(src, *pair, "rating", "tstamp").where(F.col("rating").between(*STAR_RANGE))
    later = later.groupBy(*pair, F.col("tstamp").alias("rated_at")).agg(exact_mean("rating").alias("mean"))
    beliefs = scorable(src.beliefs, "systemPredictRating", "userPredictRating")
    moments = beliefs.select(*pair, "tstamp").distinct().join(later, pair).where("rated_at > tstamp")
    first = moments.groupBy(*pair, "tstamp").agg(F.min_by("mean", "rated_at").alias("outcome"))
    return beliefs.join(first, [*pair, "tstamp"])


def expectation_outcome(src: RawSources) -> DataFrame:
    """Errors of users' and the system's predictions against the ratings that users later gave; one row each."""
    scored = outcomes(src).select("userPredictRating", "systemPredictRating", "outcome").checkpoint()

    def errors(predictor: str, column: str) -> DataFrame:
        found = prediction_error(scored, column, "outcome")
        return found.select(F.lit(predictor).alias("predictor"), F.col("n").alias("observations"), "mae", "rmse", "bias", "accuracy_rate")

    return errors("user", "userPredictRating").unionByName(errors("system", "systemPredictRating"))
