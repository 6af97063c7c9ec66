"""The nine dashboard datasets (gold layer), computed from the star schema.

Rating KPIs, title rankings, genre performance, monthly volume and the
recommender's error against users' own expectations. Every function takes the
star schema and returns a lazy DataFrame with the dataset's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.rounding import round_half_away
from starmart.operators.metrics import (
    entity_kpis,
    error_by_tag,
    period_volume,
    prediction_error,
    tag_rating_performance,
    titles_over,
)
from starmart.plans.star import StarSchema

# A title needs more than this many rating rows to be ranked.
MIN_TITLE_ROWS = 50
TOP_TITLES = 10

GOLD_TABLES = (
    "user_kpis",
    "movie_kpis",
    "top_10_movies",
    "genre_performance",
    "ratings_temporal",
    "movies_50_plus",
    "recommendation_quality",
    "error_by_genre",
    "error_by_movie",
)


def user_kpis(star: StarSchema, fanout: bool = True) -> DataFrame:
    """Per-user rating KPIs, one row per user.

    With ``fanout`` the counts and deviation are those of ratings joined to
    beliefs on the user alone: every rating repeats once per belief row of its
    user (at least once). The result is computed from per-user aggregates and
    that repeat factor, never from the product itself. Without ``fanout`` the
    true counts and deviation are returned. The mean, activity span and
    distinct movie counts are the same either way.
    """
    ratings = star.fact_user_rating
    beliefs = star.fact_belief
    repeat = None
    if fanout:
        repeat = beliefs.where(F.col("user_sk").isNotNull()).groupBy("user_sk").agg(F.count(F.lit(1)).alias("_k"))
    kpis = entity_kpis(star.dim_user.select("user_sk"), ratings, "user_sk", "rating", "rating_timestamp", repeat)
    rated = ratings.where(F.col("user_sk").isNotNull()).groupBy("user_sk").agg(
        F.count_distinct("movie_sk").alias("total_movies_rated")
    )
    seen = beliefs.where(F.col("user_sk").isNotNull() & (F.col("is_seen") == 1)).groupBy("user_sk").agg(
        F.count_distinct("movie_sk").alias("total_movies_seen")
    )
    return user_columns(kpis, rated, seen)


def user_columns(kpis: DataFrame, rated: DataFrame, seen: DataFrame) -> DataFrame:
    return kpis.join(rated, "user_sk", "left").join(seen, "user_sk", "left").select(
        "user_sk",
        F.col("total").alias("total_ratings"),
        F.col("mean").alias("avg_rating"),
        F.col("mean_round").alias("avg_rating_round"),
        F.col("std").alias("std_rating"),
        F.col("first_ts").alias("first_activity"),
        F.col("last_ts").alias("last_activity"),
        F.coalesce("total_movies_rated", F.lit(0)).cast("long").alias("total_movies_rated"),
        F.coalesce("total_movies_seen", F.lit(0)).cast("long").alias("total_movies_seen"),
    )


def movie_kpis(star: StarSchema) -> DataFrame:
    """Per-movie rating KPIs for every catalog row; unrated movies get 0 and NULLs."""
    kpis = entity_kpis(
        star.dim_movie.select("movie_sk", "title"),
        star.fact_user_rating.where(F.col("movie_sk").isNotNull()),
        "movie_sk",
        "rating",
        "rating_timestamp",
    )
    return movie_columns(kpis)


def movie_columns(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        "movie_sk",
        "title",
        F.col("total").alias("total_ratings"),
        F.col("mean").alias("avg_rating"),
        F.col("mean_round").alias("avg_rating_round"),
        F.col("std").alias("std_rating"),
        F.col("first_ts").alias("first_rating"),
        F.col("last_ts").alias("last_rating"),
    )


def _titles(star: StarSchema) -> DataFrame:
    return titles_over(star.fact_user_rating, star.dim_movie, "movie_sk", "title", "rating", MIN_TITLE_ROWS)


def top_10_movies(star: StarSchema) -> DataFrame:
    """The ten titles with the highest mean rating among titles with more than 50 rating rows."""
    return best_titles(_titles(star))


def best_titles(titles: DataFrame) -> DataFrame:
    ranked = titles.orderBy(F.col("mean").desc_nulls_last(), F.col("title").asc_nulls_first()).limit(TOP_TITLES)
    return ranked.select(
        "title",
        F.col("mean").alias("avg_rating"),
        F.col("mean_round").alias("avg_rating_round"),
        F.col("total").alias("total_ratings"),
    )


def movies_50_plus(star: StarSchema) -> DataFrame:
    """Every title with more than 50 rating rows, most rated first."""
    return most_rated_titles(_titles(star))


def most_rated_titles(titles: DataFrame) -> DataFrame:
    return titles.orderBy(F.col("total").desc(), F.col("title").asc_nulls_first()).select(
        "title",
        F.col("total").alias("total_ratings"),
        F.col("mean").alias("avg_rating"),
        F.col("mean_round").alias("avg_rating_round"),
    )


def genre_performance(star: StarSchema) -> DataFrame:
    """Mean rating, rating rows and distinct rated movies per trimmed genre."""
    return genre_columns(tag_rating_performance(star.fact_user_rating, star.dim_movie, "movie_sk", "genres", "rating"))


def genre_columns(perf: DataFrame) -> DataFrame:
    return perf.select(
        F.col("tag").alias("genre"),
        F.col("mean").alias("avg_rating"),
        F.col("total").alias("total_ratings"),
        F.col("entities").alias("total_movies"),
    )


def ratings_temporal(star: StarSchema) -> DataFrame:
    """Rating rows per calendar year and month, in time order."""
    return period_volume(star.fact_user_rating, star.dim_date, "total_ratings")


def recommendation_quality(star: StarSchema) -> DataFrame:
    """MAE, RMSE, bias and accuracy rate of the system's predictions against users' expectations."""
    return quality_columns(prediction_error(star.fact_belief, "system_predict_rating", "user_predict_rating"))


def quality_columns(errors: DataFrame) -> DataFrame:
    return errors.select(
        F.col("mae").alias("mae_global"),
        F.col("rmse").alias("rmse_global"),
        F.col("bias").alias("bias_global"),
        "accuracy_rate",
        F.col("n").alias("total_observations"),
    )


def error_by_genre(star: StarSchema) -> DataFrame:
    """Mean absolute prediction error per untrimmed genre token, worst first."""
    return genre_error_columns(error_by_tag(star.fact_belief, star.dim_movie, "movie_sk", "genres", "system_predict_rating", "user_predict_rating"))


def genre_error_columns(err: DataFrame) -> DataFrame:
    return err.orderBy(F.col("mae").desc_nulls_last(), F.col("tag").asc_nulls_first()).select(
        F.col("tag").alias("genre"), F.col("mae").alias("mae_genre"), F.col("n").alias("total_predictions")
    )


def error_by_movie(star: StarSchema) -> DataFrame:
    """Mean absolute prediction error per movie key; unknown movies form one NULL group."""
    err = prediction_error(star.fact_belief, "system_predict_rating", "user_predict_rating", by=["movie_sk"])
    return err.select("movie_sk", F.col("mae").alias("mae_movie"), F.col("n").alias("total_predictions"))


GOLD_BUILDERS = {
    "user_kpis": user_kpis,
    "movie_kpis": movie_kpis,
    "top_10_movies": top_10_movies,
    "genre_performance": genre_performance,
    "ratings_temporal": ratings_temporal,
    "movies_50_plus": movies_50_plus,
    "recommendation_quality": recommendation_quality,
    "error_by_genre": error_by_genre,
    "error_by_movie": error_by_movie,
}


def error_by_certainty(star: StarSchema) -> DataFrame:
    """MAE, RMSE, bias and accuracy rate of the system per stated user certainty (1 to 5, -1 no answer).

    Shows whether predictions are further from what users expect when users
    are unsure of their own expectation.
    """
    err = prediction_error(star.fact_belief, "system_predict_rating", "user_predict_rating", by=["user_certainty"])
    return err.orderBy(F.col("user_certainty").asc_nulls_first()).select(
        "user_certainty", "mae", "rmse", "bias", "accuracy_rate", F.col("n").alias("total_predictions")
    )


def error_by_study_month(star: StarSchema) -> DataFrame:
    """MAE, RMSE, bias and accuracy rate of the system per study month (0 to 11), in order."""
    err = prediction_error(star.fact_belief, "system_predict_rating", "user_predict_rating", by=["month_idx"])
    return err.orderBy(F.col("month_idx").asc_nulls_first()).select(
        "month_idx", "mae", "rmse", "bias", "accuracy_rate", F.col("n").alias("total_predictions")
    )


def recommendation_acceptance(star: StarSchema) -> DataFrame:
    """Per calendar month: recommendations served, and how many of them the user rated later.

    Ratings are reduced to the latest per user and movie before the join, so
    every recommendation meets one row at most.
    """
    pair = ["user_sk", "movie_sk"]
    rated = star.fact_user_rating.groupBy(*pair).agg(F.max("rating_timestamp").alias("last_rated"))
    later = star.fact_recommendation.join(rated, pair).where(F.col("last_rated") > F.col("recommendation_timestamp"))
    accepted = later.groupBy("date_sk").agg(F.count(F.lit(1)).alias("accepted"))
    served = star.fact_recommendation.groupBy("date_sk").agg(F.count(F.lit(1)).alias("served"))
    months = served.join(accepted, "date_sk", "left").join(star.dim_date, "date_sk").groupBy("year", "month")
    totals = months.agg(F.sum("served").alias("recommendations"), F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted"))
    rate = F.col("accepted") / F.col("recommendations")
    return totals.withColumn("acceptance_rate", round_half_away(rate, 4)).orderBy("year", "month")
