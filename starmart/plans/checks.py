"""Quality checks of the star schema, one function per check.

Dimension checks look for repeated ids and keys, NULLs and row counts that
disagree with the sources; fact checks look for unresolved keys, invalid
values, repeated grains and lost or added rows; integrity checks compare the
keys the facts use with the dimensions; business rules bound ratings and
predictions; sanity checks give distributions to read by eye.

Two rating ranges are in use on purpose: a loose one, 0 to 5, and the valid
star range, 0.5 to 5.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators.metrics import period_volume
from starmart.operators.quality import (
    count_parity,
    distinct_count,
    duplicate_keys,
    key_coverage,
    null_counts,
    orphan_keys,
    out_of_domain,
    out_of_range,
    range_violations,
    rounded_histogram,
    row_count,
    rule_violations,
    value_counts,
)
from starmart.plans.star import StarSchema
from starmart.sources.tables import RawSources

# Rating bounds: the loose range and the valid star range.
LOOSE_RANGE = (0.0, 5.0)
STAR_RANGE = (0.5, 5.0)
# Valid seen-status codes: unknown, not seen, seen.
SEEN_CODES = (-1, 0, 1)


# ---- dimensions -------------------------------------------------------------

def dq_movie_dup_id(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_movie, ["movieId"], "A_DUPLICATED_movieId")


def dq_movie_dup_sk(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_movie, ["movie_sk"], "B_DUPLICATED_movie_sk")


def dq_movie_nulls(star: StarSchema) -> DataFrame:
    cols = {"null_movieId": "movieId", "null_movie_sk": "movie_sk", "null_title": "title"}
    return null_counts(star.dim_movie, cols, "C_NULL_CHECK")


def dq_movie_parity(star: StarSchema, src: RawSources) -> DataFrame:
    return count_parity(
        distinct_count(src.movies, "movieId", "raw_distinct"), row_count(star.dim_movie, "dim_count"), "D_COUNT_COMPARISON"
    )


def dq_user_dup_id(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_user, ["userId"], "A_DUPLICATED_userId")


def dq_user_dup_sk(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_user, ["user_sk"], "B_DUPLICATED_user_sk")


def dq_user_nulls(star: StarSchema) -> DataFrame:
    return null_counts(star.dim_user, {"null_userId": "userId", "null_user_sk": "user_sk"}, "C_NULL_CHECK")


def source_user_ids(src: RawSources) -> DataFrame:
    """userId of every row of the four user-bearing sources."""
    frames = (src.rating_history, src.additional_ratings, src.beliefs, src.recommendations)
    return reduce(DataFrame.union, [df.select("userId") for df in frames])


def dq_user_parity(star: StarSchema, src: RawSources) -> DataFrame:
    return count_parity(
        distinct_count(source_user_ids(src), "userId", "raw_distinct"), row_count(star.dim_user, "dim_count"), "D_COUNT_COMPARISON"
    )


def dq_date_dup_date(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_date, ["full_date"], "A_DUPLICATED_full_date")


def dq_date_dup_sk(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.dim_date, ["date_sk"], "B_DUPLICATED_date_sk")


def dq_date_nulls(star: StarSchema) -> DataFrame:
    return null_counts(star.dim_date, {"null_date_sk": "date_sk", "null_full_date": "full_date"}, "C_NULL_CHECK")


def observed_dates(src: RawSources) -> DataFrame:
    """UTC date of every timestamp of the five timestamped sources, as ``full_date``."""
    frames = (src.rating_history, src.additional_ratings, src.beliefs, src.recommendations, src.elicitation_set)
    return reduce(
        DataFrame.union, [df.select(utc_date("tstamp", df.schema["tstamp"].dataType).alias("full_date")) for df in frames]
    )


def dq_date_parity(star: StarSchema, src: RawSources) -> DataFrame:
    return count_parity(
        distinct_count(observed_dates(src), "full_date", "raw_distinct_dates"),
        row_count(star.dim_date, "dim_count"),
        "D_COUNT_COMPARISON",
    )


# ---- facts ------------------------------------------------------------------

_FK = {"null_user_sk": "user_sk", "null_movie_sk": "movie_sk", "null_date_sk": "date_sk"}


def dq_rating_null_fks(star: StarSchema) -> DataFrame:
    return null_counts(star.fact_user_rating, _FK, "A_NULL_FOREIGN_KEYS")


def dq_rating_range_loose(star: StarSchema) -> DataFrame:
    return range_violations(star.fact_user_rating, "rating", *LOOSE_RANGE, label="B_INVALID_RATING_RANGE")


def dq_rating_sources(star: StarSchema) -> DataFrame:
    return value_counts(star.fact_user_rating, "rating_source", "rating_source", label="C_INVALID_SOURCE")


def dq_rating_parity(star: StarSchema, src: RawSources) -> DataFrame:
    raw = src.rating_history.select(F.lit(1).alias("_one")).union(src.additional_ratings.select(F.lit(1).alias("_one")))
    return count_parity(row_count(raw, "raw_count"), row_count(star.fact_user_rating, "fact_count"), "D_COUNT_COMPARISON")


def dq_rating_dup_grain(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.fact_user_rating, ["user_sk", "movie_sk", "rating_timestamp"], "E_DUPLICATED_GRAIN")


def dq_belief_null_fks(star: StarSchema) -> DataFrame:
    return null_counts(star.fact_belief, _FK, "A_NULL_FOREIGN_KEYS")


def dq_belief_null_measures(star: StarSchema) -> DataFrame:
    cols = {"null_user_predict_rating": "user_predict_rating", "null_system_predict_rating": "system_predict_rating"}
    return null_counts(star.fact_belief, cols, "B_NULL_MEASURES")


def dq_belief_seen_values(star: StarSchema) -> DataFrame:
    return value_counts(star.fact_belief, "is_seen", "is_seen", label="C_IS_SEEN_VALUES")


def dq_belief_certainty_values(star: StarSchema) -> DataFrame:
    return value_counts(star.fact_belief, "user_certainty", "user_certainty", label="D_USER_CERTAINTY_VALUES")


def dq_belief_parity(star: StarSchema, src: RawSources) -> DataFrame:
    return count_parity(row_count(src.beliefs, "raw_count"), row_count(star.fact_belief, "fact_count"), "E_COUNT_COMPARISON")


def dq_belief_dup_grain(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.fact_belief, ["user_sk", "movie_sk", "belief_timestamp"], "F_DUPLICATED_GRAIN")


def dq_rec_null_fks(star: StarSchema) -> DataFrame:
    return null_counts(star.fact_recommendation, _FK, "A_NULL_FOREIGN_KEYS")


def dq_rec_range_loose(star: StarSchema) -> DataFrame:
    return range_violations(star.fact_recommendation, "predicted_rating", *LOOSE_RANGE, label="B_INVALID_PREDICTED_RATING")


def dq_rec_parity(star: StarSchema, src: RawSources) -> DataFrame:
    return count_parity(
        row_count(src.recommendations, "raw_count"), row_count(star.fact_recommendation, "fact_count"), "C_COUNT_COMPARISON"
    )


def dq_rec_dup_grain(star: StarSchema) -> DataFrame:
    return duplicate_keys(star.fact_recommendation, ["user_sk", "movie_sk", "recommendation_timestamp"], "D_DUPLICATED_GRAIN")


# ---- integrity --------------------------------------------------------------

def _facts(star: StarSchema) -> dict[str, DataFrame]:
    return {"rating": star.fact_user_rating, "belief": star.fact_belief, "recommendation": star.fact_recommendation}


def dq_user_coverage(star: StarSchema) -> DataFrame:
    return key_coverage(_facts(star), star.dim_user, "user_sk", "user_coverage_", "fact_users", "dim_users")


def dq_movie_coverage(star: StarSchema) -> DataFrame:
    return key_coverage(_facts(star), star.dim_movie, "movie_sk", "movie_coverage_", "fact_movies", "dim_movies")


def dq_date_coverage(star: StarSchema) -> DataFrame:
    return key_coverage(_facts(star), star.dim_date, "date_sk", "date_coverage_", "fact_dates", "dim_dates")


def dq_orphan_users(star: StarSchema) -> DataFrame:
    return orphan_keys(star.fact_user_rating, star.dim_user, "user_sk", "orphan_users")


def dq_orphan_movies(star: StarSchema) -> DataFrame:
    return orphan_keys(star.fact_user_rating, star.dim_movie, "movie_sk", "orphan_movies")


def dq_orphan_dates(star: StarSchema) -> DataFrame:
    return orphan_keys(star.fact_user_rating, star.dim_date, "date_sk", "orphan_dates")


# ---- business rules ---------------------------------------------------------

def dq_rating_range(star: StarSchema) -> DataFrame:
    return range_violations(star.fact_user_rating, "rating", *STAR_RANGE, label="RATING_RANGE_CHECK")


def dq_rating_bad_values(star: StarSchema) -> DataFrame:
    return value_counts(
        star.fact_user_rating, "rating", "rating", where=out_of_range("rating", *LOOSE_RANGE)
    )


def belief_rules() -> dict:
    """The belief business rules, by label."""
    return {
        "USER_PREDICT_RANGE": out_of_range("user_predict_rating", *STAR_RANGE),
        "SYSTEM_PREDICT_RANGE": out_of_range("system_predict_rating", *STAR_RANGE),
        "IS_SEEN_INVALID": out_of_domain("is_seen", SEEN_CODES),
    }


def dq_belief_rules(star: StarSchema) -> DataFrame:
    return rule_violations(star.fact_belief, belief_rules())


def dq_rec_range(star: StarSchema) -> DataFrame:
    return range_violations(star.fact_recommendation, "predicted_rating", *STAR_RANGE, label="RECOMMENDATION_RANGE_CHECK")


# ---- sanity -----------------------------------------------------------------

def dq_belief_histogram(star: StarSchema) -> DataFrame:
    cols = {"user_prediction": "user_predict_rating", "system_prediction": "system_predict_rating"}
    return rounded_histogram(star.fact_belief, cols, 1, top=20)


def dq_rec_histogram(star: StarSchema) -> DataFrame:
    return rounded_histogram(star.fact_recommendation, {"predicted_rating": "predicted_rating"}, 1)


def dq_rating_monthly(star: StarSchema) -> DataFrame:
    return period_volume(star.fact_user_rating, star.dim_date, "total_ratings")


def dq_rec_monthly(star: StarSchema) -> DataFrame:
    return period_volume(star.fact_recommendation, star.dim_date, "total_recommendations")
