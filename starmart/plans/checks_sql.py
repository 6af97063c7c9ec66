"""Expected-result SQL (DuckDB dialect) for the quality checks, used to test the Spark plans.

Each statement is the star-schema prefix followed by the check in its plain
SQL form. ``COUNT(*) FILTER`` stands for conditional counts (it is 0, not
NULL, on empty input), and ``NOT IN`` keeps SQL's three-valued logic.
"""

from starmart.plans.gold_sql import rows_by_month
from starmart.plans.star_sql import STAR_SCHEMA_CTES, UTC_DATE


def _dup(table: str, keys: str, label: str) -> str:
    return STAR_SCHEMA_CTES + f"""
SELECT '{label}' AS check_type, COUNT(*) AS issues
FROM (SELECT {keys} FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1) AS g
"""


def _nulls(table: str, cols: dict, label: str) -> str:
    counts = ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {out}" for out, c in cols.items())
    return STAR_SCHEMA_CTES + f"SELECT '{label}' AS check_type, {counts} FROM {table}"


def _range(table: str, col: str, lo: float, hi: float, label: str) -> str:
    return STAR_SCHEMA_CTES + f"""
SELECT '{label}' AS check_type, COUNT(*) FILTER (WHERE {col} < {lo} OR {col} > {hi}) AS issues FROM {table}
"""


def _coverage(key: str, dim: str, prefix: str, fact_name: str, dim_name: str) -> str:
    parts = [
        f"SELECT '{prefix}{tag}' AS check_type, (SELECT COUNT(DISTINCT {key}) FROM {fact}) AS {fact_name}, "
        f"(SELECT COUNT(*) FROM {dim}) AS {dim_name}"
        for tag, fact in (("rating", "fact_user_rating"), ("belief", "fact_belief"), ("recommendation", "fact_recommendation"))
    ]
    return STAR_SCHEMA_CTES + "\nUNION ALL\n".join(parts)


def _orphans(key: str, dim: str, name: str) -> str:
    return STAR_SCHEMA_CTES + f"""
SELECT COUNT(*) AS {name} FROM fact_user_rating WHERE {key} NOT IN (SELECT {key} FROM {dim})
"""


FK = {"null_user_sk": "user_sk", "null_movie_sk": "movie_sk", "null_date_sk": "date_sk"}

MOVIE_DUPLICATE_IDS = _dup("dim_movie", "movieId", "A_DUPLICATED_movieId")
MOVIE_DUPLICATE_KEYS = _dup("dim_movie", "movie_sk", "B_DUPLICATED_movie_sk")
MOVIE_NULLS = _nulls("dim_movie", {"null_movieId": "movieId", "null_movie_sk": "movie_sk", "null_title": "title"}, "C_NULL_CHECK")
MOVIE_PARITY = STAR_SCHEMA_CTES + """
SELECT 'D_COUNT_COMPARISON' AS check_type, (SELECT COUNT(DISTINCT movieId) FROM movies) AS raw_distinct,
       (SELECT COUNT(*) FROM dim_movie) AS dim_count
"""
USER_DUPLICATE_IDS = _dup("dim_user", "userId", "A_DUPLICATED_userId")
USER_DUPLICATE_KEYS = _dup("dim_user", "user_sk", "B_DUPLICATED_user_sk")
USER_NULLS = _nulls("dim_user", {"null_userId": "userId", "null_user_sk": "user_sk"}, "C_NULL_CHECK")
USER_PARITY = STAR_SCHEMA_CTES + """
SELECT 'D_COUNT_COMPARISON' AS check_type,
       (SELECT COUNT(DISTINCT userId) FROM (SELECT userId FROM rating_history UNION ALL SELECT userId FROM additional_ratings
          UNION ALL SELECT userId FROM beliefs UNION ALL SELECT userId FROM recommendations) AS ids) AS raw_distinct,
       (SELECT COUNT(*) FROM dim_user) AS dim_count
"""
DATE_DUPLICATE_DATES = _dup("dim_date", "full_date", "A_DUPLICATED_full_date")
DATE_DUPLICATE_KEYS = _dup("dim_date", "date_sk", "B_DUPLICATED_date_sk")
DATE_NULLS = _nulls("dim_date", {"null_date_sk": "date_sk", "null_full_date": "full_date"}, "C_NULL_CHECK")
DATE_PARITY = STAR_SCHEMA_CTES + f"""
SELECT 'D_COUNT_COMPARISON' AS check_type,
       (SELECT COUNT(DISTINCT d) FROM (
          SELECT {UTC_DATE} AS d FROM rating_history UNION ALL SELECT {UTC_DATE} FROM additional_ratings
          UNION ALL SELECT {UTC_DATE} FROM beliefs UNION ALL SELECT {UTC_DATE} FROM recommendations
          UNION ALL SELECT {UTC_DATE} FROM elicitation_set) AS x) AS raw_distinct_dates,
       (SELECT COUNT(*) FROM dim_date) AS dim_count
"""

RATING_NULL_KEYS = _nulls("fact_user_rating", FK, "A_NULL_FOREIGN_KEYS")
RATING_LOOSE_RANGE = _range("fact_user_rating", "rating", 0, 5, "B_INVALID_RATING_RANGE")
RATING_SOURCES = STAR_SCHEMA_CTES + """
SELECT 'C_INVALID_SOURCE' AS check_type, rating_source, COUNT(*) AS qtd FROM fact_user_rating GROUP BY rating_source
ORDER BY rating_source NULLS FIRST
"""
RATING_PARITY = STAR_SCHEMA_CTES + """
SELECT 'D_COUNT_COMPARISON' AS check_type,
       (SELECT COUNT(*) FROM rating_history) + (SELECT COUNT(*) FROM additional_ratings) AS raw_count,
       (SELECT COUNT(*) FROM fact_user_rating) AS fact_count
"""
RATING_DUPLICATE_GRAIN = _dup("fact_user_rating", "user_sk, movie_sk, rating_timestamp", "E_DUPLICATED_GRAIN")

BELIEF_NULL_KEYS = _nulls("fact_belief", FK, "A_NULL_FOREIGN_KEYS")
BELIEF_NULL_MEASURES = _nulls(
    "fact_belief",
    {"null_user_predict_rating": "user_predict_rating", "null_system_predict_rating": "system_predict_rating"},
    "B_NULL_MEASURES",
)
BELIEF_SEEN_VALUES = STAR_SCHEMA_CTES + """
SELECT 'C_IS_SEEN_VALUES' AS check_type, is_seen, COUNT(*) AS qtd FROM fact_belief GROUP BY is_seen
ORDER BY is_seen NULLS FIRST
"""
BELIEF_CERTAINTY_VALUES = STAR_SCHEMA_CTES + """
SELECT 'D_USER_CERTAINTY_VALUES' AS check_type, user_certainty, COUNT(*) AS qtd FROM fact_belief GROUP BY user_certainty
ORDER BY user_certainty NULLS FIRST
"""
BELIEF_PARITY = STAR_SCHEMA_CTES + """
SELECT 'E_COUNT_COMPARISON' AS check_type, (SELECT COUNT(*) FROM beliefs) AS raw_count,
       (SELECT COUNT(*) FROM fact_belief) AS fact_count
"""
BELIEF_DUPLICATE_GRAIN = _dup("fact_belief", "user_sk, movie_sk, belief_timestamp", "F_DUPLICATED_GRAIN")

RECOMMENDATION_NULL_KEYS = _nulls("fact_recommendation", FK, "A_NULL_FOREIGN_KEYS")
RECOMMENDATION_LOOSE_RANGE = _range("fact_recommendation", "predicted_rating", 0, 5, "B_INVALID_PREDICTED_RATING")
RECOMMENDATION_PARITY = STAR_SCHEMA_CTES + """
SELECT 'C_COUNT_COMPARISON' AS check_type, (SELECT COUNT(*) FROM recommendations) AS raw_count,
       (SELECT COUNT(*) FROM fact_recommendation) AS fact_count
"""
RECOMMENDATION_DUPLICATE_GRAIN = _dup(
    "fact_recommendation", "user_sk, movie_sk, recommendation_timestamp", "D_DUPLICATED_GRAIN"
)

USER_COVERAGE = _coverage("user_sk", "dim_user", "user_coverage_", "fact_users", "dim_users")
MOVIE_COVERAGE = _coverage("movie_sk", "dim_movie", "movie_coverage_", "fact_movies", "dim_movies")
DATE_COVERAGE = _coverage("date_sk", "dim_date", "date_coverage_", "fact_dates", "dim_dates")

ORPHAN_USERS = _orphans("user_sk", "dim_user", "orphan_users")
ORPHAN_MOVIES = _orphans("movie_sk", "dim_movie", "orphan_movies")
ORPHAN_DATES = _orphans("date_sk", "dim_date", "orphan_dates")

RATING_STAR_RANGE = STAR_SCHEMA_CTES + """
SELECT 'RATING_RANGE_CHECK' AS check_type, COUNT(*) FILTER (WHERE rating < 0.5 OR rating > 5) AS issues FROM fact_user_rating
"""
RATING_BAD_VALUES = STAR_SCHEMA_CTES + """
SELECT rating, COUNT(*) AS qtd FROM fact_user_rating WHERE rating < 0 OR rating > 5 GROUP BY rating ORDER BY rating
"""
BELIEF_RULES = STAR_SCHEMA_CTES + """
SELECT 'USER_PREDICT_RANGE' AS check_type,
       COUNT(*) FILTER (WHERE user_predict_rating < 0.5 OR user_predict_rating > 5) AS issues FROM fact_belief
UNION ALL
SELECT 'SYSTEM_PREDICT_RANGE', COUNT(*) FILTER (WHERE system_predict_rating < 0.5 OR system_predict_rating > 5) FROM fact_belief
UNION ALL
SELECT 'IS_SEEN_INVALID', COUNT(*) FILTER (WHERE is_seen NOT IN (-1, 0, 1)) FROM fact_belief
"""
RECOMMENDATION_STAR_RANGE = STAR_SCHEMA_CTES + """
SELECT 'RECOMMENDATION_RANGE_CHECK' AS check_type,
       COUNT(*) FILTER (WHERE predicted_rating < 0.5 OR predicted_rating > 5) AS issues FROM fact_recommendation
"""

BELIEF_PREDICTION_PAIRS = STAR_SCHEMA_CTES + """
SELECT round(user_predict_rating * 10) / 10 + 0.0 AS user_prediction,
       round(system_predict_rating * 10) / 10 + 0.0 AS system_prediction,
       COUNT(*) AS qtd
FROM fact_belief
GROUP BY 1, 2
ORDER BY qtd DESC, user_prediction NULLS FIRST, system_prediction NULLS FIRST
LIMIT 20
"""
RECOMMENDATION_PREDICTION_BUCKETS = STAR_SCHEMA_CTES + """
SELECT round(predicted_rating * 10) / 10 + 0.0 AS predicted_rating, COUNT(*) AS qtd
FROM fact_recommendation
GROUP BY round(fact_recommendation.predicted_rating * 10) / 10 + 0.0
ORDER BY 1 NULLS FIRST
"""
MONTHLY_RECOMMENDATION_ROWS = rows_by_month("fact_recommendation", "total_recommendations")
