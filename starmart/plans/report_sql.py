"""Expected-result SQL (DuckDB dialect) for the quality report, built from the single checks' statements.

Each reported number is selected from its own check's statement, so the
report's fused plan is tested against the checks written one by one.
"""

from starmart.plans import checks_sql as c

_ZERO = [
    ("dq_movie_dup_id", c.MOVIE_DUPLICATE_IDS, ["issues"]),
    ("dq_movie_dup_sk", c.MOVIE_DUPLICATE_KEYS, ["issues"]),
    ("dq_movie_nulls", c.MOVIE_NULLS, ["null_movieId", "null_movie_sk", "null_title"]),
    ("dq_user_dup_id", c.USER_DUPLICATE_IDS, ["issues"]),
    ("dq_user_dup_sk", c.USER_DUPLICATE_KEYS, ["issues"]),
    ("dq_user_nulls", c.USER_NULLS, ["null_userId", "null_user_sk"]),
    ("dq_date_dup_date", c.DATE_DUPLICATE_DATES, ["issues"]),
    ("dq_date_dup_sk", c.DATE_DUPLICATE_KEYS, ["issues"]),
    ("dq_date_nulls", c.DATE_NULLS, ["null_date_sk", "null_full_date"]),
    ("dq_rating_null_fks", c.RATING_NULL_KEYS, ["null_user_sk", "null_movie_sk", "null_date_sk"]),
    ("dq_rating_range_loose", c.RATING_LOOSE_RANGE, ["issues"]),
    ("dq_rating_dup_grain", c.RATING_DUPLICATE_GRAIN, ["issues"]),
    ("dq_belief_null_fks", c.BELIEF_NULL_KEYS, ["null_user_sk", "null_movie_sk", "null_date_sk"]),
    ("dq_belief_null_measures", c.BELIEF_NULL_MEASURES, ["null_user_predict_rating", "null_system_predict_rating"]),
    ("dq_belief_dup_grain", c.BELIEF_DUPLICATE_GRAIN, ["issues"]),
    ("dq_rec_null_fks", c.RECOMMENDATION_NULL_KEYS, ["null_user_sk", "null_movie_sk", "null_date_sk"]),
    ("dq_rec_range_loose", c.RECOMMENDATION_LOOSE_RANGE, ["issues"]),
    ("dq_rec_dup_grain", c.RECOMMENDATION_DUPLICATE_GRAIN, ["issues"]),
    ("dq_orphan_users", c.ORPHAN_USERS, ["orphan_users"]),
    ("dq_orphan_movies", c.ORPHAN_MOVIES, ["orphan_movies"]),
    ("dq_orphan_dates", c.ORPHAN_DATES, ["orphan_dates"]),
    ("dq_rating_range", c.RATING_STAR_RANGE, ["issues"]),
    ("dq_rec_range", c.RECOMMENDATION_STAR_RANGE, ["issues"]),
]
_PARITY = [
    ("dq_movie_parity", c.MOVIE_PARITY, "raw_distinct", "dim_count"),
    ("dq_user_parity", c.USER_PARITY, "raw_distinct", "dim_count"),
    ("dq_date_parity", c.DATE_PARITY, "raw_distinct_dates", "dim_count"),
    ("dq_rating_parity", c.RATING_PARITY, "raw_count", "fact_count"),
    ("dq_belief_parity", c.BELIEF_PARITY, "raw_count", "fact_count"),
    ("dq_rec_parity", c.RECOMMENDATION_PARITY, "raw_count", "fact_count"),
]
_COVERAGE = [
    ("dq_user_coverage", c.USER_COVERAGE, "fact_users", "dim_users"),
    ("dq_movie_coverage", c.MOVIE_COVERAGE, "fact_movies", "dim_movies"),
    ("dq_date_coverage", c.DATE_COVERAGE, "fact_dates", "dim_dates"),
]


def _parts() -> list[str]:
    parts = []
    for check, sql, cols in _ZERO:
        for col in cols:
            parts.append(
                f"SELECT '{check}' AS check_name, '{col}' AS metric, CAST({col} AS BIGINT) AS observed, "
                f"{col} = 0 AS passed FROM ({sql}) AS t"
            )
    for check, sql, a, b in _PARITY:
        for col in (a, b):
            parts.append(
                f"SELECT '{check}', '{col}', CAST({col} AS BIGINT), {a} = {b} FROM ({sql}) AS t"
            )
    for check, sql, fact, dim in _COVERAGE:
        for col in (fact, dim):
            parts.append(
                f"SELECT '{check}', check_type || '.{col}', CAST({col} AS BIGINT), {fact} <= {dim} FROM ({sql}) AS t"
            )
    parts.append(
        f"SELECT 'dq_belief_rules', check_type || '.issues', CAST(issues AS BIGINT), issues = 0 FROM ({c.BELIEF_RULES}) AS t"
    )
    return parts


QUALITY_REPORT_FROM_SINGLE_CHECKS = "\nUNION ALL\n".join(_parts())
