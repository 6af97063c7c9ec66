"""Expected-result SQL (DuckDB dialect) for the storage jobs, used to test them.

The jobs report one row per stored table with its row count; these
statements count the same tables defined in plain SQL.
"""

from starmart.plans import gold_sql, star_sql
from starmart.plans.star_sql import STAR_SCHEMA_CTES

# Storing the catalog as a table and reading it back gives the catalog unchanged.
STORED_CATALOG = "SELECT movieId, title, genres FROM movies"

STAR_SCHEMA_ROW_COUNTS = STAR_SCHEMA_CTES + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("dim_movie", "dim_user", "dim_date", "fact_user_rating", "fact_belief", "fact_recommendation")
)

_GOLD = {
    "user_kpis": gold_sql.USER_KPIS_FANOUT,
    "movie_kpis": gold_sql.MOVIE_KPIS,
    "top_10_movies": gold_sql.TOP_RATED_TITLES,
    "genre_performance": gold_sql.GENRE_PERFORMANCE,
    "ratings_temporal": gold_sql.MONTHLY_RATINGS,
    "movies_50_plus": gold_sql.MOST_RATED_TITLES,
    "recommendation_quality": gold_sql.GLOBAL_PREDICTION_ERROR,
    "error_by_genre": gold_sql.PREDICTION_ERROR_BY_GENRE,
    "error_by_movie": gold_sql.PREDICTION_ERROR_BY_MOVIE,
}

GOLD_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql}) AS t) AS row_count" for name, sql in _GOLD.items()
)

# The quality report holds one row per reported number: 67 for the checks it fuses.
QUALITY_REPORT_ROWS = 67

WAREHOUSE_ROW_COUNTS = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM ({getattr(star_sql, t.upper())}) AS t) AS row_count"
        for t in ("dim_movie", "dim_user", "dim_date", "fact_user_rating", "fact_belief", "fact_recommendation")
    ]
    + [f"SELECT 'dq_report' AS table_name, CAST({QUALITY_REPORT_ROWS} AS BIGINT) AS row_count"]
    + [f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql}) AS t) AS row_count" for name, sql in _GOLD.items()]
)
