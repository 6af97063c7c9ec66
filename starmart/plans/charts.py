"""Each genre's best-rated titles as an SQL function that users call with their own settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_ratio, merge_exact_sums, split_tags, strip_whitespace
from starmart.operators.metrics import group_rating_summary
from starmart.plans.star import StarSchema

VIEW = "genre_title_ratings"
FUNCTION = "genre_charts"


def genre_titles(star: StarSchema) -> DataFrame:
    """``genre``, ``title``, ``avg_rating`` (unrounded) and ``total_ratings``.

    A rating counts once for each distinct genre of its movie. Movies that share a
    title count as one. Ratings are reduced to one row a movie first.
    """
    rated = group_rating_summary(star.fact_user_rating, "movie_sk", "rating").join(star.dim_movie, "movie_sk")
    genres = F.array_distinct(F.transform(split_tags(F.col("genres"), "|"), strip_whitespace))
    groups = rated.select("title", F.explode(genres).alias("genre"), "_rows", "_sum", "_cnt").groupBy("genre", "title")
    mean = exact_ratio(merge_exact_sums("_sum"), F.sum("_cnt"))
    return groups.agg(mean.alias("avg_rating"), F.sum("_rows").alias("total_ratings"))


def register_genre_charts(star: StarSchema) -> None:
    """Make ``genre_charts(k, n)`` callable in SQL: the ``k`` best-rated titles of each genre with more than ``n`` ratings.

    Both have defaults (10 and 50) and can be given by name. Ties share a rank and all stay.
    """
    spark = star.dim_movie.sparkSession
    genre_titles(star).createOrReplaceTempView(VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION}(k INT DEFAULT 10, n BIGINT DEFAULT 50)
        RETURNS TABLE(genre STRING, rank BIGINT, title STRING, avg_rating DOUBLE, total_ratings BIGINT)
        RETURN SELECT genre, rank, title, avg_rating, total_ratings
        FROM (SELECT *, CAST(rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS BIGINT) AS rank
              FROM {VIEW} WHERE total_ratings > n AND avg_rating IS NOT NULL)
        WHERE rank <= k""")
