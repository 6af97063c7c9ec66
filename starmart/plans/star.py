"""The star schema: three dimensions and three facts built from the raw sources.

* ``dim_movie`` numbers every catalog row, repeats included, in text order of
  ``movieId`` (ties broken by title, then genres).
* ``dim_user`` numbers the distinct user ids of the four user-bearing sources.
* ``dim_date`` numbers the distinct UTC dates of all five timestamped sources
  and adds calendar parts.
* The three facts keep every source row and swap natural ids for keys. A NULL
  id or timestamp matches nothing and leaves a NULL key; a catalog id listed
  twice pairs a fact row with both of its keys.

Keys are dense and start at 1, so they shift when a new id sorts earlier:
facts are always rebuilt together with their dimensions.
"""

from __future__ import annotations

import os
import threading
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import date_parts, strict_date, utc_date
from starmart.operators.keys import dense_key, small_dense_key
from starmart.operators.lookup import broadcast_budget_rows, hot_ids, lookup_key, shuffle_partitions
from starmart.session import new_work_dir, run_jobs, session_key
from starmart.sources.tables import RawSources, folder_state, load_sources

DIMENSIONS = ("dim_movie", "dim_user", "dim_date")
FACTS = ("fact_user_rating", "fact_belief", "fact_recommendation")
TABLES = DIMENSIONS + FACTS


@dataclass(frozen=True)
class StarSchema:
    dim_movie: DataFrame
    dim_user: DataFrame
    dim_date: DataFrame
    fact_user_rating: DataFrame
    fact_belief: DataFrame
    fact_recommendation: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def _date_of(df: DataFrame, col: str = "tstamp"):
    return utc_date(col, df.schema[col].dataType)


def build_dim_movie(movies: DataFrame) -> DataFrame:
    """Every catalog row numbered 1..N by movieId (then title, genres), NULL first."""
    return dense_key(movies.select("movieId", "title", "genres"), ["movieId", "title", "genres"], "movie_sk")


def build_dim_user(src: RawSources) -> DataFrame:
    """Distinct userIds of ratings, beliefs and recommendations, numbered in text order."""
    ids = reduce(
        DataFrame.union,
        [df.select("userId") for df in (src.rating_history, src.additional_ratings, src.beliefs, src.recommendations)],
    ).distinct()
    return dense_key(ids, ["userId"], "user_sk")


def build_dim_date(src: RawSources, week_mode: str = "sunday") -> DataFrame:
    """Distinct observed UTC dates of the five timestamped sources, with calendar parts.

    The number of distinct dates is bounded by the calendar span of the data
    (a few hundred per year), so the plain window numbering is safe here.
    ``week_mode`` chooses Sunday-based weeks (default) or ISO weeks.
    """
    frames = (src.rating_history, src.additional_ratings, src.beliefs, src.recommendations, src.elicitation_set)
    dates = reduce(DataFrame.union, [df.select(_date_of(df).alias("full_date")) for df in frames]).distinct()
    keyed = small_dense_key(dates, ["full_date"], "date_sk")
    return keyed.select("date_sk", "full_date", *date_parts("full_date", week_mode))


@dataclass(frozen=True)
class Dimensions:
    dim_movie: DataFrame
    dim_user: DataFrame
    dim_date: DataFrame
    movie_rows: int | None = None
    user_rows: int | None = None


def _resolve(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach user_sk, movie_sk and date_sk to a source frame with userId, movieId, tstamp."""
    spark, hot = fact.sparkSession, {}
    budget = broadcast_budget_rows(spark)
    large = [c for c, rows in (("userId", dims.user_rows), ("movieId", dims.movie_rows)) if rows is not None and rows > budget]
    if large:  # ids are sampled from the source itself, before any join
        hot = hot_ids(fact, large, shuffle_partitions(spark))
    with_date = fact.withColumn("_date", _date_of(fact))
    keyed = lookup_key(with_date, dims.dim_user, "userId", "userId", "user_sk", dims.user_rows, hot.get("userId"))
    keyed = lookup_key(keyed, dims.dim_movie, "movieId", "movieId", "movie_sk", dims.movie_rows, hot.get("movieId"))
    # dim_date holds one row per calendar day of the data: always small enough to broadcast.
    dates = F.broadcast(dims.dim_date.select(F.col("full_date").alias("_date_key"), "date_sk").where("_date_key IS NOT NULL"))
    return keyed.join(dates, keyed["_date"] == dates["_date_key"], "left").drop("_date_key", "_date")


def build_fact_user_rating(src: RawSources, dims: Dimensions, *more: str | Column) -> DataFrame:
    """Both rating cohorts stacked with a source tag, ids swapped for keys; ``more`` columns of the sources stay."""
    stacked = src.rating_history.withColumn("rating_source", F.lit("history")).union(
        src.additional_ratings.withColumn("rating_source", F.lit("additional"))
    )
    return _resolve(stacked, dims).select(
        "user_sk",
        "movie_sk",
        "date_sk",
        F.col("rating").cast("double").alias("rating"),
        F.col("tstamp").alias("rating_timestamp"),
        "rating_source",
        *more,
    )


def build_fact_belief(src: RawSources, dims: Dimensions, *more: str | Column) -> DataFrame:
    """Belief answers with keys, snake-case names and a strictly parsed watch date, and ``more`` columns of the source."""
    return _resolve(src.beliefs, dims).select(
        "user_sk",
        "movie_sk",
        "date_sk",
        F.col("isSeen").alias("is_seen"),
        strict_date("watchDate").alias("watch_date"),
        F.col("userElicitRatin").alias("user_elicit_rating"),
        F.col("userPredictRating").alias("user_predict_rating"),
        F.col("userCertainty").alias("user_certainty"),
        "month_idx",
        "src",
        F.col("systemPredictRating").alias("system_predict_rating"),
        F.col("tstamp").alias("belief_timestamp"),
        *more,
    )


def build_fact_recommendation(src: RawSources, dims: Dimensions, *more: str | Column) -> DataFrame:
    """Served recommendations with keys, every row kept, and ``more`` columns of the source."""
    return _resolve(src.recommendations, dims).select(
        "user_sk",
        "movie_sk",
        "date_sk",
        F.col("predictedRating").alias("predicted_rating"),
        F.col("tstamp").alias("recommendation_timestamp"),
        *more,
    )


DIMENSION_BUILDERS = {
    "dim_movie": lambda src: build_dim_movie(src.movies),
    "dim_user": build_dim_user,
    "dim_date": build_dim_date,
}
FACT_BUILDERS = {
    "fact_user_rating": build_fact_user_rating,
    "fact_belief": build_fact_belief,
    "fact_recommendation": build_fact_recommendation,
}


class StoredStar(StarSchema):
    """The star schema of one set of sources, each table built and stored when it is first asked for.

    A table reads only the sources it is made of. Facts are built from the
    dimensions stored here, so their keys always refer to them.
    """

    def __init__(self, spark: SparkSession, src: RawSources, folder: str):
        self._spark, self._src, self._folder = spark, src, folder.rstrip("/")
        self._locks = {name: threading.Lock() for name in TABLES}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        with self._locks[name]:
            if name not in self.__dict__:
                path = f"{self._folder}/{name}"
                self._build(name).write.parquet(path)
                self.__dict__[name] = self._spark.read.parquet(path)
        return self.__dict__[name]

    def _build(self, name: str) -> DataFrame:
        if name in DIMENSIONS:
            return DIMENSION_BUILDERS[name](self._src)
        return FACT_BUILDERS[name](self._src, self._dimensions)

    @cached_property
    def _dimensions(self) -> Dimensions:
        dims = self._together(DIMENSIONS)
        return Dimensions(**dims, movie_rows=dims["dim_movie"].count(), user_rows=dims["dim_user"].count())

    def _together(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        return run_jobs({name: (lambda name=name: getattr(self, name)) for name in names})

    def as_dict(self) -> dict[str, DataFrame]:
        return self._together(DIMENSIONS) | self._together(FACTS)


_CACHE: dict[tuple[str, str], tuple[tuple, StoredStar]] = {}
_CACHE_LOCK = threading.Lock()


def session_star(spark: SparkSession, sources_dir: str) -> StarSchema:
    """The star schema of the sources in ``sources_dir``, shared by all datasets of a session.

    Its tables are stored in a fresh folder under the session's checkpoint
    folder. Once a source file changes, the next call starts a new one.
    """
    key = (session_key(spark), sources_dir if "://" in sources_dir else os.path.abspath(sources_dir))
    state = folder_state(spark, sources_dir)
    with _CACHE_LOCK:
        if key not in _CACHE or _CACHE[key][0] != state:
            _CACHE[key] = state, StoredStar(spark, load_sources(spark, sources_dir), new_work_dir(spark, "star"))
        return _CACHE[key][1]
