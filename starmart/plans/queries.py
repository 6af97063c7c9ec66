"""Every warehouse dataset as a function of ``(spark, sources_dir)``.

``sources_dir`` holds the six sources as ``<name>.parquet``. The star schema
is shared by every function here and built table by table as needed (see
``session_star``), so asking for several datasets reads and numbers the
sources only once, until a source file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import (
    charts,
    checks,
    delivery,
    drift,
    engagement,
    gold,
    gold_delivery,
    jobs,
    report,
)
from starmart.plans.star import session_star
from starmart.session import new_work_dir
from starmart.sources import records
from starmart.sources.tables import load_sources


def dim_movie(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every catalog row numbered in text order of movieId."""
    return session_star(spark, sources_dir).dim_movie


def dim_user(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct user ids of all user-bearing sources, numbered in text order."""
    return session_star(spark, sources_dir).dim_user


def dim_date(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Observed UTC calendar dates with calendar parts, numbered in date order."""
    return session_star(spark, sources_dir).dim_date


def fact_user_rating(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Both rating cohorts with a source tag and dimension keys."""
    return session_star(spark, sources_dir).fact_user_rating


def fact_belief(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief answers with dimension keys and a strictly parsed watch date."""
    return session_star(spark, sources_dir).fact_belief


def fact_recommendation(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Served recommendations with dimension keys."""
    return session_star(spark, sources_dir).fact_recommendation


def user_kpis_corrected(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per-user KPIs with true counts and deviations (no join fan-out)."""
    return gold.user_kpis(session_star(spark, sources_dir), fanout=False)


def user_kpis(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per-user rating KPIs, counts and deviation inflated as by a join of ratings and beliefs on the user."""
    return gold.user_kpis(session_star(spark, sources_dir))

def movie_kpis(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Per-movie rating KPIs for every catalog row, unrated movies included."""
    return gold.movie_kpis(session_star(spark, sources_dir))

def top_10_movies(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The ten best-rated titles among titles with more than 50 rating rows."""
    return gold.top_10_movies(session_star(spark, sources_dir))

def genre_performance(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Mean rating, rating rows and distinct rated movies per trimmed genre."""
    return gold.genre_performance(session_star(spark, sources_dir))

def ratings_temporal(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows per calendar year and month, in time order."""
    return gold.ratings_temporal(session_star(spark, sources_dir))

def movies_50_plus(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Titles with more than 50 rating rows, most rated first."""
    return gold.movies_50_plus(session_star(spark, sources_dir))

def recommendation_quality(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Global MAE, RMSE, bias and accuracy rate of the system's predictions."""
    return gold.recommendation_quality(session_star(spark, sources_dir))

def error_by_genre(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Mean absolute prediction error per untrimmed genre token, worst first."""
    return gold.error_by_genre(session_star(spark, sources_dir))

def error_by_movie(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Mean absolute prediction error per movie key."""
    return gold.error_by_movie(session_star(spark, sources_dir))

def dq_movie_dup_id(spark: SparkSession, sources_dir: str) -> DataFrame:
    """movieId values on more than one dim_movie row."""
    return checks.dq_movie_dup_id(session_star(spark, sources_dir))

def dq_movie_dup_sk(spark: SparkSession, sources_dir: str) -> DataFrame:
    """movie_sk values on more than one dim_movie row."""
    return checks.dq_movie_dup_sk(session_star(spark, sources_dir))

def dq_movie_nulls(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL ids, keys and titles in dim_movie."""
    return checks.dq_movie_nulls(session_star(spark, sources_dir))

def dq_user_dup_id(spark: SparkSession, sources_dir: str) -> DataFrame:
    """userId values on more than one dim_user row."""
    return checks.dq_user_dup_id(session_star(spark, sources_dir))

def dq_user_dup_sk(spark: SparkSession, sources_dir: str) -> DataFrame:
    """user_sk values on more than one dim_user row."""
    return checks.dq_user_dup_sk(session_star(spark, sources_dir))

def dq_user_nulls(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL ids and keys in dim_user."""
    return checks.dq_user_nulls(session_star(spark, sources_dir))

def dq_date_dup_date(spark: SparkSession, sources_dir: str) -> DataFrame:
    """full_date values on more than one dim_date row."""
    return checks.dq_date_dup_date(session_star(spark, sources_dir))

def dq_date_dup_sk(spark: SparkSession, sources_dir: str) -> DataFrame:
    """date_sk values on more than one dim_date row."""
    return checks.dq_date_dup_sk(session_star(spark, sources_dir))

def dq_date_nulls(spark: SparkSession, sources_dir: str) -> DataFrame:
    """NULL keys and dates in dim_date."""
    return checks.dq_date_nulls(session_star(spark, sources_dir))

def dq_rating_null_fks(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Unresolved user, movie and date keys in fact_user_rating."""
    return checks.dq_rating_null_fks(session_star(spark, sources_dir))

def dq_rating_range_loose(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Ratings outside the loose range 0 to 5."""
    return checks.dq_rating_range_loose(session_star(spark, sources_dir))

def dq_rating_sources(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows per source tag."""
    return checks.dq_rating_sources(session_star(spark, sources_dir))

def dq_rating_dup_grain(spark: SparkSession, sources_dir: str) -> DataFrame:
    """(user, movie, time) grains of fact_user_rating held by several rows."""
    return checks.dq_rating_dup_grain(session_star(spark, sources_dir))

def dq_belief_null_fks(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Unresolved user, movie and date keys in fact_belief."""
    return checks.dq_belief_null_fks(session_star(spark, sources_dir))

def dq_belief_null_measures(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief rows lacking the user's or the system's prediction."""
    return checks.dq_belief_null_measures(session_star(spark, sources_dir))

def dq_belief_seen_values(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief rows per seen-status code."""
    return checks.dq_belief_seen_values(session_star(spark, sources_dir))

def dq_belief_certainty_values(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief rows per user-certainty value, ascending."""
    return checks.dq_belief_certainty_values(session_star(spark, sources_dir))

def dq_belief_dup_grain(spark: SparkSession, sources_dir: str) -> DataFrame:
    """(user, movie, time) grains of fact_belief held by several rows."""
    return checks.dq_belief_dup_grain(session_star(spark, sources_dir))

def dq_rec_null_fks(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Unresolved user, movie and date keys in fact_recommendation."""
    return checks.dq_rec_null_fks(session_star(spark, sources_dir))

def dq_rec_range_loose(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recommendation predictions outside the loose range 0 to 5."""
    return checks.dq_rec_range_loose(session_star(spark, sources_dir))

def dq_rec_dup_grain(spark: SparkSession, sources_dir: str) -> DataFrame:
    """(user, movie, time) grains of fact_recommendation held by several rows."""
    return checks.dq_rec_dup_grain(session_star(spark, sources_dir))

def dq_user_coverage(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct user keys per fact beside the size of dim_user."""
    return checks.dq_user_coverage(session_star(spark, sources_dir))

def dq_movie_coverage(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct movie keys per fact beside the size of dim_movie."""
    return checks.dq_movie_coverage(session_star(spark, sources_dir))

def dq_date_coverage(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct date keys per fact beside the size of dim_date."""
    return checks.dq_date_coverage(session_star(spark, sources_dir))

def dq_orphan_users(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows whose user key is NOT IN dim_user."""
    return checks.dq_orphan_users(session_star(spark, sources_dir))

def dq_orphan_movies(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows whose movie key is NOT IN dim_movie."""
    return checks.dq_orphan_movies(session_star(spark, sources_dir))

def dq_orphan_dates(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows whose date key is NOT IN dim_date."""
    return checks.dq_orphan_dates(session_star(spark, sources_dir))

def dq_rating_range(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Ratings outside the star range 0.5 to 5."""
    return checks.dq_rating_range(session_star(spark, sources_dir))

def dq_rating_bad_values(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Each rating value outside 0 to 5 with its row count."""
    return checks.dq_rating_bad_values(session_star(spark, sources_dir))

def dq_belief_rules(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief rows breaking the prediction-range and seen-code rules."""
    return checks.dq_belief_rules(session_star(spark, sources_dir))

def dq_rec_range(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recommendation predictions outside the star range 0.5 to 5."""
    return checks.dq_rec_range(session_star(spark, sources_dir))

def dq_belief_histogram(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The 20 most frequent (user, system) prediction pairs, rounded to one decimal."""
    return checks.dq_belief_histogram(session_star(spark, sources_dir))

def dq_rec_histogram(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recommendations per prediction rounded to one decimal."""
    return checks.dq_rec_histogram(session_star(spark, sources_dir))

def dq_rating_monthly(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rating rows per calendar year and month."""
    return checks.dq_rating_monthly(session_star(spark, sources_dir))

def dq_rec_monthly(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recommendation rows per calendar year and month."""
    return checks.dq_rec_monthly(session_star(spark, sources_dir))

def dq_movie_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct catalog ids beside dim_movie's row count."""
    return checks.dq_movie_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))

def dq_user_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct user ids of the sources beside dim_user's row count."""
    return checks.dq_user_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))

def dq_date_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Distinct observed dates of the sources beside dim_date's row count."""
    return checks.dq_date_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))

def dq_rating_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Rows of both rating sources beside the rows of fact_user_rating."""
    return checks.dq_rating_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))

def dq_belief_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Belief source rows beside the rows of fact_belief."""
    return checks.dq_belief_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))

def dq_rec_parity(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Recommendation source rows beside the rows of fact_recommendation."""
    return checks.dq_rec_parity(session_star(spark, sources_dir), load_sources(spark, sources_dir))


def quality_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Every single-number quality check in one table with pass flags."""
    return report.quality_report(session_star(spark, sources_dir), load_sources(spark, sources_dir))


def approx_key_coverage(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Estimated distinct keys per fact and entity beside exact dimension sizes."""
    return report.estimated_key_coverage(session_star(spark, sources_dir))


def quality_gate_report(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The quality checks that fail only when the build itself is at fault."""
    src = load_sources(spark, sources_dir)
    return report.build_report(report.quality_report(session_star(spark, sources_dir), src), src)


def recommendation_acceptance(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Monthly share of served recommendations that the user went on to rate."""
    return gold.recommendation_acceptance(session_star(spark, sources_dir))


def sql_over_views(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Register sources, star schema and gold datasets as views; row count of each through SQL."""
    names = jobs.register_warehouse(spark, load_sources(spark, sources_dir), session_star(spark, sources_dir))
    return jobs.catalog_summary(spark, names)


def error_by_certainty(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The system's prediction error per stated user certainty."""
    return gold.error_by_certainty(session_star(spark, sources_dir))


def error_by_study_month(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The system's prediction error per study month."""
    return gold.error_by_study_month(session_star(spark, sources_dir))


def bad_row_quarantine(spark: SparkSession, sources_dir: str) -> DataFrame:
    """The malformed records of the delivery in ``source_records``, unchanged, each with the reason."""
    return records.malformed(records.read_records(_delivered(spark, sources_dir)))


def delivery_load(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Store the star schema, then add the delivery in ``source_records``; rows of every table before and after."""
    root = new_work_dir(spark, "delivery")
    delivery.store_star(spark, load_sources(spark, sources_dir), root)
    return delivery.load_delivery(spark, _delivered(spark, sources_dir), root)


def gold_delivery_update(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Store the gold tables, then bring them up to date with the delivery in ``source_records``."""
    root = new_work_dir(spark, "gold-delivery")
    gold_delivery.store_gold(spark, load_sources(spark, sources_dir), root)
    return gold_delivery.update_gold(spark, _delivered(spark, sources_dir), root)


def delivery_drift(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Whether the values in ``source_records`` are distributed unlike those of the sources."""
    root = new_work_dir(spark, "drift")
    drift.store_profiles(load_sources(spark, sources_dir), root)
    delivered = records.well_formed(records.read_records(_delivered(spark, sources_dir)))
    return drift.check_delivery(spark, delivered, root)


def user_retention(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Of the users who first rated in a month, the share still rating in each later month."""
    return engagement.user_retention(load_sources(spark, sources_dir))


def expectation_outcome(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Whether users or the system better foresaw the ratings that users later gave."""
    return engagement.expectation_outcome(load_sources(spark, sources_dir))


def genre_charts(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Each genre's ten best-rated titles with more than 50 ratings, through the SQL function ``genre_charts``."""
    charts.register_genre_charts(session_star(spark, sources_dir))
    return spark.sql("SELECT * FROM genre_charts(k => 10, n => 50)")


def _delivered(spark: SparkSession, sources_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sources_dir.rstrip('/')}/source_records.parquet")
