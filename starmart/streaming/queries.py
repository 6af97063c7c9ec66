"""Streaming datasets as functions of ``(spark, sources_dir)``.

Each runs its stream over every file present (``availableNow``) and returns
the final result, read from the stream's stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import new_work_dir
from starmart.sources.schemas import BELIEFS, RATINGS
from starmart.streaming.metrics import monthly_counts, running_prediction_error
from starmart.streaming.sources import latest_result, read_stream, run_complete_aggregate, table_pattern


def _run(spark: SparkSession, aggregated: DataFrame, label: str) -> DataFrame:
    work = new_work_dir(spark, label)
    query = run_complete_aggregate(aggregated, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return latest_result(spark, f"{work}/out")


def stream_monthly_ratings(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Running count of both cohorts' ratings per calendar month, read as one stream."""
    history = read_stream(spark, table_pattern(sources_dir, "rating_history"), RATINGS)
    additional = read_stream(spark, table_pattern(sources_dir, "additional_ratings"), RATINGS)
    result = _run(spark, monthly_counts(history.unionByName(additional)), "stream-monthly")
    return result.orderBy("year", "month")


def stream_recommendation_quality(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Running MAE, RMSE, bias and accuracy rate of the system's predictions, beliefs read as a stream."""
    beliefs = read_stream(spark, table_pattern(sources_dir, "beliefs"), BELIEFS)
    return _run(spark, running_prediction_error(beliefs), "stream-quality")
