"""Running versions of two dashboard metrics over Structured Streaming.

* Monthly rating volume: both rating cohorts arrive as one stream; rows are
  counted in the UTC calendar month of their timestamp. There is no
  watermark, so a late row (older than rows already seen) still updates its
  own month. The state holds one counter per month, so it stays small however
  long the stream runs.
* Recommendation error: belief answers arrive as a stream; the state is one
  row of exact sums (|e|, e, e squared, rows within tolerance, rows), from
  which MAE, RMSE, bias and accuracy rate are derived after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import exact_ratio, exact_sum, round_half_away, utc_date
from starmart.operators.metrics import scorable


def monthly_counts(ratings: DataFrame, ts: str = "tstamp", name: str = "total_ratings") -> DataFrame:
    """Rows per UTC (year, month) of ``ts``; rows without a timestamp are not counted."""
    day = utc_date(ts, ratings.schema[ts].dataType)
    return (
        ratings.where(F.col(ts).isNotNull())
        .groupBy(F.year(day).cast("long").alias("year"), F.month(day).cast("long").alias("month"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def running_prediction_error(
    beliefs: DataFrame,
    predicted: str = "systemPredictRating",
    expected: str = "userPredictRating",
    tolerance: float = 0.5,
    digits: int = 4,
) -> DataFrame:
    """One row of MAE, RMSE, bias, accuracy rate and count over the scorable rows so far."""
    e = F.col(predicted) - F.col(expected)
    sums = scorable(beliefs, predicted, expected).agg(
        exact_sum(F.abs(e)).alias("_abs"),
        exact_sum(e * e).alias("_sq"),
        exact_sum(e).alias("_err"),
        F.count_if(F.abs(e) <= tolerance).alias("_hits"),
        F.count(F.lit(1)).alias("_n"),
    )
    n = F.col("_n")
    return sums.select(
        round_half_away(exact_ratio(F.col("_abs"), n), digits).alias("mae_global"),
        round_half_away(F.sqrt(exact_ratio(F.col("_sq"), n)), digits).alias("rmse_global"),
        round_half_away(exact_ratio(F.col("_err"), n), digits).alias("bias_global"),
        round_half_away(F.when(n > 0, F.col("_hits") / n), digits).alias("accuracy_rate"),
        n.alias("total_observations"),
    )
