"""KPI and prediction-error operators.

Each one reduces the fact rows to one row per entity *before* any join or
explode, so the expensive part is a map-side-combined aggregate and every
later step works on per-entity rows. A hot movie or an unusually active user
therefore never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    exact_mean,
    exact_ratio,
    exact_sum,
    merge_exact_sums,
    round_half_away,
    split_tags,
    strip_whitespace,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_stats(fact: DataFrame, key: str, measure: str, ts: str) -> DataFrame:
    """Per-key rating statistics.

    n counts non-NULL measures; m2 is their sum of squared deviations from the
    mean; first and last times cover every row of the key, NULL measures too.
    """
    return fact.groupBy(key).agg(
        F.count(measure).alias("_n"),
        exact_mean(measure).alias("_avg"),
        (F.var_pop(measure) * F.count(measure)).alias("_m2"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
    )


def sample_std_repeated(n: Column, m2: Column, k: Column) -> Column:
    """Sample standard deviation of n values each repeated k times.

    Repeating every value k times keeps the mean and multiplies the squared
    deviations by k, so the variance is ``k * m2 / (k * n - 1)``; NULL when
    fewer than two values remain.
    """
    kn = k * n
    return F.when(kn >= 2, F.sqrt(k * m2 / (kn - F.lit(1))))


def entity_kpis(
    dim: DataFrame,
    fact: DataFrame,
    key: str,
    measure: str,
    ts: str,
    repeat: DataFrame | None = None,
) -> DataFrame:
    """One row per dimension row with count, mean, rounded mean, sample std,
    first and last time of the fact rows that carry its key.

    ``repeat`` optionally gives, per key, a column ``_k`` by which every fact
    row is multiplied (the fan-out of a join on the key alone), computed
    without materialising the product.
    """
    return kpis_of(dim, rating_stats(fact, key, measure, ts), key, repeat)


def kpis_of(dim: DataFrame, stats: DataFrame, key: str, repeat: DataFrame | None = None) -> DataFrame:
    """``entity_kpis`` from one row of ``rating_stats`` per key."""
    out = dim.join(stats, key, "left")
    k = F.lit(1)
    if repeat is not None:
        out = out.join(repeat, key, "left")
        k = F.greatest(F.lit(1), F.coalesce(F.col("_k"), F.lit(0)))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return out.select(
        "*",
        (k * n).cast("long").alias("total"),
        F.col("_avg").alias("mean"),
        round_half_away("_avg", 2).alias("mean_round"),
        sample_std_repeated(n, F.col("_m2"), k).alias("std"),
        F.col("_first").alias("first_ts"),
        F.col("_last").alias("last_ts"),
    )


def group_rating_summary(fact: DataFrame, key: str, measure: str) -> DataFrame:
    """Per key: all rows, the sum and the count of non-NULL measures."""
    return fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        exact_sum(measure).alias("_sum"),
        F.count(measure).alias("_cnt"),
    )


def titles_over(fact: DataFrame, dim: DataFrame, key: str, label: str, measure: str, more_than: int) -> DataFrame:
    """Groups of dimension rows sharing ``label`` with more than ``more_than`` fact rows.

    Columns: label, total (all rows, NULL measures included), mean (of the
    non-NULL measures, NULL if none) and mean_round.
    """
    return titles_of(group_rating_summary(fact, key, measure), dim, key, label, more_than)


def titles_of(per_key: DataFrame, dim: DataFrame, key: str, label: str, more_than: int) -> DataFrame:
    """``titles_over`` from one row of ``group_rating_summary`` per key."""
    by_label = per_key.join(dim.select(key, label), key).groupBy(label).agg(
        F.sum("_rows").alias("total"),
        merge_exact_sums("_sum").alias("_s"),
        F.sum("_cnt").alias("_c"),
    )
    mean = exact_ratio(F.col("_s"), F.col("_c"))
    return by_label.where(F.col("total") > more_than).select(
        label,
        F.col("total").cast("long").alias("total"),
        mean.alias("mean"),
        round_half_away(mean, 2).alias("mean_round"),
    )


def explode_tags(df: DataFrame, col: str, sep: str = "|", trim: bool = False, null_as: str | None = None) -> DataFrame:
    """One row per token of a delimited column, in a new column ``tag``.

    ``trim`` strips outer white space from each token. ``null_as`` replaces a
    NULL column before splitting; otherwise a NULL column yields no rows. A
    token listed twice yields two rows.
    """
    source = F.coalesce(F.col(col), F.lit(null_as)) if null_as is not None else F.col(col)
    exploded = df.select("*", F.explode(split_tags(source, sep)).alias("tag"))
    if trim:
        exploded = exploded.withColumn("tag", strip_whitespace("tag"))
    return exploded


def tag_rating_performance(fact: DataFrame, dim: DataFrame, key: str, tags: str, measure: str) -> DataFrame:
    """Mean measure, fact rows and distinct keys per trimmed tag of the dimension."""
    return tag_performance_of(group_rating_summary(fact, key, measure), dim, key, tags)


def tag_performance_of(per_key: DataFrame, dim: DataFrame, key: str, tags: str) -> DataFrame:
    """``tag_rating_performance`` from one row of ``group_rating_summary`` per key."""
    rated = per_key.join(dim.select(key, tags), key)
    return explode_tags(rated, tags, trim=True).groupBy("tag").agg(
        exact_ratio(merge_exact_sums("_sum"), F.sum("_cnt")).alias("mean"),
        F.sum("_rows").cast("long").alias("total"),
        F.count_distinct(key).cast("long").alias("entities"),
    )


def scorable(df: DataFrame, predicted: str, expected: str) -> DataFrame:
    """Rows with a prediction and a stated expectation of at least 0 (-1 means no answer)."""
    return df.where(F.col(predicted).isNotNull() & F.col(expected).isNotNull() & (F.col(expected) >= 0))


def prediction_error(
    df: DataFrame,
    predicted: str,
    expected: str,
    by: Sequence[str] = (),
    tolerance: float = 0.5,
    digits: int = 4,
) -> DataFrame:
    """MAE, RMSE, bias and accuracy rate of ``predicted`` against ``expected``.

    e = predicted - expected, so a positive bias means predictions run high.
    The accuracy rate is the share of rows with |e| at most ``tolerance``.
    Metrics are rounded to ``digits`` decimals; with no rows they are NULL and
    the count is 0. Columns: *by, mae, rmse, bias, accuracy_rate, n.
    """
    e = F.col(predicted) - F.col(expected)
    rows = scorable(df, predicted, expected)
    aggs = [
        round_half_away(exact_mean(F.abs(e)), digits).alias("mae"),
        round_half_away(F.sqrt(exact_mean(e * e)), digits).alias("rmse"),
        round_half_away(exact_mean(e), digits).alias("bias"),
        round_half_away(F.try_divide(F.count_if(F.abs(e) <= tolerance), F.count(F.lit(1))), digits).alias("accuracy_rate"),
        F.count(F.lit(1)).alias("n"),
    ]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def error_by_tag(df: DataFrame, dim: DataFrame, key: str, tags: str, predicted: str, expected: str, digits: int = 4) -> DataFrame:
    """Mean absolute error per untrimmed tag; a NULL tag list counts as one empty tag."""
    e = F.abs(F.col(predicted) - F.col(expected))
    per_key = scorable(df, predicted, expected).where(F.col(key).isNotNull()).groupBy(key).agg(
        exact_sum(e).alias("_sum"), F.count(F.lit(1)).alias("_cnt")
    )
    return tag_error_of(per_key, dim, key, tags, digits)


def tag_error_of(per_key: DataFrame, dim: DataFrame, key: str, tags: str, digits: int = 4) -> DataFrame:
    """``error_by_tag`` from one row per key with the summed error ``_sum`` and its row count ``_cnt``."""
    tagged = explode_tags(per_key.join(dim.select(key, tags), key), tags, null_as="")
    return tagged.groupBy("tag").agg(
        round_half_away(exact_ratio(merge_exact_sums("_sum"), F.sum("_cnt")), digits).alias("mae"),
        F.sum("_cnt").cast("long").alias("n"),
    )


def period_volume(fact: DataFrame, dim_date: DataFrame, name: str) -> DataFrame:
    """Fact rows per (year, month) of their date key, in time order.

    Rows are counted per date key first, so only one row per day meets the
    (broadcast, calendar-bounded) date dimension.
    """
    return period_volume_of(fact.groupBy("date_sk").agg(F.count(F.lit(1)).alias("_n")), dim_date, name)


def period_volume_of(per_day: DataFrame, dim_date: DataFrame, name: str) -> DataFrame:
    """``period_volume`` from the row counts ``_n`` of the date keys."""
    days = F.broadcast(dim_date.select("date_sk", "year", "month"))
    return (
        per_day.join(days, "date_sk")
        .groupBy("year", "month")
        .agg(F.sum("_n").cast("long").alias(name))
        .orderBy("year", "month")
    )
