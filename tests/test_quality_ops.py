"""Each quality operator on small frames built here, with a passing and a failing input."""

import datetime

from pyspark.sql import functions as F

from starmart.operators.quality import (
    approx_key_coverage,
    duplicate_keys,
    null_counts,
    orphan_keys,
    range_violations,
    rounded_histogram,
    rule_violations,
    out_of_domain,
    out_of_range,
    value_counts,
)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_duplicate_keys_counts_groups_and_null_is_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,), ("c",)], "k string")
    assert _one(duplicate_keys(df, ["k"], "X")).asDict() == {"check_type": "X", "issues": 2}
    clean = spark.createDataFrame([("a",), ("b",)], "k string")
    assert _one(duplicate_keys(clean, ["k"])).issues == 0


def test_null_counts_and_ranges(spark):
    df = spark.createDataFrame([(None, 0.0), ("x", 0.5), ("", 5.0), (None, 5.5), ("y", None), ("z", -1.0)], "s string, r double")
    row = _one(null_counts(df, {"null_s": "s", "null_r": "r"}, "C"))
    assert (row.check_type, row.null_s, row.null_r) == ("C", 2, 1)
    assert _one(range_violations(df, "r", 0.0, 5.0)).issues == 2
    assert _one(range_violations(df, "r", 0.5, 5.0)).issues == 3


def test_rule_violations_one_row_per_rule(spark):
    df = spark.createDataFrame([(1, 0.4), (2, 3.0), (None, None), (-1, 5.1)], "seen long, p double")
    rules = {"RANGE": out_of_range("p", 0.5, 5.0), "SEEN": out_of_domain("seen", (-1, 0, 1))}
    got = {r.check_type: r.issues for r in rule_violations(df, rules).collect()}
    assert got == {"RANGE": 2, "SEEN": 1}


def test_value_counts_keeps_null_bucket_and_orders_null_first(spark):
    df = spark.createDataFrame([(2,), (None,), (1,), (2,)], "v long")
    got = [(r.v, r.qtd) for r in value_counts(df, "v", "v").collect()]
    assert got == [(None, 1), (1, 1), (2, 2)]


def test_orphan_keys_follows_not_in_logic(spark):
    fact = spark.createDataFrame([(1,), (2,), (3,), (None,), (3,)], "k long")
    dim_full = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    dim_missing = spark.createDataFrame([(1,)], "k long")
    dim_with_null = spark.createDataFrame([(1,), (None,)], "k long")
    dim_empty = spark.createDataFrame([], "k long")
    assert _one(orphan_keys(fact, dim_full, "k", "o")).o == 0
    # rows 2, 3, 3 are absent from the dimension; the NULL key never counts
    assert _one(orphan_keys(fact, dim_missing, "k", "o")).o == 3
    # a NULL in the dimension makes NOT IN unknown for every row
    assert _one(orphan_keys(fact, dim_with_null, "k", "o")).o == 0
    # NOT IN over an empty set is true for every row, NULL keys included
    assert _one(orphan_keys(fact, dim_empty, "k", "o")).o == 5


def test_rounded_histogram_rounds_halves_away_and_keeps_nulls(spark):
    df = spark.createDataFrame([(3.05,), (2.25,), (1.01,), (1.02,), (None,), (-0.04,)], "p double")
    got = [(r.p, r.qtd) for r in rounded_histogram(df, {"p": "p"}, 1).collect()]
    assert got == [(None, 1), (0.0, 1), (1.0, 2), (2.3, 1), (3.1, 1)]
    top = rounded_histogram(df, {"p": "p"}, 1, top=1).collect()
    assert [(r.p, r.qtd) for r in top] == [(1.0, 2)]


def test_approx_key_coverage_is_close(spark):
    fact = spark.range(20000).select((F.col("id") % 5000).alias("user_sk"))
    dim = spark.range(6000).select(F.col("id").alias("user_sk"))
    row = _one(approx_key_coverage({"rating": fact}, {"user": dim}))
    assert row.check_type == "user_coverage_rating"
    assert abs(row.fact_estimate - 5000) / 5000 < 0.05
    assert row.dim_count == 6000


def test_timestamps_in_grain_checks(spark):
    t = datetime.datetime(2023, 1, 1, 12, 0)
    df = spark.createDataFrame([(1, None, t), (1, None, t), (1, 2, t)], "u long, m long, ts timestamp")
    assert _one(duplicate_keys(df, ["u", "m", "ts"])).issues == 1
