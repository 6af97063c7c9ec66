from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.keys import dense_key


def _numbered(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(parts)
    out = dense_key(df, ["k"], "sk", num_partitions=parts).orderBy("sk").collect()
    return [(r.sk, r.k) for r in out]


def test_dense_key_orders_by_code_point_nulls_first(spark):
    values = ["2", "10", None, "b", "B", " 5", "5", "é", "10"]
    got = _numbered(spark, values, 3)
    assert [sk for sk, _ in got] == list(range(1, len(values) + 1))
    assert [k for _, k in got] == [None, " 5", "10", "10", "2", "5", "B", "b", "é"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=4)), max_size=40), st.integers(1, 6))
def test_dense_key_is_row_number(spark, values, parts):
    got = _numbered(spark, values, parts)
    assert [sk for sk, _ in got] == list(range(1, len(values) + 1))
    expected = sorted(values, key=lambda v: (v is not None, (v or "").encode("utf-8")))
    assert [k for _, k in got] == expected


def test_dense_key_gathers_only_partition_counts_in_one_task(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"))
    lines = dense_key(df, ["k"], "sk")._jdf.queryExecution().executedPlan().toString().splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered, "the partition offsets are expected to be summed in one task"
    for i in gathered:
        # what moves to the single task is the per-partition row count, not the rows
        assert "keys=[_part" in lines[i + 1]


def test_copies_of_one_row_spread_over_partitions(spark):
    # a third of the rows are copies of one row
    values = ["hot"] * 300 + [str(i) for i in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(4)
    out = dense_key(df, ["k"], "sk", num_partitions=6)
    assert sorted(r.sk for r in out.collect()) == list(range(1, 901))
    hot_parts = out.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_parts > 1
