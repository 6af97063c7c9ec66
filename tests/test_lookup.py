"""Dimension lookups give the same rows whether the dimension is broadcast, shuffled or split for hot ids."""

from pyspark.sql import functions as F

from starmart.operators.lookup import hot_ids, lookup_key


def _fact(spark):
    # a third of the fact rows carry one id; NULL and unknown ids are included
    ids = ["hot"] * 3000 + [str(i % 500) for i in range(5900)] + [None] * 50 + ["unknown"] * 50
    return spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "row long, id string")


def _dim(spark):
    rows = [(k + 1, str(k)) for k in range(500)] + [(1000, "hot"), (1001, "7")]  # id '7' listed twice
    return spark.createDataFrame(rows, "sk long, id string")


def _result(df):
    return sorted((r.row, r.sk) for r in df.collect())


def test_hot_ids_found_from_a_sample(spark):
    found = hot_ids(_fact(spark), ["id", "row"], partitions=4, fraction=0.2)
    assert list(found["id"]) == ["hot"] and found["id"]["hot"] in (2, 3) and found["row"] == {}


def test_shuffled_join_equals_broadcast_join(spark, tmp_path):
    _fact(spark).coalesce(1).write.parquet(f"{tmp_path}/fact")
    fact, dim = spark.read.parquet(f"{tmp_path}/fact"), _dim(spark)
    broadcast = _result(lookup_key(fact, dim, "id", "id", "sk"))
    before = {name: spark.conf.get(name, None) for name in ("starmart.broadcast.maxBytes", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for name in before:
            spark.conf.set(name, "false" if name.endswith("enabled") else "-1")
        hot = hot_ids(fact, ["id"], partitions=4, fraction=0.2)["id"]
        for given in (hot, {}, None, {"hot": 3, "unknown": 2, "7": 5}):
            assert _result(lookup_key(fact, dim, "id", "id", "sk", hot=given)) == broadcast
        joined = lookup_key(fact, dim, "id", "id", "sk", dim_rows=502, hot={"hot": 8})
        assert joined._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
        tasks = [r.id for r in joined.select("id", F.spark_partition_id().alias("task")).distinct().collect()]
        assert tasks.count("hot") > 1 and tasks.count(None) > 1 and tasks.count("7") == 1
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(broadcast) == fact.count() + fact.where(F.col("id") == "7").count()


def test_byte_sizes_parse_like_spark_settings():
    from starmart.operators.lookup import parse_bytes

    assert parse_bytes("10485760") == parse_bytes("10485760b") == parse_bytes("10MB") == parse_bytes("10m") == 10485760
    assert parse_bytes("1GB") == 1 << 30 and parse_bytes("-1") == -1
