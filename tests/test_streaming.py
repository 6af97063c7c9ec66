"""Streaming metrics end at the batch answer, late rows included."""

import datetime
import os
import tempfile

from starmart.sources.schemas import BELIEFS, RATINGS
from starmart.streaming import queries as streams


def _write(spark, folder, name, rows, schema):
    # one file per call; a second call adds a later file to the same table
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_monthly_stream_counts_late_rows_in_their_month(spark):
    folder = tempfile.mkdtemp(prefix="starmart-stream-")
    t = datetime.datetime
    history = [("u1", "1", 4.0, t(2023, 5, 1)), ("u1", "1", 4.0, t(2023, 5, 1)), ("u2", "2", None, t(2023, 6, 30, 23, 59))]
    # a late row: older than every row before it
    late = [("u3", "3", -1.0, t(2021, 1, 15)), ("u4", "4", 3.0, None)]
    additional = [("u9", "1", 2.5, t(2023, 5, 20))]
    _write(spark, folder, "rating_history.parquet", history, RATINGS)
    _write(spark, folder, "rating_history.parquet", late, RATINGS)
    _write(spark, folder, "additional_ratings.parquet", additional, RATINGS)
    got = [tuple(r) for r in streams.stream_monthly_ratings(spark, folder).collect()]
    assert got == [(2021, 1, 1), (2023, 5, 3), (2023, 6, 1)]


def test_quality_stream_matches_batch_formula(spark):
    folder = tempfile.mkdtemp(prefix="starmart-stream-")
    t = datetime.datetime(2023, 3, 1)
    def b(user, system):
        return ("u", "1", 1, None, -1.0, user, 3, t, 0, 1, system)
    rows = [b(3.0, 3.4), b(4.0, 3.0), b(-1.0, 2.0), b(None, 2.0), b(0.0, 0.6), b(2.0, None)]
    _write(spark, folder, "beliefs.parquet", rows, BELIEFS)
    r = streams.stream_recommendation_quality(spark, folder).collect()[0]
    errors = [0.4, -1.0, 0.6]
    assert r.total_observations == 3
    assert r.mae_global == round(sum(abs(e) for e in errors) / 3, 4)
    assert r.bias_global == 0.0
    assert r.accuracy_rate == 0.3333
