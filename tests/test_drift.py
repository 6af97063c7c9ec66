"""Drift distances compared with exact ones, and what a delivery leaves behind."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.plans import drift, queries as q
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import RawSources, load_sources


def _exact(one, other):
    points = np.concatenate([one, other])
    share = lambda values: np.searchsorted(np.sort(values), points, side="right") / len(values)
    return np.abs(share(one) - share(other)).max()


def test_distances_are_close_to_exact_ones(spark):
    rng = np.random.default_rng(2)
    draws = {"halves": rng.integers(1, 11, 30000) / 2, "shifted": rng.integers(2, 11, 9000) / 2, "smooth": rng.normal(3, 1, 40000).round(4), "wide": rng.normal(3, 1.3, 5000), "one": np.array([3.0]), "codes": np.repeat([-1.0, 2.5], [500, 90])}
    sketch = F.expr(f"kll_sketch_agg_double(v, {drift.SKETCH_SIZE})").alias("sketch")
    rows = spark.createDataFrame([(k, float(x)) for k, v in draws.items() for x in v], "name string, v double")
    frame = rows.groupBy("name").agg(F.count("v").alias("values"), sketch).checkpoint()
    for a in draws:
        earlier = frame.where(F.col("name") == a).select(F.lit("t").alias("table_name"), F.explode(F.array(*map(F.lit, draws))).alias("column_name"), "values", "sketch")
        for r in drift.compare(earlier, frame.select(F.lit("t").alias("table_name"), F.col("name").alias("column_name"), "values", "sketch")).collect():
            want = _exact(draws[a], draws[r.column_name])
            assert r.distance == pytest.approx(want, abs=0.01) and r.drifted == (r.distance > 0.1)
            assert (r.earlier_values, r.new_values) == (len(draws[a]), len(draws[r.column_name]))


def test_same_values_again_are_no_drift_and_are_remembered(spark, odd_dir, tmp_path):
    src = load_sources(spark, odd_dir)
    drift.store_profiles(src, str(tmp_path))
    again = drift.check_delivery(spark, src, str(tmp_path)).collect()
    assert len(again) == 6 and all(r.distance <= 0.01 and not r.drifted and r.earlier_values == r.new_values for r in again)
    shifted = RawSources(**{n: df.withColumn("rating", F.col("rating") + 1) if "rating" in df.columns else df.limit(0) for n, df in src.as_dict().items()})
    found = {(r.table_name, r.column_name): r for r in drift.check_delivery(spark, shifted, str(tmp_path), accept=False).collect()}
    assert found["rating_history", "rating"].drifted and found["additional_ratings", "rating"].drifted
    assert found["beliefs", "userPredictRating"].distance is None and not found["beliefs", "userPredictRating"].drifted
    assert found["rating_history", "rating"].earlier_values == 2 * src.rating_history.where("rating IS NOT NULL").count()


def test_delivery_against_its_sources(spark, odd_dir):
    rows = q.delivery_drift(spark, odd_dir).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {(t, c) for t, columns in drift.WATCHED.items() for c in columns}
    assert all(0 <= r.distance <= 1 and set(SOURCE_SCHEMAS[r.table_name].names) >= {r.column_name} for r in rows)
