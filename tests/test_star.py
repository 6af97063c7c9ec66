"""The star schema of a folder follows its sources."""

import os
import shutil

from starmart.plans import queries as q


def test_a_dimension_needs_only_its_own_sources(spark, tiny_dir, tmp_path):
    shutil.copy(os.path.join(tiny_dir, "movies.parquet"), tmp_path)
    rows = q.dim_movie(spark, str(tmp_path)).count()
    assert rows == spark.read.parquet(str(tmp_path / "movies.parquet")).count()
    assert q.dq_movie_parity(spark, str(tmp_path)).first().dim_count == rows


def test_a_replaced_source_is_seen(spark, tiny_dir, tmp_path):
    for name in ("movies", "rating_history", "additional_ratings", "beliefs", "elicitation_set", "recommendations"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path)
    folder, catalog = str(tmp_path), str(tmp_path / "movies.parquet")
    assert q.fact_belief(spark, folder).where("movie_sk IS NOT NULL").count() > 0
    movies = spark.createDataFrame([("none", "Unknown", None)] * 2, "movieId string, title string, genres string")
    os.remove(catalog)
    movies.write.parquet(catalog)
    assert q.dim_movie(spark, folder).count() == 2
    assert q.fact_belief(spark, folder).where("movie_sk IS NOT NULL").count() == 0
