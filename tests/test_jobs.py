"""Refresh runs: stop and resume, the quality gate, and what readers see meanwhile."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.report import build_report, gate_failures, quality_report
from starmart.plans.star import StarSchema, session_star
from starmart.sources.tables import load_sources


class Stop(RuntimeError):
    pass


def test_stopped_run_is_invisible_until_resumed(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="starmart-warehouse-")
    src = load_sources(spark, tiny_dir)
    first = {r.table_name: r.row_count for r in jobs.refresh(spark, src, root).collect()}
    published = jobs.published_run(spark, root)

    def stop(name):
        if name == "fact_belief":
            raise Stop(name)

    with pytest.raises(Stop):
        jobs.refresh(spark, src, root, run_id="second", on_table_written=stop)
    # readers still get the complete first run
    assert jobs.published_run(spark, root) == published
    assert set(jobs.published_tables(spark, root)) == set(jobs.WAREHOUSE_TABLES)

    resumed = {r.table_name: r.row_count for r in jobs.refresh(spark, src, root, run_id="second").collect()}
    assert resumed == first and len(resumed) == 16
    assert jobs.published_run(spark, root) == "second"
    tables = jobs.published_tables(spark, root)
    assert {n: df.count() for n, df in tables.items()} == first


def test_gate_blocks_publishing_a_failing_run(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="starmart-warehouse-")
    src = load_sources(spark, tiny_dir)
    jobs.refresh(spark, src, root, run_id="open")
    # the sample carries planted defects, so the report has failing rows
    with pytest.raises(jobs.QualityGateError):
        jobs.refresh(spark, src, root, gate=True, run_id="gated")
    assert jobs.published_run(spark, root) == "open"


def test_catalog_names_every_table(spark, tiny_dir):
    from starmart.plans.star import StarSchema
    from starmart.plans import queries as q

    star = q.session_star(spark, tiny_dir)
    assert isinstance(star, StarSchema)
    names = jobs.register_warehouse(spark, load_sources(spark, tiny_dir), star)
    counts = {r.view_name: r.row_count for r in jobs.catalog_summary(spark, names).collect()}
    assert counts["raw_movies"] == counts["dim_movie"]
    assert counts["recommendation_quality"] == 1
    assert spark.sql("SELECT COUNT(*) AS n FROM top_10_movies").collect()[0].n <= 10


def test_refresh_from_csv_files_gives_the_same_gold_tables_twice(spark, tiny_dir):
    import os

    from starmart.sources.csv import write_csv
    from starmart.sources.tables import load_csv_sources

    folder = tempfile.mkdtemp(prefix="starmart-csv-sources-")
    for name, df in load_sources(spark, tiny_dir).as_dict().items():
        write_csv(df, os.path.join(folder, f"{name}.csv"))
    src = load_csv_sources(spark, folder)
    roots = [tempfile.mkdtemp(prefix="starmart-warehouse-") for _ in range(2)]
    for root in roots:
        jobs.refresh(spark, src, root)
    first, second = (jobs.published_tables(spark, root) for root in roots)
    from starmart.plans import gold

    for name in gold.GOLD_TABLES:
        a, b = first[name], second[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # and the same row counts as a refresh from the Parquet sources
    parquet_root = tempfile.mkdtemp(prefix="starmart-warehouse-")
    counts = {r.table_name: r.row_count for r in jobs.refresh(spark, load_sources(spark, tiny_dir), parquet_root).collect()}
    assert {n: df.count() for n, df in first.items()} == counts


def test_existing_sql_names_resolve(spark, tiny_dir):
    from starmart.plans import queries as q

    jobs.register_warehouse(spark, load_sources(spark, tiny_dir), q.session_star(spark, tiny_dir))
    legacy = spark.sql("SELECT COUNT(*) AS n FROM vw_top_10_movies").collect()[0].n
    assert legacy == q.top_10_movies(spark, tiny_dir).count()
    assert spark.sql("SELECT COUNT(*) AS n FROM raw_belief_data").collect()[0].n == load_sources(spark, tiny_dir).beliefs.count()


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_jobs_replace_the_tables_of_an_earlier_run(spark, tiny_dir, odd_dir):
    root = tempfile.mkdtemp(prefix="starmart-warehouse-")
    for folder in (odd_dir, tiny_dir):
        src = load_sources(spark, folder)
        stored = _counts(jobs.publish_star_schema(spark, src, root))
        published = jobs.published_tables(spark, root)
        star = StarSchema(**{name: published[name] for name in stored})
        current = {**stored, **_counts(jobs.publish_gold(spark, star, root)), "dq_report": 67}
        assert jobs.publish_report(spark, star, src, root).count() == 67
        assert {n: df.count() for n, df in jobs.published_tables(spark, root).items()} == current


def test_gate_on_build_faults_lets_faulty_sources_pass(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="starmart-warehouse-")
    jobs.refresh(spark, load_sources(spark, tiny_dir), root, gate=True, allow_source_faults=True, run_id="gated")
    assert jobs.published_run(spark, root) == "gated"


def test_build_report_finds_planted_faults(spark, tiny_dir, odd_dir):
    from dataclasses import replace

    for folder in (tiny_dir, odd_dir):
        src, star = load_sources(spark, folder), StarSchema(**session_star(spark, folder).as_dict())
        rows = build_report(quality_report(star, src), src).collect()
        assert len(rows) == 50 and all(r.passed for r in rows)
    lost = F.when(F.col("rating") != 4.0, F.col("user_sk"))
    facts = {"fact_user_rating": star.fact_user_rating.withColumn("user_sk", lost), "fact_belief": star.fact_belief.limit(1)}
    failed = gate_failures(build_report(quality_report(replace(star, **facts), src), src)).collect()
    assert {(r.check_name, r.metric) for r in failed} == {
        ("dq_rating_null_fks", "null_user_sk"), ("dq_belief_parity", "raw_count"), ("dq_belief_parity", "fact_count")
    }
