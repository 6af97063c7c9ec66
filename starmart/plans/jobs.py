"""Warehouse jobs: build and store the star schema, publish the gold tables,
refresh everything in one consistent run, and expose it all to SQL.

A refresh writes every table of a run into its own folder,
``<root>/runs/run=<id>/<table>/attempt=<a>``, records each finished table in
the run's progress log and publishes the run by writing one file to
``<root>/published/<id>`` once all sixteen tables are stored (and, with the gate
on, the quality report passed). Readers resolve each table through the newest
run that published it, so they see the complete previous set until the new one
is published. Jobs that store only some of the tables publish them the same way. A stopped run is resumed by calling ``refresh`` again with its run
id: finished tables are kept, unfinished ones are written again into fresh
attempt folders, and facts are always built from the dimensions stored for
the same run.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import gold
from starmart.plans.report import build_report, gate_failures, quality_report
from starmart.plans.star import (
    DIMENSION_BUILDERS,
    DIMENSIONS,
    FACT_BUILDERS,
    FACTS,
    Dimensions,
    StarSchema,
)
from starmart.session import run_jobs
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.store import append_record, register, write_version
from starmart.sources.tables import RawSources

WAREHOUSE_TABLES = DIMENSIONS + FACTS + ("dq_report",) + gold.GOLD_TABLES

PROGRESS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("finished_at", T.TimestampType()),
])
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])
COUNTS_SCHEMA = "table_name string, row_count bigint"


class QualityGateError(RuntimeError):
    """The quality report of a run has failing rows; the run was not published."""


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


@dataclass
class Run:
    """One refresh run: where its tables go and which of them are finished."""

    spark: SparkSession
    root: str
    run_id: str

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/runs/run={self.run_id}"

    def finished(self) -> dict[str, tuple[str, int]]:
        """Finished tables of this run: name -> (path, rows)."""
        try:
            log = self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.folder}/progress/*")
            rows = log.select("table_name", "path", "row_count").collect()
        except Exception as exc:
            if _missing(exc):
                return {}
            raise
        return {r.table_name: (r.path, r.row_count) for r in rows}

    def store(self, name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{self.folder}/{name}/attempt={uuid.uuid4().hex[:12]}"
        rows = write_version(df, path)
        # one log folder per table: concurrent appends to a single folder are not safe
        append_record(self.spark, f"{self.folder}/progress/{name}", [(name, path, rows, _now())], PROGRESS_SCHEMA)
        return path, rows

    def publish(self, tables: dict[str, tuple[str, int]]) -> DataFrame:
        """Make stored tables the current ones of their names, all at once; one row per table with its rows."""
        now = _now()
        # one record folder per run, so that two runs publishing at once never write the same folder
        records = [(self.run_id, name, path, now) for name, (path, _) in tables.items()]
        append_record(self.spark, f"{self.root.rstrip('/')}/published/{self.run_id}", records, PUBLISHED_SCHEMA)
        return self.spark.createDataFrame([(name, rows) for name, (_, rows) in tables.items()], COUNTS_SCHEMA)


def new_run(spark: SparkSession, root: str) -> Run:
    return Run(spark, root, _now().strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8])


def publish_tables(spark: SparkSession, root: str, tables: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Store tables, replacing what their names held before; one row per table with its rows."""
    run = new_run(spark, root)
    stored = run_jobs({name: (lambda name=name, build=build: run.store(name, build())) for name, build in tables.items()})
    return run.publish({name: stored[name] for name in tables})


def _stored(spark: SparkSession, paths: dict[str, tuple[str, int]], names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(paths[n][0]) for n in names}


def refresh(
    spark: SparkSession,
    src: RawSources,
    root: str,
    gate: bool = False,
    allow_source_faults: bool = False,
    run_id: str | None = None,
    on_table_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the whole warehouse from the sources as one run and publish it.

    Writes the three dimensions, the three facts, the quality report and the
    nine gold tables, then publishes the run. With ``gate`` on, a quality
    report with any failing row stops the run before the gold tables and
    raises ``QualityGateError``; the previously published run stays current.
    With ``allow_source_faults`` the gate blocks on faults of the build only
    (see ``build_report``), so faulty source rows alone do not stop a run.
    Pass the ``run_id`` of a stopped run to resume it. ``on_table_written`` is
    called with each table name once that table is stored. Returns one row
    per stored table with its row count.
    """
    run = Run(spark, root, run_id) if run_id else new_run(spark, root)
    done = run.finished()

    def ensure_all(builders: dict[str, Callable[[], DataFrame]]) -> None:
        todo = {name: build for name, build in builders.items() if name not in done}

        def store(name: str, build: Callable[[], DataFrame]):
            result = run.store(name, build())
            if on_table_written is not None:
                on_table_written(name)
            return result

        done.update(run_jobs({name: (lambda name=name, build=build: store(name, build)) for name, build in todo.items()}))

    ensure_all({name: (lambda build=build: build(src)) for name, build in DIMENSION_BUILDERS.items()})
    stored_dims = _stored(spark, done, DIMENSIONS)
    dims = Dimensions(**stored_dims, movie_rows=done["dim_movie"][1], user_rows=done["dim_user"][1])
    ensure_all({name: (lambda build=build: build(src, dims)) for name, build in FACT_BUILDERS.items()})
    star = StarSchema(**stored_dims, **_stored(spark, done, FACTS))

    report = {"dq_report": lambda: quality_report(star, src)}
    gold_tables = {name: (lambda builder=builder: builder(star)) for name, builder in gold.GOLD_BUILDERS.items()}
    if gate:
        ensure_all(report)
        checked = spark.read.parquet(done["dq_report"][0])
        if allow_source_faults:
            checked = build_report(checked, src)
        if not gate_failures(checked).isEmpty():
            raise QualityGateError(f"quality report of run {run.run_id} has failing checks; nothing published")
        ensure_all(gold_tables)
    else:
        # without a gate the report and the gold tables do not depend on each other
        ensure_all({**report, **gold_tables})

    return run.publish({name: done[name] for name in WAREHOUSE_TABLES})


def _published(spark: SparkSession, root: str, newest: Column, by: tuple[str, ...] = ()) -> list[Row]:
    """The newest value among the published records, per table if ``by`` says so."""
    try:
        log = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root.rstrip('/')}/published/*")
        return log.groupBy(*by).agg(F.max_by(newest, F.struct("published_at", "run_id")).alias("newest")).collect()
    except Exception as exc:
        if _missing(exc):
            return []
        raise


def published_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest published run under ``root``, or None."""
    found = _published(spark, root, F.col("run_id"))
    return found[0].newest if found else None


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The current contents of every published table, by name."""
    return {r.table_name: spark.read.parquet(r.newest) for r in _published(spark, root, F.col("path"), ("table_name",))}


def publish_star_schema(spark: SparkSession, src: RawSources, root: str) -> DataFrame:
    """Store the three dimensions and three facts, replacing earlier ones; one row per table with its rows."""
    run = new_run(spark, root)
    done = run_jobs({name: (lambda name=name: run.store(name, DIMENSION_BUILDERS[name](src))) for name in DIMENSIONS})
    dims = Dimensions(**_stored(spark, done, DIMENSIONS), movie_rows=done["dim_movie"][1], user_rows=done["dim_user"][1])
    done |= run_jobs({name: (lambda name=name: run.store(name, FACT_BUILDERS[name](src, dims))) for name in FACTS})
    return run.publish(done)


def publish_gold(spark: SparkSession, star: StarSchema, root: str) -> DataFrame:
    """Store the nine gold datasets computed from ``star``, replacing earlier ones; one row per table with its rows."""
    return publish_tables(spark, root, {name: (lambda name=name: gold.GOLD_BUILDERS[name](star)) for name in gold.GOLD_TABLES})


def publish_report(spark: SparkSession, star: StarSchema, src: RawSources, root: str) -> DataFrame:
    """Store the quality report as table ``dq_report``, replacing the earlier one, and read it back."""
    publish_tables(spark, root, {"dq_report": lambda: quality_report(star, src)})
    return published_tables(spark, root)["dq_report"]


# Names under which existing SQL against the warehouse knows the sources and the gold views.
LEGACY_VIEW_NAMES = {
    "movies": "raw_movies",
    "rating_history": "raw_user_rating_history",
    "additional_ratings": "raw_user_additional_rating",
    "beliefs": "raw_belief_data",
    "elicitation_set": "raw_movie_elicitation_set",
    "recommendations": "raw_user_recommendation_history",
    "user_kpis": "vw_user_kpis",
    "movie_kpis": "vw_movie_kpis",
    "top_10_movies": "vw_top_10_movies",
    "genre_performance": "vw_genre_performance",
    "ratings_temporal": "vw_ratings_temporal",
    "movies_50_plus": "vw_movies_50_plus",
    "recommendation_quality": "vw_recommendation_quality_metrics",
    "error_by_genre": "vw_recommendation_error_by_genre",
    "error_by_movie": "vw_recommendation_error_by_movie",
}


def register_warehouse(spark: SparkSession, src: RawSources, star: StarSchema, legacy_names: bool = True) -> list[str]:
    """Name the sources (``raw_<source>``), the star schema tables and the gold
    datasets as temporary views for ``spark.sql``.

    With ``legacy_names`` the sources and gold views are also registered under
    the names existing SQL uses for them (``LEGACY_VIEW_NAMES``), so that such
    queries run unchanged.
    """
    sources = src.as_dict()
    gold_frames = {name: builder(star) for name, builder in gold.GOLD_BUILDERS.items()}
    frames = {f"raw_{name}": df for name, df in sources.items()}
    frames.update(star.as_dict())
    frames.update(gold_frames)
    frames["user_kpis_corrected"] = gold.user_kpis(star, fanout=False)
    if legacy_names:
        for name, legacy in LEGACY_VIEW_NAMES.items():
            frames.setdefault(legacy, sources[name] if name in sources else gold_frames[name])
    return register(spark, frames)


def catalog_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of every registered view; a dataset with two names is counted once, through ``spark.sql``."""
    other = {f"raw_{name}" if name in SOURCE_SCHEMAS else name: legacy for name, legacy in LEGACY_VIEW_NAMES.items()}
    again = {other[n] for n in names if other.get(n, n) != n}
    parts = []
    for name in names:
        if name not in again:
            known = ", ".join(f"'{n}'" for n in dict.fromkeys((name, other.get(name, name))) if n in names)
            parts.append(spark.sql(f"SELECT explode(array({known})) AS view_name, row_count FROM (SELECT COUNT(*) AS row_count FROM {name})"))
    return reduce(DataFrame.unionByName, parts)
