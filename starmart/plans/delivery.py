"""A stored star schema that takes in later deliveries without being rebuilt.

Every table is a list of folders. A delivery adds folders with its own rows and
then one record that lists the folders of all tables, so readers see either
all of a delivery or nothing of it, and no stored row is written again. The exception
is small: fact rows whose movie isn't in the catalog are kept apart with their
movie id, and that part is written anew once a delivery lists some of them.

* Stored dimension rows keep their keys; new ones are numbered after them.
* New facts are resolved against all dimension rows.
* Earlier facts of a movie that a delivery lists for the first time get its key.
  If it was listed before, they are repeated under the new key, as a fact
  row pairs with every catalog row of its movie.
* Malformed records go to the table ``quarantine``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import dense_key
from starmart.operators.lookup import broadcast_budget_rows
from starmart.plans.star import (
    DIMENSION_BUILDERS,
    DIMENSIONS,
    FACT_BUILDERS,
    FACTS,
    Dimensions,
    StarSchema,
)
from starmart.session import run_jobs
from starmart.sources.records import malformed, read_records, well_formed
from starmart.sources.store import append_record, new_version
from starmart.sources.tables import RawSources

QUARANTINE = "quarantine"
DELIVERED_TABLES = DIMENSIONS + FACTS + (QUARANTINE,)
COUNTS_SCHEMA = "table_name string, rows_before bigint, rows_after bigint"
QUARANTINE_SCHEMA = "record_id bigint, source string, record string, reason string"

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("delivery_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

# Natural id and number column of each dimension.
DIMENSION_KEYS = {"dim_movie": ("movieId", "movie_sk"), "dim_user": ("userId", "user_sk"), "dim_date": ("full_date", "date_sk")}


def unlisted(fact: str) -> str:
    """Where the rows of a fact stay whose movie isn't in the catalog."""
    return f"{fact}_unlisted"


@dataclass
class StoredTables:
    """The folders of every table as one version lists them, with their rows."""

    spark: SparkSession
    root: str
    folders: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    deliveries: frozenset[str] = frozenset()

    def rows(self, *names: str) -> int:
        return sum(rows for name in names for _, rows in self.folders.get(name, []))

    def read(self, name: str) -> DataFrame | None:
        paths = [path for path, rows in self.folders.get(name, []) if rows]
        paths = paths or [path for path, _ in self.folders.get(name, [])][:1]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{self.root.rstrip('/')}/{name}/part={uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path, self.spark.read.parquet(path).count()

    def publish(self, delivery_id: str, folders: dict[str, list[tuple[str, int]]]) -> StoredTables:
        version = new_version()
        rows = [(version, delivery_id, name, path, n) for name, parts in folders.items() for path, n in parts]
        append_record(self.spark, f"{self.root.rstrip('/')}/versions/{version}", rows, VERSION_SCHEMA)
        return StoredTables(self.spark, self.root, folders, self.deliveries | {delivery_id})


def open_tables(spark: SparkSession, root: str) -> StoredTables:
    """The newest version of the tables under ``root``."""
    log = spark.read.schema(VERSION_SCHEMA).parquet(f"{root.rstrip('/')}/versions/*")
    versions = [r.version for r in log.select("version").distinct().collect()]
    folders: dict[str, list[tuple[str, int]]] = {}
    for r in log.where(F.col("version") == max(versions)).collect():
        folders.setdefault(r.table_name, []).append((r.path, r.row_count))
    return StoredTables(spark, root, folders, frozenset(r.delivery_id for r in log.select("delivery_id").distinct().collect()))


def stored_star(tables: StoredTables) -> StarSchema:
    """The star schema as stored after the newest delivery."""
    frames = {name: tables.read(name) for name in DIMENSIONS}
    for name in FACTS:
        frames[name] = tables.read(name).unionByName(tables.read(unlisted(name))).drop("unlisted_id")
    return StarSchema(**frames)


def _write_facts(tables: StoredTables, src: RawSources, dims: Dimensions) -> dict[str, tuple[str, int]]:
    """Build the facts of some sources; rows whose movie isn't listed go apart, with their movie id."""

    def store(name: str) -> dict[str, tuple[str, int]]:
        path = f"{tables.root.rstrip('/')}/{name}/part={uuid.uuid4().hex[:12]}"
        built = FACT_BUILDERS[name](src, dims, F.col("movieId").alias("unlisted_id"))
        apart = F.col("movie_sk").isNull() & F.col("unlisted_id").isNotNull()
        built = built.withColumn("apart", apart).withColumn("unlisted_id", F.when(apart, F.col("unlisted_id")))
        built.write.partitionBy("apart").parquet(path)
        written = tables.spark.read.schema(built.schema).parquet(path)
        sizes = {r["apart"]: r["count"] for r in written.groupBy("apart").count().collect()}
        parts = {}
        for table, which in ((name, False), (unlisted(name), True)):
            if which in sizes:
                parts[table] = f"{path}/apart={str(which).lower()}", sizes[which]
            else:  # partitioned writes leave no folder without rows
                parts[table] = tables.write(table, tables.spark.createDataFrame([], built.drop("apart").schema))
        return parts

    stored = run_jobs({name: (lambda name=name: store(name)) for name in FACTS})
    return {table: part for parts in stored.values() for table, part in parts.items()}


def store_star(spark: SparkSession, src: RawSources, root: str) -> StoredTables:
    """Build the star schema of the sources and store it ready for deliveries."""
    tables = StoredTables(spark, root)
    done = run_jobs({name: (lambda name=name: tables.write(name, DIMENSION_BUILDERS[name](src))) for name in DIMENSIONS})
    dims = {name: spark.read.parquet(path) for name, (path, _) in done.items()}
    done |= _write_facts(tables, src, Dimensions(**dims, movie_rows=done["dim_movie"][1], user_rows=done["dim_user"][1]))
    done[QUARANTINE] = tables.write(QUARANTINE, spark.createDataFrame([], QUARANTINE_SCHEMA))
    return tables.publish("start", {name: [part] for name, part in done.items()})


def _new_members(tables: StoredTables, name: str, built: DataFrame) -> DataFrame:
    """The rows of a dimension built from a delivery that aren't stored yet, numbered after the stored ones."""
    natural, key = DIMENSION_KEYS[name]
    if name != "dim_movie":  # the catalog keeps every row, repeats included
        known = tables.read(name).select(F.col(natural).alias("_known"))
        fresh = built.join(known, F.col(natural).eqNullSafe(F.col("_known")), "left_anti").drop(key)
        built = dense_key(fresh, [natural], key).select(*built.columns)
    return built.withColumn(key, F.col(key) + tables.rows(name))


def _listed_now(tables: StoredTables, name: str, catalog: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Earlier rows of a fact under the keys of newly listed movies, and the rows that stay without.

    ``catalog`` has, for each new catalog row, its movieId, its key, and a key that
    the movie had before (NULL if none).
    """
    budget = broadcast_budget_rows(tables.spark)
    small = (lambda df: F.broadcast(df)) if catalog.count() <= budget else (lambda df: df)
    again = small(catalog.where("known_sk IS NOT NULL").select("known_sk", F.col("movie_sk").alias("_new")))
    earlier = tables.read(name)
    repeated = earlier.join(again, earlier["movie_sk"] == again["known_sk"]).withColumn("movie_sk", F.col("_new")).select(*earlier.columns)
    waiting = tables.read(unlisted(name))
    first = small(catalog.select("movieId", F.col("movie_sk").alias("_new")))
    found = waiting.join(first, waiting["unlisted_id"] == first["movieId"]).withColumn("movie_sk", F.col("_new"))
    found = found.withColumn("unlisted_id", F.lit(None).cast("string")).select(*waiting.columns)
    left = waiting.join(first.select("movieId").distinct(), waiting["unlisted_id"] == F.col("movieId"), "left_anti")
    return repeated, found, left


def load_delivery(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    delivery_id: str | None = None,
    before_publish: Callable[[StoredTables, dict], dict] | None = None,
) -> DataFrame:
    """Add a delivery of text records (see ``starmart.sources.records``) to the tables under ``root``.

    Returns one row per dimension, fact and the quarantine: its rows before and
    after. A delivery whose ``delivery_id`` was loaded before changes nothing, so a
    job may be started again after it was stopped. ``before_publish`` may add
    tables that are to appear together with the delivery.
    """
    tables = open_tables(spark, root)
    if delivery_id in tables.deliveries:
        return _sizes(tables, tables)
    staged = f"{root.rstrip('/')}/staged/part={uuid.uuid4().hex[:12]}"
    read_records(records).write.parquet(staged)
    read = spark.read.parquet(staged)
    src = well_formed(read)

    new = run_jobs({name: (lambda name=name: tables.write(name, _new_members(tables, name, DIMENSION_BUILDERS[name](src)))) for name in DIMENSIONS})
    new[QUARANTINE] = tables.write(QUARANTINE, malformed(read))
    dims = {name: spark.read.parquet(*[p for p, _ in tables.folders[name]], new[name][0]) for name in DIMENSIONS}
    sizes = {f"{short}_rows": tables.rows(name) + new[name][1] for short, name in (("movie", "dim_movie"), ("user", "dim_user"))}
    facts = _write_facts(tables, src, Dimensions(**dims, **sizes))

    folders = {name: [*tables.folders[name], new[name]] for name in new}
    folders |= {name: [*tables.folders[name], facts[name]] for name in facts}
    if new["dim_movie"][1]:
        known = tables.read("dim_movie").groupBy("movieId").agg(F.min("movie_sk").alias("known_sk"))
        catalog = spark.read.parquet(new["dim_movie"][0]).where("movieId IS NOT NULL").select("movieId", "movie_sk").join(known, "movieId", "left")
        catalog = catalog.checkpoint()

        def settle(name: str) -> None:
            repeated, found, left = _listed_now(tables, name, catalog)
            folders[name].append(tables.write(name, repeated.unionByName(found)))
            folders[unlisted(name)] = [tables.write(unlisted(name), left), facts[unlisted(name)]]

        run_jobs({name: (lambda name=name: settle(name)) for name in FACTS})
    if before_publish is not None:
        folders |= before_publish(tables, folders)
    return _sizes(tables, tables.publish(delivery_id or uuid.uuid4().hex, folders))


def _sizes(before: StoredTables, after: StoredTables) -> DataFrame:
    parts = {name: (name, unlisted(name)) if name in FACTS else (name,) for name in DELIVERED_TABLES}
    return before.spark.createDataFrame([(name, before.rows(*p), after.rows(*p)) for name, p in parts.items()], COUNTS_SCHEMA)
