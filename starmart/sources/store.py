"""Table storage with atomic replacement and a session catalog.

A table named ``name`` under ``root`` is a folder of Parquet versions,
``<root>/<name>/data/version=<v>``, plus a commit log with one record folder
per version, ``<root>/<name>/commits/<v>``. Replacing the table writes a new version and only
then appends its commit record; readers take the newest committed version.
A reader therefore sees either the previous contents or the new ones, never
a half-written mix, and no earlier file is ever deleted or overwritten.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


def new_version() -> str:
    """A version id that sorts after every earlier one and is unique across writers."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def append_record(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType) -> None:
    """Append a few bookkeeping rows to a Parquet log (adds files, never rewrites)."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def write_version(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` as Parquet into a folder that must not exist yet; return its rows."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def replace_table(df: DataFrame, root: str, name: str, partition_by: tuple[str, ...] = ()) -> int:
    """Store ``df`` as table ``name``, replacing its earlier contents; return the rows stored."""
    spark = df.sparkSession
    version = new_version()
    path = f"{_table(root, name)}/data/version={version}"
    rows = write_version(df, path, partition_by)
    now = datetime.datetime.now(datetime.timezone.utc)
    # one commit folder per version: concurrent writers never append to the same folder
    append_record(spark, f"{_table(root, name)}/commits/{version}", [(version, path, rows, now)], COMMIT_SCHEMA)
    return rows


def current_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of a table, or None if it was never written."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{_table(root, name)}/commits/*")
        latest = log.orderBy(F.col("version").desc()).select("path").limit(1).collect()
    except Exception as exc:  # a table never written has no commit log
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return latest[0][0] if latest else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest committed contents of table ``name``."""
    path = current_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    return spark.read.parquet(path)


def register(spark: SparkSession, frames: dict[str, DataFrame]) -> list[str]:
    """Name DataFrames as temporary views so that they can be queried with ``spark.sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
