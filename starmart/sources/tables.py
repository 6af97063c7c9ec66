"""The six raw sources as one bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class RawSources:
    """Lazy DataFrames over the six sources, columns in declared order."""

    movies: DataFrame
    rating_history: DataFrame
    additional_ratings: DataFrame
    beliefs: DataFrame
    elicitation_set: DataFrame
    recommendations: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project a source onto its declared columns and types, in declared order."""
    schema = SOURCE_SCHEMAS[name]
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


class SourceFolder(RawSources):
    """The sources of one folder, each opened when it is first asked for."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str):
        self._open = lambda name: conform(spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}"), name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.__dict__.setdefault(name, self._open(name))


def load_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> RawSources:
    """The six sources stored as ``<folder>/<name>.<fmt>``.

    Only the declared columns are selected, so a scan reads nothing else. A
    source that is missing matters only to what reads it.
    """
    return SourceFolder(spark, folder, fmt)


def folder_state(spark: SparkSession, folder: str, fmt: str = "parquet") -> tuple:
    """A value that changes whenever a file of a source in ``folder`` is added, replaced or removed.

    Spark lists the files; their contents are not read.
    """
    paths = f"{folder.rstrip('/')}/{{{','.join(SOURCE_SCHEMAS)}}}.{fmt}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first())


def sources_from_frames(frames: dict[str, DataFrame]) -> RawSources:
    """Bundle already-read DataFrames, conforming each to its declared schema."""
    return RawSources(**{name: conform(frames[name], name) for name in SOURCE_SCHEMAS})


def load_csv_sources(
    spark: SparkSession,
    paths: str | dict[str, str | list[str]],
    on_bad_row: str = "fail",
    multi_line: bool = True,
) -> RawSources:
    """Read the six sources from comma-separated files with their declared schemas.

    ``paths`` is either a folder holding ``<name>.csv`` for every source (a
    file or a folder of files each), or a mapping from source name to its
    path or paths. Bad records are handled as ``read_raw`` describes.
    """
    from starmart.sources.csv import read_raw

    if isinstance(paths, str):
        base = paths.rstrip("/")
        paths = {name: f"{base}/{name}.csv" for name in SOURCE_SCHEMAS}
    frames = {
        name: read_raw(spark, paths[name], schema, on_bad_row=on_bad_row, multi_line=multi_line)
        for name, schema in SOURCE_SCHEMAS.items()
    }
    return RawSources(**frames)
