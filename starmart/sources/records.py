"""Text records held in a column, read as rows of the source that each record names.

A record lists the values of its source's columns in order, separated by
commas, as in a CSV file: a value in double quotes may hold commas, line breaks
and doubled quotes. Missing and empty values are NULL.

A record is malformed if it names no known source, has more values than the
source has columns (empty ones count), or holds a value not of its column's
type. Numbers are written like ``-1`` or ``3.5`` (whole-number columns: without a
fraction) and times like ``2025-01-14 09:30:00``, in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.csv import CSV_OPTIONS
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import RawSources

WRITTEN_AS = {
    T.LongType: r"^-?[0-9]+\z",
    T.DoubleType: r"^-?[0-9]+([.][0-9]+)?\z",
    T.TimestampType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def _value(text: Column, dtype: T.DataType) -> Column:
    """The value that a text states, or NULL if it isn't one of the type."""
    if isinstance(dtype, T.StringType):
        return text
    stated = F.concat(text, F.lit("Z")) if isinstance(dtype, T.TimestampType) else text
    return F.when(text.rlike(WRITTEN_AS[type(dtype)]), stated.try_cast(dtype))


def _fields(record: Column, schema: T.StructType) -> Column:
    """The values of a record as text, by column name."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return F.from_csv(record, text.simpleString()[7:-1].replace(":", " "), {**CSV_OPTIONS, "header": "false", "multiLine": "true"})


def _count_values(record: Column) -> Column:
    """Values in a record: one more than its commas outside quotes."""
    return F.char_length(F.regexp_replace(F.regexp_replace(record, '"[^"]*"', ""), "[^,]", "")) + 1


def _problem(name: str) -> Column:
    """Why a record of this source is malformed; an empty string if it isn't."""
    schema = SOURCE_SCHEMAS[name]
    text = F.col(f"fields.{name}")
    wrong = [F.when(F.nullif(text[f.name], F.lit("")).isNotNull() & _value(text[f.name], f.dataType).isNull(), F.lit(f"unreadable {f.name}")) for f in schema.fields]
    extra = F.when(_count_values(F.col("record")) > len(schema.fields), F.lit("extra values"))
    return F.concat_ws("; ", extra, *wrong)


def read_records(records: DataFrame) -> DataFrame:
    """Add ``fields`` (texts by source and column) and ``reason`` (why the record is malformed, else NULL).

    ``records`` has the columns record_id, source and record.
    """
    fields = [F.when(F.col("source") == name, _fields(F.col("record"), schema)).alias(name) for name, schema in SOURCE_SCHEMAS.items()]
    reason = F.lit("unknown source")
    for name in SOURCE_SCHEMAS:
        reason = F.when(F.col("source") == name, _problem(name)).otherwise(reason)
    read = records.select("record_id", "source", "record", F.struct(*fields).alias("fields"))
    return read.withColumn("reason", F.nullif(F.coalesce(reason, F.lit("no record")), F.lit("")))


def well_formed(read: DataFrame) -> RawSources:
    """The rows that well-formed records state, repeats included, as a bundle of sources."""
    frames = {}
    for name, schema in SOURCE_SCHEMAS.items():
        text = F.col(f"fields.{name}")
        values = [_value(F.nullif(text[f.name], F.lit("")), f.dataType).alias(f.name) for f in schema.fields]
        frames[name] = read.where((F.col("source") == name) & F.col("reason").isNull()).select(*values)
    return RawSources(**frames)


def malformed(read: DataFrame) -> DataFrame:
    """The malformed records as delivered, with the reason."""
    return read.where(F.col("reason").isNotNull()).select("record_id", "source", "record", "reason")
