"""Typed reading of comma-separated source files.

The files have one header row and bind columns by position. Quoted fields
may hold commas, doubled quotes and line breaks; a record with missing
trailing fields gets NULL for them. Spark's own parse modes cannot accept
short records while rejecting bad ones (PERMISSIVE silently nulls a bad
number and drops extra fields, FAILFAST also rejects short records), so every
field is read as text, together with one overflow column, and then converted
with ``try_cast``. A record is *bad* when the overflow column holds a value
(extra fields) or a non-empty field does not convert to its declared type.
Empty fields are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.lines import read_lines_of_records

RECORD = "_record"
FILE = "_file"

# Reader options for the source files: header row, RFC 4180 quoting with doubled quotes,
# white space kept as written.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Timestamp text ending in a zone designator or offset.
ZONED = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        # timestamps without a zone are UTC, whatever the session time zone
        return F.when(text.rlike(ZONED), text.try_cast("timestamp")).otherwise(
            F.concat(text, F.lit("Z")).try_cast("timestamp")
        )
    return text.try_cast(dtype)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [T.StructField(RECORD, T.StringType())])


def read_text_fields(spark: SparkSession, path: str | list[str], schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Every declared field as text, the whole record where it has another number of fields, and the file it is in."""
    text, options = _text_schema(schema), {**CSV_OPTIONS, "columnNameOfCorruptRecord": RECORD}
    if not multi_line:
        return spark.read.schema(text).options(**options).csv(path).withColumn(FILE, F.input_file_name())
    record = F.from_csv("text", ", ".join(f"`{f.name}` string" for f in text.fields), {**options, "header": "false", "multiLine": "true"})
    return read_lines_of_records(spark, path).select(record.alias("record"), F.col("file").alias(FILE)).select("record.*", FILE)


@dataclass(frozen=True)
class Checked:
    """Typed columns, a bad-record flag and the reason for it."""

    typed: list[Column]
    bad: Column
    reason: Column


def check_fields(schema: T.StructType) -> Checked:
    typed, failures = [], []
    for f in schema.fields:
        text = F.col(f.name)
        value = _convert(text, f.dataType)
        typed.append(value.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"unparseable {f.name}")))
    # Short records are allowed. Every comma outside quotes starts another field, empty or not.
    unquoted = F.regexp_replace(RECORD, '"[^"]*"', "")
    commas = F.char_length(unquoted) - F.char_length(F.replace(unquoted, F.lit(","), F.lit("")))
    failures.append(F.when(commas >= len(schema.fields), F.lit("extra fields")))
    reason = F.concat_ws("; ", *failures)
    return Checked(typed, reason != F.lit(""), reason)


def read_raw(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    on_bad_row: str = "fail",
    multi_line: bool = True,
) -> DataFrame:
    """Read a source file with its declared schema.

    ``on_bad_row`` decides what happens to bad records: ``'fail'`` stops the
    query that reads them, ``'null'`` keeps them with the unparseable fields
    NULL and extra fields dropped, ``'quarantine'`` leaves them out (read them
    with ``read_quarantined``). ``multi_line`` allows quoted line breaks. Large
    files are then still read by several tasks, but twice, so turn it off for
    files known to hold no line breaks inside fields.
    """
    raw = read_text_fields(spark, path, schema, multi_line)
    checked = check_fields(schema)
    if on_bad_row == "null":
        return raw.select(*checked.typed)
    if on_bad_row == "quarantine":
        return raw.where(~checked.bad).select(*checked.typed)
    if on_bad_row == "fail":
        message = F.concat(F.lit("bad record in "), F.col(FILE), F.lit(": "), checked.reason)
        return raw.where(F.assert_true(~checked.bad, message).isNull()).select(*checked.typed)
    raise ValueError(f"on_bad_row must be 'fail', 'null' or 'quarantine', not {on_bad_row!r}")


def read_quarantined(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    source: str,
    multi_line: bool = True,
) -> DataFrame:
    """The bad records of a source file, kept as text.

    Columns: source, file, reason, fields (the declared fields as written) and
    record (the whole text of a record whose number of fields differs).
    """
    raw = read_text_fields(spark, path, schema, multi_line)
    checked = check_fields(schema)
    fields = F.array(*[F.col(f.name) for f in schema.fields])
    return raw.where(checked.bad).select(
        F.lit(source).alias("source"),
        F.col(FILE).alias("file"),
        checked.reason.alias("reason"),
        fields.alias("fields"),
        F.col(RECORD).alias("record"),
    )


# Writer options that produce files the reader above reads back unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a frame as header-row CSV files the reader reads back unchanged (NULL as an empty field)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
