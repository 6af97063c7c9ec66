"""Filtering on columns that are costly to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """The rows that meet the condition, as ``where`` gives them.

    The optimizer moves a filter below the projections that compute its columns
    and repeats their expressions in it, inside array functions once per element.
    A generator, which yields one row or none, stays where it is.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    return rows.select(F.explode(F.when(condition, F.array(row))).alias("row")).select("row.*")
