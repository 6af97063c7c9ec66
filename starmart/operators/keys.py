"""Dense surrogate keys, numbered in parallel.

``row_number() OVER (ORDER BY k)`` without a partition moves every row into a
single task. ``dense_key`` gives the same numbering with the work spread over
range partitions:

1. range-partition the rows on the sort order and sort inside each partition;
2. materialise that layout with a reliable checkpoint, so partition bounds
   (which come from sampling) and row order are fixed for the next steps;
3. count the rows of each partition; a running sum over those few counts
   gives each partition its starting offset;
4. a row's key is its partition's offset plus its position in the partition.

The offsets table has one row per partition, so broadcasting it is safe at
any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import work_root

# monotonically_increasing_id() keeps the partition index in the bits above this shift.
_PARTITION_SHIFT = 33


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def dense_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column ``name`` numbering the rows 1..N in ``order_by`` order.

    Strings order by code point and NULL sorts first. Rows that tie on every
    ordering column take consecutive keys in an unspecified order. Duplicates
    are kept; deduplicate before calling if one key per value is wanted. The
    key column comes first, followed by the input columns.
    """
    work_root(df.sparkSession)  # a checkpoint folder must exist before checkpoint()
    # A unique last sort key lets the range partitioner split rows that tie on every ordering
    # column (for example many copies of one row) instead of sending them all to one task.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    order = _order(order_by) + [F.col("_tie").asc()]
    # Without an explicit count the range exchange uses the session's shuffle partitions and
    # adaptive execution may merge neighbouring ranges, which keeps them contiguous and ordered.
    ranged = tied.repartitionByRange(num_partitions, *order) if num_partitions else tied.repartitionByRange(*order)
    laid_out = ranged.sortWithinPartitions(*order).checkpoint(eager=True)

    tagged = laid_out.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.col(c) for c in df.columns],
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the window below runs over a handful of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + position + F.lit(1)).cast("long").alias(name),
        *[F.col(c) for c in df.columns],
    )


def small_dense_key(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """``row_number`` over the whole frame, for inputs with a known small bound.

    Use only where the number of rows is bounded independently of data volume
    (such as distinct calendar dates); the window runs in a single task.
    """
    w = Window.orderBy(*_order(order_by))
    return df.select(F.row_number().over(w).cast("long").alias(name), *[F.col(c) for c in df.columns])
