"""Swapping natural ids for dimension keys, with a size-checked join strategy."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rough width of one (id, key) entry in a broadcast hash table, in bytes.
BROADCAST_ROW_BYTES = 96
# Default ceiling on a broadcast lookup table, unless the session sets starmart.broadcast.maxBytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30,
          "t": 1 << 40, "tb": 1 << 40}


def parse_bytes(text: str) -> int:
    """A byte size as Spark settings write it: ``10485760``, ``10485760b``, ``64m``, ``1GB``, ``-1``."""
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", str(text))
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"not a byte size: {text!r}")
    return int(match.group(1)) * _UNITS[match.group(2).lower()]


def shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or 200 when it is not a plain number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return 200


def broadcast_budget_rows(spark) -> int:
    """How many lookup rows may be broadcast, from the session's byte budget.

    A negative ``spark.sql.autoBroadcastJoinThreshold`` switches broadcasting off.
    """
    if parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")) < 0:
        return 0
    budget = parse_bytes(spark.conf.get("starmart.broadcast.maxBytes", str(DEFAULT_BROADCAST_BYTES)))
    return max(budget, 0) // BROADCAST_ROW_BYTES


# Share of fact rows sampled to find ids hot enough to unbalance a shuffle join.
HOT_SAMPLE_FRACTION = 0.01


def hot_ids(fact: DataFrame, cols: list[str], partitions: int, fraction: float = HOT_SAMPLE_FRACTION) -> dict[str, dict]:
    """Per column, the ids that alone hold more than half a shuffle partition's share of ``fact``, from one sample.

    Each id comes with the number of parts to split its rows into, so that a
    part holds about half a partition's share. At most ``2 * partitions`` ids
    can pass the bar, so the result is bounded whatever the data size. The
    sample decides only how rows are routed; every row is still joined.
    """
    ids = F.explode(F.array(*[F.struct(F.lit(i).alias("col"), F.col(c).cast("string").alias("id")) for i, c in enumerate(cols)])).alias("at")
    counts = fact.select(*cols).sample(fraction=fraction, seed=17).select(ids).groupBy("at").count()
    top = counts.where("at.id IS NOT NULL").orderBy(F.col("count").desc()).limit(2 * partitions * len(cols)).collect()
    total = counts.where("at.col = 0").agg(F.sum("count")).first()[0] or 0
    bar = total / (2.0 * partitions)
    found: dict[str, dict] = {c: {} for c in cols}
    for row in top:
        if row["count"] > bar:
            found[cols[row["at"].col]][row["at"].id] = math.ceil(row["count"] / bar)
    return found


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key: str,
    dim_rows: int | None = None,
    hot: dict | None = None,
) -> DataFrame:
    """Left-join ``dim[key]`` onto ``fact`` where ``fact[fact_col] = dim[dim_col]``.

    Every fact row is kept; a row with no match, or a NULL id, gets a NULL key.
    A dimension row repeated under one id pairs with each of its fact rows.

    The dimension is broadcast only when its row count (given, or counted here
    on the usually materialised dimension) fits the broadcast budget. Beyond
    that both sides are shuffled on the id and a part number. The rows of a hot
    id (``hot``: its number of parts, see ``hot_ids``; found here if not given)
    and rows without an id are dealt to several parts by their contents, and the
    few dimension rows of hot ids are repeated for each part. So a movie holding
    a third of all ratings never lands in one task, and ``fact`` is read once.
    """
    spark = fact.sparkSession
    side = dim.select(F.col(dim_col).alias("_lookup_id"), F.col(key)).where(F.col("_lookup_id").isNotNull())
    rows = dim_rows if dim_rows is not None else side.count()
    if rows <= broadcast_budget_rows(spark):
        return fact.join(F.broadcast(side), fact[fact_col] == F.col("_lookup_id"), "left").drop("_lookup_id")

    partitions = shuffle_partitions(spark)
    if hot is None:
        hot = hot_ids(fact, [fact_col], partitions)[fact_col]

    def parts(col: str):
        """How many parts the rows of an id have."""
        if not hot:
            return F.lit(1)
        number = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
        return F.when(F.col(col).isin(list(hot)), number[F.col(col)]).otherwise(1)

    count = F.when(F.col(fact_col).isNull(), partitions).otherwise(parts(fact_col))
    dealt = fact.withColumn("_part", F.when(count > 1, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), count)).otherwise(0).cast("int"))
    side = side.withColumn("_lookup_part", F.explode(F.sequence(F.lit(0), parts("_lookup_id") - 1)))
    same = (F.col(fact_col) == F.col("_lookup_id")) & (F.col("_part") == F.col("_lookup_part"))
    return dealt.join(side, same, "left").drop("_lookup_id", "_lookup_part", "_part")
