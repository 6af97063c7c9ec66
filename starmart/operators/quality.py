"""General data-quality checks.

Each check returns a small DataFrame (most return exactly one row). Counts
that need grouping pre-aggregate on the map side, so a hot key collapses to
one partial row per task before any shuffle. One-row results are combined by
a union and a tiny aggregate rather than by a join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import round_half_away


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def labelled(df: DataFrame, label: str | None, name: str = "check_type") -> DataFrame:
    """Prefix a check result with a constant label column."""
    if label is None:
        return df
    return df.select(F.lit(label).alias(name), *df.columns)


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames must have distinct column names. They are stacked (each row
    padded with NULLs) and collapsed with ``max``, which keeps each column's
    only value.
    """
    cols = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(df: DataFrame, col: Column | str, name: str) -> DataFrame:
    """Exact number of distinct non-NULL values, as one row."""
    c = _col(col)
    values = df.select(c.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return values.agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], label: str | None = None, name: str = "issues") -> DataFrame:
    """Number of key groups held by more than one row (NULL is a value of its own)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return labelled(groups.where(F.col("_rows") > 1).agg(F.count(F.lit(1)).alias(name)), label)


def null_counts(df: DataFrame, cols: Mapping[str, str], label: str | None = None) -> DataFrame:
    """One NULL count per column; ``cols`` maps output name -> column."""
    return labelled(df.agg(*[F.count_if(F.col(c).isNull()).alias(out) for out, c in cols.items()]), label)


def out_of_range(col: Column | str, lo: float, hi: float) -> Column:
    """True for a non-NULL value below ``lo`` or above ``hi`` (the bounds are valid)."""
    c = _col(col)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def out_of_domain(col: Column | str, allowed: Sequence) -> Column:
    """True for a non-NULL value outside ``allowed``."""
    c = _col(col)
    return c.isNotNull() & ~c.isin(*allowed)


def range_violations(df: DataFrame, col: str, lo: float, hi: float, label: str | None = None, name: str = "issues") -> DataFrame:
    return labelled(df.agg(F.count_if(out_of_range(col, lo, hi)).alias(name)), label)


def rule_violations(df: DataFrame, rules: Mapping[str, Column], label_name: str = "check_type", name: str = "issues") -> DataFrame:
    """Count rows breaking each rule in one pass, then one row per rule."""
    counts = df.agg(*[F.count_if(rule).alias(f"_r{i}") for i, rule in enumerate(rules.values())])
    pairs = ", ".join(f"'{label}', _r{i}" for i, label in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) AS ({label_name}, {name})")


def value_counts(df: DataFrame, col: Column | str, name: str, label: str | None = None, where: Column | None = None) -> DataFrame:
    """Rows per distinct value of ``col`` (NULL is a value), ascending, NULL first."""
    src = df.where(where) if where is not None else df
    c = _col(col)
    out = src.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias("qtd")).orderBy(F.col(name).asc_nulls_first())
    return labelled(out, label)


def count_parity(left: DataFrame, right: DataFrame, label: str | None = None) -> DataFrame:
    """Two one-row counts side by side."""
    return labelled(one_row(left, right), label)


def key_coverage(facts: Mapping[str, DataFrame], dim: DataFrame, key: str, prefix: str, fact_name: str, dim_name: str) -> DataFrame:
    """Distinct non-NULL keys of each fact beside the dimension's row count.

    One row per fact, labelled ``prefix + fact label``.
    """
    dim_rows = row_count(dim, dim_name)
    rows = [
        labelled(one_row(distinct_count(df, key, fact_name), dim_rows), f"{prefix}{tag}")
        for tag, df in facts.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def approx_key_coverage(
    facts: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    lg_k: int = 16,
) -> DataFrame:
    """Estimated distinct keys of every (entity, fact) pair beside exact dimension sizes.

    ``dims`` maps an entity name to its dimension, whose key is ``<entity>_sk``.
    Each fact is scanned once: HyperLogLog sketches with 2**lg_k buckets
    (relative standard error about 1.04 / 2**(lg_k / 2), 0.4% for the default)
    are built per task and merged, so no raw key is shuffled. Rows are labelled
    ``<entity>_coverage_<fact>``; columns check_type, fact_estimate, dim_count.
    """
    frames = [
        fact.agg(
            *[F.hll_sketch_estimate(F.hll_sketch_agg(f"{ent}_sk", lg_k)).alias(f"_est_{ent}_{tag}") for ent in dims]
        )
        for tag, fact in facts.items()
    ]
    frames += [row_count(dim, f"_dim_{ent}") for ent, dim in dims.items()]
    pairs = [(ent, tag) for tag in facts for ent in dims]
    args = ", ".join(
        f"'{ent}_coverage_{tag}', CAST(_est_{ent}_{tag} AS DOUBLE), _dim_{ent}" for ent, tag in pairs
    )
    return one_row(*frames).selectExpr(f"stack({len(pairs)}, {args}) AS (check_type, fact_estimate, dim_count)")


def orphan_keys(fact: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """Fact rows for which ``key NOT IN (SELECT key FROM dim)`` is true.

    SQL three-valued logic: with an empty dimension every row counts; if the
    dimension holds a NULL key nothing counts; otherwise rows with a non-NULL
    key that matches no dimension key count. The fact is first reduced to one
    row per distinct key with its row count, so the anti join moves one row
    per key rather than one per fact row.
    """
    return orphans_from_key_rows(fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")), dim, key, name)


def orphans_from_key_rows(per_key: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
    """``orphan_keys`` given the fact's rows per key value (columns ``key``, ``_rows``)."""
    dim_keys = dim.select(key).where(F.col(key).isNotNull())
    unmatched = per_key.where(F.col(key).isNotNull()).join(dim_keys, key, "left_anti").agg(F.sum("_rows").alias("_unmatched"))
    total = per_key.agg(F.sum("_rows").alias("_total"))
    dim_stats = dim.agg(F.count(F.lit(1)).alias("_dim_rows"), F.count_if(F.col(key).isNull()).alias("_dim_nulls"))
    combined = one_row(unmatched, total, dim_stats)
    result = (
        F.when(F.col("_dim_rows") == 0, F.coalesce(F.col("_total"), F.lit(0)))
        .when(F.col("_dim_nulls") > 0, F.lit(0))
        .otherwise(F.coalesce(F.col("_unmatched"), F.lit(0)))
    )
    return combined.select(result.cast("long").alias(name))


def rounded_histogram(df: DataFrame, cols: Mapping[str, str], digits: int, top: int | None = None) -> DataFrame:
    """Rows per combination of values rounded to ``digits`` decimals (NULL is a value).

    Without ``top`` the buckets come in ascending order, NULL first; with
    ``top`` only the ``top`` most frequent buckets are kept, most frequent first.
    """
    keys = [round_half_away(c, digits).alias(out) for out, c in cols.items()]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("qtd"))
    order = [F.col(out).asc_nulls_first() for out in cols]
    if top is None:
        return counts.orderBy(*order)
    return counts.orderBy(F.col("qtd").desc(), *order).limit(top)
