"""Decimal rounding that does not depend on the engine's decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    The half is judged on ``v = value * 10**digits`` in double precision, so
    1.005 (whose product with 100 is 100.49999999999999) rounds down to 1.0
    and 2.675 (product exactly 267.5) rounds up to 2.68. ``|v| - floor(|v|)``
    is exact in double arithmetic, so comparing it with 0.5 decides the half
    without converting to decimal; the expression stays in generated code. A
    negative value that rounds to zero comes back as 0.0, never -0.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10**digits))
    v = c * scale
    magnitude = F.abs(v)
    whole = F.floor(magnitude).cast("double")
    rounded = F.when(magnitude - whole >= F.lit(0.5), whole + F.lit(1.0)).otherwise(whole)
    return F.signum(v) * rounded / scale + F.lit(0.0)


# Exact sums: values below FIXED_LIMIT in magnitude are scaled by 2**FIXED_BITS (exact for a
# double), rounded to an integer and split into three LIMB_BITS-bit limbs that are summed as
# 64-bit integers; each limb sum stays exact for up to 2**42 rows per group. Larger values are
# summed as 18-decimal fixed-point numbers.
FIXED_BITS = 55
FIXED_LIMIT = 128.0
LIMB_BITS = 21
WIDE = "decimal(38,18)"
# Values from this magnitude on, NaN and infinities are summed as plain doubles.
WIDE_LIMIT = 1e18


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column that does not depend on summation order.

    Doubles under 128 in magnitude (all ratings, predictions and their errors)
    are scaled by 2**55, which is exact, rounded to integers and summed in
    integer limbs, so their sum is the exact sum of the binary values; larger
    values are summed as 18-decimal numbers, and NaN, infinities and values
    of 1e18 or more as plain doubles (so they propagate as in any sum). Everything stays in 64-bit
    integer arithmetic inside generated code. The result is a struct of
    partial sums: merge several with ``merge_exact_sums`` and convert to a
    double once, at the end, with ``exact_ratio`` or ``exact_value``.
    """
    c = F.col(col) if isinstance(col, str) else col
    magnitude = F.abs(c)
    odd = F.isnan(c) | (magnitude >= F.lit(WIDE_LIMIT))
    small = ~odd & (magnitude < F.lit(FIXED_LIMIT))
    wide = ~odd & (magnitude >= F.lit(FIXED_LIMIT))
    # x * 2**55 is already an integer for |x| >= 0.25; rint only settles the last bit of tinier values
    scaled = F.when(small, F.rint(c * F.lit(float(2**FIXED_BITS))).cast("long"))
    mask = F.lit((1 << LIMB_BITS) - 1)
    return F.struct(
        F.sum(F.shiftright(scaled, 2 * LIMB_BITS)).alias("high"),
        F.sum(F.shiftright(scaled, LIMB_BITS).bitwiseAND(mask)).alias("mid"),
        F.sum(scaled.bitwiseAND(mask)).alias("low"),
        F.sum(F.when(wide, c.cast(WIDE))).alias("wide"),
        F.sum(F.when(odd, c)).alias("odd"),
    )


def merge_exact_sums(col: Column | str) -> Column:
    """Aggregate that adds several ``exact_sum`` results exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(*[F.sum(c[f]).alias(f) for f in ("high", "mid", "low", "wide", "odd")])


def exact_value(total: Column) -> Column:
    """The double nearest an ``exact_sum`` result (NULL when nothing was summed)."""
    limb = [total[f].cast("decimal(38,0)") for f in ("high", "mid", "low")]
    scaled = (
        limb[0] * F.lit(1 << (2 * LIMB_BITS)).cast("decimal(20,0)")
        + limb[1] * F.lit(1 << LIMB_BITS).cast("decimal(20,0)")
        + limb[2]
    )
    fixed = scaled.cast("double") / F.lit(float(2**FIXED_BITS))
    wide = total["wide"].cast("double")
    odd = total["odd"]
    return F.when(fixed.isNull() & wide.isNull() & odd.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(fixed, F.lit(0.0)) + F.coalesce(wide, F.lit(0.0)) + F.coalesce(odd, F.lit(0.0))
    )


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` in double precision for an ``exact_sum`` total; NULL when count is 0."""
    return F.when(count > 0, exact_value(total) / count.cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-NULL values, from an exact sum; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_ratio(exact_sum(c), F.count(c))
