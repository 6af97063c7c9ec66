"""Document fingerprints by winnowing.

Each run of ``gram`` words is hashed, and every window of ``window`` successive
hashes selects its smallest, the rightmost of equals. Two texts that share
``gram + window - 1`` words in a row are certain to share a selected hash. The
position of each selected hash is kept, so a match can be located.

A selected gram is one integer: the upper bits hold the hash, the lower ones count
positions backwards, so the minimum of a window is the rightmost smallest hash.
Only built-in functions are used, and nothing is shuffled.

Defined results: NULL and blank texts have an empty fingerprint; two empty ones are
alike (1.0). A text shorter than a gram is hashed as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 27
_POSITIONS = (1 << _POSITION_BITS) - 1
_SPACES = "' \\t\\n\\u000b\\f\\r'"


def with_fingerprint(rows: DataFrame, text: str, name: str, gram: int = 3, window: int = 6) -> DataFrame:
    """Add ``name``: the selected grams of ``text`` in order, as packed integers."""
    kept = [F.col(f"`{c}`") for c in rows.columns if c != name]
    trimmed = f"trim(BOTH {_SPACES} FROM coalesce(`{text}`, ''))"
    rows = rows.select(*kept, F.expr(f"split({trimmed}, '[ \\\\t-\\\\r]+')").alias("_words"))
    words = ", ".join(["w"] + [f"_words[i + {k}]" for k in range(1, gram)])
    packed = lambda value, at: f"({value} & {~_POSITIONS}L) | ({_POSITIONS}L - {at})"
    grams = (
        f"CASE WHEN size(_words) >= {gram} THEN "
        f"transform(slice(_words, 1, size(_words) - {gram - 1}), (w, i) -> {packed(f'xxhash64({words})', 'i')}) "
        f"WHEN _words[0] = '' THEN CAST(array() AS array<bigint>) ELSE array({packed('xxhash64(_words)', '0')}) END"
    )
    rows = rows.select(*kept, F.expr(grams).alias("_grams"))
    rows, width = rows.select(*kept, F.col("_grams").alias("_low"), F.size("_grams").alias("_n")), 1
    while width < window:  # minima over ever wider windows
        step = min(width, window - width)
        rows = rows.select(*kept, "_n", F.expr(f"transform(_low, (g, i) -> least(g, get(_low, i + {step})))").alias("_low"))
        width += step
    return rows.select(*kept, F.expr(f"array_distinct(slice(_low, 1, greatest(least(_n, 1), _n - {window - 1})))").alias(name))


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda g: F.shiftright(g, _POSITION_BITS)))


def positions(fingerprint: str) -> Column:
    """The word at which each selected gram starts."""
    return F.transform(fingerprint, lambda g: (F.lit(_POSITIONS) - g.bitwiseAND(F.lit(_POSITIONS))).cast("int"))


def as_text(fingerprint: str) -> Column:
    """The fingerprint as hexadecimal numbers separated by spaces."""
    return F.array_join(F.transform(fingerprint, F.hex), " ")


def likeness(one: str, other: str) -> Column:
    """The share of common hashes among all hashes of two sets, 0 to 1."""
    common, every = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)
