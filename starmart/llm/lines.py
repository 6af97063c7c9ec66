"""Removal of runs of lines that occurred earlier, found by winnowing line hashes.

A line goes if it lies in a run that also starts earlier: in a document with a
smaller id, or further up in the same document. A run has ``run`` lines, or fewer
that together hold more than ``words`` words, so that a long passage goes even if it
is a single line, while short lines such as headings stay unless their neighbours
repeat too.

Each window of consecutive lines that makes a run selects its smallest line hash, the
rightmost of equals, as fingerprint. Equal windows select the same line at the
same place, so a repeated run is certain to share a fingerprint. Fingerprints are
counted first; only those that occur at several places are joined back and
extended both ways, to the windows that selected them. Windows meet by the hash
of their lines, so a run repeated in n documents costs n rows, not n squared.

All steps are built-in functions; counting and finding the earliest window are
combined before the shuffle, so one very common line loads no single task.

Defined results: a NULL text stays NULL. Blank lines are skipped when runs are
compared; those inside a removed run go with it. Rows that repeat an id and text are one document; rows without an id come
first. All input columns are returned as they were, but for the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import work_root

_SPACES = "' \\t\\n\\u000b\\f\\r'"


def _spans(size: int, run: int, words: int) -> str:
    """All windows of ``size`` lines in ``_l`` that make a run, as an array."""
    members = [f"get(_l, i + {k})" for k in range(size)]
    hashes = ", ".join(f"{m}.h" for m in members)
    # Rightmost of equals: the smallest hash, then the largest line number.
    chosen = f"array_min(array({', '.join(f'struct({m}.h AS h, -{m}.at AS back)' for m in members)}))"
    enough = "true" if size == run else f"{' + '.join(f'{m}.words' for m in members)} > {words}"
    return (
        f"transform(filter(sequence(0, size(_l)), i -> i + {size} <= size(_l) AND {enough}), i -> struct({members[0]}.at AS first, "
        f"{members[-1]}.at AS last, {chosen} AS chosen, xxhash64({hashes}) AS content))"
    )


def windows(docs: DataFrame, run: int, words: int, doc_id: str, text: str) -> DataFrame:
    """One row per window of lines that makes a run: its document, first and last line, fingerprint with its line, and content hash."""
    body = F.col(f"`{text}`").cast("string")
    lines = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(body).alias("check"), F.split(body, "\n").alias("_lines"))
    blank = f"trim(BOTH {_SPACES} FROM l) = ''"
    count = f"size(split(trim(BOTH {_SPACES} FROM l), '[ \\\\t-\\\\r]+'))"
    lines = lines.select(
        "doc_id",
        "check",
        F.expr(f"filter(transform(_lines, (l, i) -> struct(i AS at, xxhash64(l) AS h, {count} AS words, {blank} AS blank)), l -> NOT l.blank)").alias("_l"),
    )
    spans = F.expr(f"concat({', '.join(_spans(size, run, words) for size in range(1, run + 1))})")
    spans = lines.where(F.size("_l") > 0).select("doc_id", "check", F.explode(spans).alias("w"))
    return spans.select("doc_id", "check", "w.first", "w.last", F.col("w.chosen.h").alias("fingerprint"), (-F.col("w.chosen.back")).alias("at"), "w.content")


def _several(rows: DataFrame, key: str, place: Column) -> DataFrame:
    """The keys found at more than one place, with the earliest place."""
    ends = rows.groupBy(key).agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    return ends.where(~F.col("earliest").eqNullSafe(F.col("latest"))).select(key, "earliest")


def repeated_runs(docs: DataFrame, run: int = 3, words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``check`` and the ``first`` and ``last`` line of every window that also occurs earlier."""
    every = windows(docs, run, words, doc_id, text).checkpoint()
    shared = _several(every, "fingerprint", F.struct("doc_id", "check", "at")).select("fingerprint")
    # Around a shared fingerprint, the match extends as far as windows holding it are equal.
    around = every.join(shared, "fingerprint", "left_semi")
    place = F.struct("doc_id", "check", "first")
    return around.join(_several(around, "content", place), "content").where(~place.eqNullSafe(F.col("earliest"))).select("doc_id", "check", "first", "last")


def remove_lines(docs: DataFrame, run: int = 3, doc_id: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """Each input row as a struct ``doc``, its remaining ``text``, and ``n_lines`` and ``n_removed``."""
    work_root(docs.sparkSession)
    runs = repeated_runs(docs, run, words, doc_id, text).groupBy("doc_id", "check")
    runs = runs.agg(F.collect_set(F.struct("first", "last")).alias("_runs"))  # bounded by the document's lines
    # A short run may lie inside a longer one. First and last lines sorted apart cover the same lines in order.
    runs = runs.withColumn("_runs", F.expr("zip_with(sort_array(_runs.first), sort_array(_runs.last), (a, b) -> struct(a AS first, b AS last))"))
    body = F.col(f"`{text}`").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), body.alias("_text"), F.col(f"`{doc_id}`").alias("_id"), F.xxhash64(body).alias("_check"))
    rows = rows.join(runs, rows["_id"].eqNullSafe(runs["doc_id"]) & (rows["_check"] == runs["check"]), "left")
    rows = rows.select("doc", "_text", "_runs", F.split("_text", "\n").alias("_lines"))
    # What stays are the stretches before, between and after the runs, which start and end in the same order.
    stretches = (
        "transform(sequence(0, size(_runs)), j -> slice(_lines, coalesce(get(_runs, j - 1).last + 1, 0) + 1, "
        "greatest(0, coalesce(get(_runs, j).first, size(_lines)) - coalesce(get(_runs, j - 1).last + 1, 0))))"
    )
    rows = rows.withColumn("_kept", F.expr(f"CASE WHEN _runs IS NULL THEN _lines ELSE flatten({stretches}) END"))
    count = lambda lines: F.coalesce(F.when(F.col(lines).isNotNull(), F.size(lines)), F.lit(0)).cast("long")
    return rows.select(
        "doc",
        F.when(F.col("_runs").isNull(), F.col("_text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
        count("_lines").alias("n_lines"),
        (count("_lines") - count("_kept")).alias("n_removed"),
    )


def drop_repeated_lines(docs: DataFrame, run: int = 3, doc_id: str = "doc_id", text: str = "text", words: int = 50) -> DataFrame:
    """The documents, with their own columns, without the lines of repeated runs. A text may become empty."""
    rows = remove_lines(docs, run, doc_id, text, words)
    return rows.select(*[F.col("text").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
