"""Rule-based quality filtering with a ledger of failures.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a versioned choice of rules) is a bit
mask: changing the policy, or asking what a rule alone removes, never reads the
texts again.

Everything is built-in SQL functions; no step shuffles the texts.

Defined results: a NULL or blank text has no words, measures zero throughout
and fails ``few_words``. Repeated rows are judged one by one. Input columns are
kept inside the ``doc`` struct, so their names cannot clash with measurements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.filters import keep_rows

# Words are separated by a space or by the control characters tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = "[ \\t-\\r]+"


@dataclass(frozen=True)
class Rule:
    """A named condition (SQL over the measurements) that a bad document meets."""

    name: str
    fails_when: str


# The order fixes each rule's bit; append new rules at the end to keep stored ledgers readable.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 40 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("shouting", "2 * n_upper > word_chars"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is dropped if it fails any of them."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(name) for name in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_phrases"))
FULL_POLICY = Policy("full-1", tuple(r.name for r in RULES))


def _chars_left(text: Column, dropped: str) -> Column:
    return F.char_length(F.regexp_replace(text, dropped, "")).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``text`` to each row, which moves into a struct ``doc``.

    ``n_repeat_words`` counts the words lying in a three-word window that occurs
    at least twice in the text. Windows are compared by 64-bit hash.
    """
    body = F.coalesce(F.col(f"doc.{text}").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select("doc", body.alias("_text"))
    trimmed = F.trim(F.col("_text"), F.lit(SPACES))
    rows = rows.select(
        "doc",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.regexp_replace("_text", "[^#*$%&|<>\\p{Lu}]+", "").alias("_marks"),
    )
    rows = rows.select(
        "doc",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _chars_left(F.col("_marks"), "[^#*$%&|<>]").alias("n_symbols"),
        _chars_left(F.col("_marks"), "[#*$%&|<>]").alias("n_upper"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "CASE WHEN size(_words) < 4 THEN CAST(array() AS array<bigint>) ELSE "
            "transform(slice(_words, 1, size(_words) - 2), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2])) END"
        ).alias("_windows"),
    )
    # Most texts repeat no window; only the others pay for sorting windows with their places.
    rows = rows.withColumn("_repeats", F.size("_windows") > F.size(F.array_distinct("_windows")))
    rows = rows.withColumn(
        "_placed",
        F.expr(
            "CASE WHEN _repeats THEN sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) "
            "ELSE CAST(array() AS array<struct<h: bigint, i: int>>) END"
        ),
    )
    rows = rows.withColumn(
        "_starts",
        F.expr(
            "sort_array(transform(filter(_placed, (w, j) -> w.h <=> get(_placed, j - 1).h OR w.h <=> get(_placed, j + 1).h), "
            "w -> w.i))"
        ),
    )
    # Each window adds the words that the window before it did not cover.
    covered = F.expr(
        "aggregate(_starts, struct(0L AS n, -3 AS last), "
        "(acc, i) -> struct(acc.n + least(3, i - acc.last) AS n, i AS last), acc -> acc.n)"
    )
    return rows.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", covered.alias("n_repeat_words")
    )


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The measurements of each document and ``failures``, a bit mask of the rules it fails."""
    bits = F.lit(0).cast("long")
    for position, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails_when), F.lit(1 << position)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, text).withColumn("failures", bits)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES, failures: str = "failures") -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def keep_passing(docs: DataFrame, policy: Policy = FULL_POLICY, text: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    return keep_rows(ledger(docs, text=text).select("doc", "failures"), passes(policy)).select("doc.*")


def ablation(ledger_rows: DataFrame, policies: list[Policy], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule contributes to each policy.

    ``failing`` documents fail the rule, ``only_here`` of them fail no other rule
    of the policy, and would return if the rule were dropped. Documents are first
    counted per distinct failure mask, so the rest runs over a few rows.
    """
    masks = ledger_rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    spark = ledger_rows.sparkSession
    pairs = [(p.version, p.mask(rules), r.name, 1 << i) for p in policies for i, r in enumerate(rules) if r.name in p.rules]
    chosen = spark.createDataFrame(pairs, "policy string, mask long, rule string, bit long")
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return (
        masks.join(F.broadcast(chosen), hit)  # at most one row per policy and rule for each mask
        .groupBy("policy", "rule")
        .agg(F.sum("n").alias("failing"), F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("only_here"))
    )
