"""The quality report: every single-number check of the star schema in one table.

Instead of running each check as its own query, the report makes one grouped
pass over each dimension and fact (GROUPING SETS: the empty set for row-level
counts such as NULLs, ranges, rules and rows, plus one set per key or grain
for repeated values and distinct keys; see ``operators.profile``). The keys of a
sound dimension run from 1 to its number of rows, so the same pass finds
orphans; only for other dimensions are they joined. The results are collected
into one wide row and unpivoted into ``(check_name, metric, observed, passed)``.

Pass rules: duplicate, NULL, range, rule and orphan counts pass when 0; both
rows of a parity check pass when its two counts are equal; both rows of a
coverage pair pass when the fact count is at most the dimension count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.profile import grouped_profile, key_rows, profile, summarize
from starmart.operators.quality import (
    approx_key_coverage,
    distinct_count,
    one_row,
    orphans_from_key_rows,
    out_of_domain,
    out_of_range,
    row_count,
)
from starmart.plans.checks import LOOSE_RANGE, SEEN_CODES, STAR_RANGE, observed_dates, source_user_ids
from starmart.plans.star import StarSchema
from starmart.sources.tables import RawSources


def _nulls(prefix: str, cols: dict[str, str]) -> dict[str, Column]:
    return {f"{prefix}_{out}": F.count_if(F.col(c).isNull()) for out, c in cols.items()}


_FK = {"null_user_sk": "user_sk", "null_movie_sk": "movie_sk", "null_date_sk": "date_sk"}
_FACT_TAGS = (("rating", "fact_user_rating"), ("belief", "fact_belief"), ("recommendation", "fact_recommendation"))
_ENTITIES = (("user", "dim_user", "users"), ("movie", "dim_movie", "movies"), ("date", "dim_date", "dates"))
_GRAIN_TIME = {"rating": "rating_timestamp", "belief": "belief_timestamp", "recommendation": "recommendation_timestamp"}


def _dimension_profile(dim: DataFrame, ent: str, natural: str) -> DataFrame:
    """Rows, NULL counts and repeated natural ids and keys of a dimension, in one grouped pass."""
    nulls = {"movie": {"null_movieId": "movieId", "null_movie_sk": "movie_sk", "null_title": "title"},
             "user": {"null_userId": "userId", "null_user_sk": "user_sk"},
             "date": {"null_date_sk": "date_sk", "null_full_date": "full_date"}}[ent]
    repeated = {f"{ent}_dup_{'date' if ent == 'date' else 'id'}": [natural], f"{ent}_dup_sk": [f"{ent}_sk"]}
    return profile(dim, repeated=repeated, row_counts=_nulls(ent, nulls), rows_name=f"{ent}_rows")


def _fact_profile(fact: DataFrame, tag: str, row_counts: dict[str, Column]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Rows, row-level counts, distinct keys and repeated grains of a fact, in one grouped pass.

    Returns the one-row summary, the grouped profile and its grouping columns
    (the grouped profile also gives rows per key for the orphan checks).
    """
    distinct = {f"cov_{ent}_{tag}": f"{ent}_sk" for ent, _, _ in _ENTITIES}
    repeated = {f"{tag}_dup_grain": ["user_sk", "movie_sk", _GRAIN_TIME[tag]]}
    sets = {**{n: [c] for n, c in distinct.items()}, **repeated}
    cols = ["user_sk", "movie_sk", "date_sk", _GRAIN_TIME[tag]]
    grouped = grouped_profile(fact, sets, row_counts)
    summary = summarize(grouped, cols, distinct, repeated, list(row_counts), f"{tag}_rows")
    return summary, grouped, cols


def _dense_keys(star: StarSchema) -> dict[str, int]:
    """The number of rows of each dimension whose keys are just 1 to that number."""
    stats = []
    for ent, dim, _ in _ENTITIES:
        key = F.col(f"{ent}_sk")
        found = getattr(star, dim).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"), F.min(key).alias("low"), F.max(key).alias("high"))
        stats.append(found.select(F.lit(ent).alias("ent"), "*"))
    return {r.ent: r.rows for r in reduce(DataFrame.union, stats).collect() if r.low == 1 and r.high == r.keys == r.rows}


def _wide_row(star: StarSchema, src: RawSources) -> DataFrame:
    # With dense keys, a rating's key is absent from its dimension if it lies outside the range; no join is needed.
    dense = _dense_keys(star)
    orphans = {f"orphan_{ent}s": F.count_if(~F.col(f"{ent}_sk").between(1, rows)) for ent, rows in dense.items()}
    rating, rating_groups, rating_cols = _fact_profile(
        star.fact_user_rating,
        "rating",
        {
            **orphans,
            **_nulls("rating", _FK),
            "rating_loose": F.count_if(out_of_range("rating", *LOOSE_RANGE)),
            "rating_star": F.count_if(out_of_range("rating", *STAR_RANGE)),
        },
    )
    belief, _, _ = _fact_profile(
        star.fact_belief,
        "belief",
        {
            **_nulls("belief", _FK),
            **_nulls(
                "belief",
                {"null_user_predict_rating": "user_predict_rating", "null_system_predict_rating": "system_predict_rating"},
            ),
            "belief_user_range": F.count_if(out_of_range("user_predict_rating", *STAR_RANGE)),
            "belief_system_range": F.count_if(out_of_range("system_predict_rating", *STAR_RANGE)),
            "belief_seen_invalid": F.count_if(out_of_domain("is_seen", SEEN_CODES)),
        },
    )
    recommendation, _, _ = _fact_profile(
        star.fact_recommendation,
        "recommendation",
        {
            **_nulls("recommendation", _FK),
            "recommendation_loose": F.count_if(out_of_range("predicted_rating", *LOOSE_RANGE)),
            "recommendation_star": F.count_if(out_of_range("predicted_rating", *STAR_RANGE)),
        },
    )
    frames = [
        _dimension_profile(star.dim_movie, "movie", "movieId"),
        _dimension_profile(star.dim_user, "user", "userId"),
        _dimension_profile(star.dim_date, "date", "full_date"),
        distinct_count(src.movies, "movieId", "movie_raw_distinct"),
        distinct_count(source_user_ids(src), "userId", "user_raw_distinct"),
        distinct_count(observed_dates(src), "full_date", "date_raw_distinct"),
        rating,
        belief,
        recommendation,
        row_count(src.rating_history, "rating_raw_history"),
        row_count(src.additional_ratings, "rating_raw_additional"),
        row_count(src.beliefs, "belief_raw"),
        row_count(src.recommendations, "recommendation_raw"),
    ]
    for ent, dim, _ in _ENTITIES:
        if ent in dense:
            continue
        per_key = key_rows(rating_groups, rating_cols, f"{ent}_sk")
        frames.append(orphans_from_key_rows(per_key, getattr(star, dim), f"{ent}_sk", f"orphan_{ent}s"))
    return one_row(*frames)


def _entries() -> list[tuple[str, str, str, str]]:
    """(check_name, metric, value column, pass rule in SQL over the wide row)."""
    e: list[tuple[str, str, str, str]] = []

    def zero(check: str, metric: str, col: str) -> None:
        e.append((check, metric, col, f"{col} = 0"))

    def pair(check: str, a: tuple[str, str], b: tuple[str, str], rule: str) -> None:
        e.append((check, a[0], a[1], rule))
        e.append((check, b[0], b[1], rule))

    zero("dq_movie_dup_id", "issues", "movie_dup_id")
    zero("dq_movie_dup_sk", "issues", "movie_dup_sk")
    for m in ("null_movieId", "null_movie_sk", "null_title"):
        zero("dq_movie_nulls", m, f"movie_{m}")
    pair("dq_movie_parity", ("raw_distinct", "movie_raw_distinct"), ("dim_count", "movie_rows"), "movie_raw_distinct = movie_rows")
    zero("dq_user_dup_id", "issues", "user_dup_id")
    zero("dq_user_dup_sk", "issues", "user_dup_sk")
    for m in ("null_userId", "null_user_sk"):
        zero("dq_user_nulls", m, f"user_{m}")
    pair("dq_user_parity", ("raw_distinct", "user_raw_distinct"), ("dim_count", "user_rows"), "user_raw_distinct = user_rows")
    zero("dq_date_dup_date", "issues", "date_dup_date")
    zero("dq_date_dup_sk", "issues", "date_dup_sk")
    for m in ("null_date_sk", "null_full_date"):
        zero("dq_date_nulls", m, f"date_{m}")
    pair(
        "dq_date_parity", ("raw_distinct_dates", "date_raw_distinct"), ("dim_count", "date_rows"), "date_raw_distinct = date_rows"
    )
    for m in _FK:
        zero("dq_rating_null_fks", m, f"rating_{m}")
    zero("dq_rating_range_loose", "issues", "rating_loose")
    pair(
        "dq_rating_parity",
        ("raw_count", "(rating_raw_history + rating_raw_additional)"),
        ("fact_count", "rating_rows"),
        "rating_raw_history + rating_raw_additional = rating_rows",
    )
    zero("dq_rating_dup_grain", "issues", "rating_dup_grain")
    for m in _FK:
        zero("dq_belief_null_fks", m, f"belief_{m}")
    for m in ("null_user_predict_rating", "null_system_predict_rating"):
        zero("dq_belief_null_measures", m, f"belief_{m}")
    pair("dq_belief_parity", ("raw_count", "belief_raw"), ("fact_count", "belief_rows"), "belief_raw = belief_rows")
    zero("dq_belief_dup_grain", "issues", "belief_dup_grain")
    for m in _FK:
        zero("dq_rec_null_fks", m, f"recommendation_{m}")
    zero("dq_rec_range_loose", "issues", "recommendation_loose")
    pair(
        "dq_rec_parity",
        ("raw_count", "recommendation_raw"),
        ("fact_count", "recommendation_rows"),
        "recommendation_raw = recommendation_rows",
    )
    zero("dq_rec_dup_grain", "issues", "recommendation_dup_grain")
    for ent, _, plural in _ENTITIES:
        for tag, _ in _FACT_TAGS:
            label = f"{ent}_coverage_{tag}"
            pair(
                f"dq_{ent}_coverage",
                (f"{label}.fact_{plural}", f"cov_{ent}_{tag}"),
                (f"{label}.dim_{plural}", f"{ent}_rows"),
                f"cov_{ent}_{tag} <= {ent}_rows",
            )
    for name in ("orphan_users", "orphan_movies", "orphan_dates"):
        zero(f"dq_{name}", name, name)
    zero("dq_rating_range", "issues", "rating_star")
    zero("dq_belief_rules", "USER_PREDICT_RANGE.issues", "belief_user_range")
    zero("dq_belief_rules", "SYSTEM_PREDICT_RANGE.issues", "belief_system_range")
    zero("dq_belief_rules", "IS_SEEN_INVALID.issues", "belief_seen_invalid")
    zero("dq_rec_range", "issues", "recommendation_star")
    return e


def quality_report(star: StarSchema, src: RawSources) -> DataFrame:
    """One row per reported number: check_name, metric, observed, passed."""
    entries = _entries()
    args = ", ".join(
        f"'{check}', '{metric}', CAST({value} AS BIGINT), ({rule})" for check, metric, value, rule in entries
    )
    return _wide_row(star, src).selectExpr(
        f"stack({len(entries)}, {args}) AS (check_name, metric, observed, passed)"
    )


# Checks that a build can fail on its own, by metric where only some of a check's numbers are meant.
_BUILD_CHECKS = {
    "dq_movie_dup_sk", "dq_user_dup_id", "dq_user_dup_sk", "dq_date_dup_date", "dq_date_dup_sk",
    "dq_rating_null_fks", "dq_belief_null_fks", "dq_rec_null_fks",
    "dq_movie_parity", "dq_user_parity", "dq_date_parity", "dq_rating_parity", "dq_belief_parity", "dq_rec_parity",
    "dq_user_coverage", "dq_movie_coverage", "dq_date_coverage",
    "dq_orphan_users", "dq_orphan_movies", "dq_orphan_dates",
}
_BUILD_METRICS = {"dq_movie_nulls": "null_movie_sk", "dq_user_nulls": "null_user_sk", "dq_date_nulls": "null_date_sk"}


def _unresolvable_keys(src: RawSources) -> DataFrame:
    """How many NULL keys of each kind the source rows account for: ``check_name``, ``metric``, ``allowed``.

    A catalog id listed n times turns a source row into n fact rows, so its
    missing user or time counts n times.
    """
    facts = {
        "dq_rating_null_fks": (src.rating_history, src.additional_ratings),
        "dq_belief_null_fks": (src.beliefs,),
        "dq_rec_null_fks": (src.recommendations,),
    }
    sources = [df.select(F.lit(check).alias("check_name"), "userId", "movieId", "tstamp") for check, dfs in facts.items() for df in dfs]
    per_movie = reduce(DataFrame.union, sources).groupBy("check_name", "movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("userId").isNull()).alias("no_user"),
        F.count_if(F.col("tstamp").isNull()).alias("no_time"),
    )
    listed = src.movies.groupBy("movieId").agg(F.count(F.lit(1)).alias("listed"))
    copies = F.coalesce("listed", F.lit(1))
    allowed = per_movie.join(listed, "movieId", "left").groupBy("check_name").agg(
        F.sum(F.col("no_user") * copies).alias("null_user_sk"),
        F.sum(F.when(F.col("listed").isNull(), F.col("rows")).otherwise(0)).alias("null_movie_sk"),
        F.sum(F.col("no_time") * copies).alias("null_date_sk"),
    )
    return allowed.unpivot("check_name", list(_FK), "metric", "allowed")


def build_report(report: DataFrame, src: RawSources) -> DataFrame:
    """The rows of a quality report that tell faults of the build from faults of the source data.

    Two rules are wider than in the full report. Parity checks pass when the
    table holds at least as many rows as the source, as repeated catalog ids
    and missing values rightly add rows. NULL keys of facts pass when source
    values that are missing, or movies not in the catalog, account for them.
    """
    metric = F.coalesce(*[F.when(F.col("check_name") == check, F.lit(m)) for check, m in _BUILD_METRICS.items()])
    kept = report.where(F.col("check_name").isin(*_BUILD_CHECKS) | (F.col("metric") == metric))
    source = F.col("metric").startswith("raw_")
    parity = kept.where(F.col("check_name").endswith("_parity")).groupBy("check_name").agg(
        (F.max(F.when(~source, F.col("observed"))) >= F.max(F.when(source, F.col("observed")))).alias("grown")
    )
    judged = kept.join(F.broadcast(parity), "check_name", "left").join(F.broadcast(_unresolvable_keys(src)), ["check_name", "metric"], "left")
    explained = F.col("observed") <= F.coalesce("allowed", F.lit(0))
    passed = F.when(F.col("check_name").endswith("_null_fks"), explained).otherwise(F.coalesce("grown", "passed"))
    return judged.select("check_name", "metric", "observed", passed.alias("passed"))


def gate_failures(report: DataFrame) -> DataFrame:
    """The report rows that did not pass."""
    return report.where(~F.col("passed"))


def estimated_key_coverage(star: StarSchema, lg_k: int = 16) -> DataFrame:
    """Estimated distinct user, movie and date keys of each fact beside exact dimension sizes.

    HyperLogLog sketches with 2**lg_k buckets: a relative standard error of
    about 0.4% by default, so estimates stay far inside a 5% tolerance. Nine
    rows, ``<entity>_coverage_<fact>``.
    """
    facts = {tag: getattr(star, fact) for tag, fact in _FACT_TAGS}
    dims = {ent: getattr(star, dim) for ent, dim, _ in _ENTITIES}
    return approx_key_coverage(facts, dims, lg_k)


__all__ = ["build_report", "estimated_key_coverage", "gate_failures", "quality_report"]
