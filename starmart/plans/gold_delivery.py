"""The nine gold tables kept up to date by deliveries.

Beside the star schema lie partial results that can be merged: counts, exact
sums and spreads of ratings per user and per movie, rows per day, prediction errors per
movie, and the distinct pairs of users and movies. A delivery reduces only the fact rows
it adds to the same form and merges them in; the gold tables then follow from
the partial results and the dimensions. Earlier fact rows are read by neither step.

Rows whose movie isn't in the catalog may still get a key, so they are not part of
the stored results. There are few of them, and they are reduced again each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import exact_ratio, exact_sum, merge_exact_sums, round_half_away
from starmart.operators.metrics import (
    kpis_of,
    period_volume_of,
    scorable,
    tag_error_of,
    tag_performance_of,
    titles_of,
)
from starmart.plans import gold
from starmart.plans.delivery import StoredTables, load_delivery, open_tables, store_star, unlisted
from starmart.session import run_jobs, work_root
from starmart.sources.tables import RawSources

COUNTS_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, observations_after bigint"
#: Column with each gold table's number of observations; ties leave that of the best titles open.
OBSERVATIONS = {name: "total_ratings" for name in gold.GOLD_TABLES} | {
    "top_10_movies": None,
    "recommendation_quality": "total_observations",
    "error_by_genre": "total_predictions",
    "error_by_movie": "total_predictions",
}
#: Stored results and the column that they have one row for each value of.
BY_KEY = {"ratings_by_user": "user_sk", "ratings_by_movie": "movie_sk", "ratings_by_day": "date_sk", "beliefs_by_user": "user_sk", "errors_by_movie": "movie_sk"}
#: Stored pairs of user and movie, and the results that count them.
PAIRS = {"rated_pairs": "ratings_by_user", "seen_pairs": "beliefs_by_user"}


def _rating_parts(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("n"),
        exact_sum("rating").alias("total"),
        (F.var_pop("rating") * F.count("rating")).alias("m2"),
        F.min("rating_timestamp").alias("first"),
        F.max("rating_timestamp").alias("last"),
    )


def _reduced(ratings: DataFrame, beliefs: DataFrame) -> dict[str, DataFrame]:
    """Partial results of some fact rows, by name."""
    scored = scorable(beliefs, "system_predict_rating", "user_predict_rating")
    e = F.col("system_predict_rating") - F.col("user_predict_rating")
    return {
        "ratings_by_user": _rating_parts(ratings, "user_sk"),
        "ratings_by_movie": _rating_parts(ratings, "movie_sk"),
        "ratings_by_day": ratings.groupBy("date_sk").agg(F.count(F.lit(1)).alias("rows")),
        "beliefs_by_user": beliefs.groupBy("user_sk").agg(F.count(F.lit(1)).alias("rows")),
        "errors_by_movie": scored.groupBy("movie_sk").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.abs(e) <= 0.5).alias("close"),
            exact_sum(F.abs(e)).alias("absolute"),
            exact_sum(e * e).alias("squared"),
            exact_sum(e).alias("signed"),
        ),
    }


def _pairs(ratings: DataFrame, beliefs: DataFrame) -> dict[str, DataFrame]:
    both = "user_sk IS NOT NULL AND movie_sk IS NOT NULL"
    pair = ["user_sk", "movie_sk"]
    return {"rated_pairs": ratings.where(both).select(*pair).distinct(), "seen_pairs": beliefs.where(both).where("is_seen = 1").select(*pair).distinct()}


def _merge(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Two partial results as one; each has one row a key at most."""
    rows = one.unionByName(other, allowMissingColumns=True)
    sums = ("total", "absolute", "squared", "signed")
    found = [F.sum(c).alias(c) for c in ("rows", "n", "close", "movies") if c in rows.columns]
    found += [merge_exact_sums(c).alias(c) for c in sums if c in rows.columns]
    if "m2" in rows.columns:
        # Squared deviations from the common mean: those from both means, and what lies between the means.
        rows = rows.withColumn("mean", exact_ratio(F.col("total"), F.col("n")))
        n, gap = F.sum("n").cast("double"), F.max("mean") - F.min("mean")
        between = gap * gap * (n * n - F.sum(F.col("n").cast("double") * F.col("n"))) / (F.lit(2.0) * n)
        found += [F.when(F.sum("n") > 0, F.coalesce(F.sum("m2"), F.lit(0.0)) + between).alias("m2"), F.min("first").alias("first"), F.max("last").alias("last")]
    return rows.groupBy(key).agg(*found)


def _with_pairs(parts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Partial results of users with the number of their new pairs added as ``movies``."""
    counts = pairs.groupBy("user_sk").agg(F.count(F.lit(1)).alias("movies"))
    return parts.join(counts, "user_sk", "left").na.fill(0, ["movies"])


def _gold(parts: dict[str, DataFrame], dim_movie: DataFrame, dim_user: DataFrame, dim_date: DataFrame) -> dict[str, DataFrame]:
    """The gold tables from the partial results of all fact rows."""

    def stats(name: str, key: str) -> DataFrame:
        mean = exact_ratio(F.col("total"), F.col("n")).alias("_avg")
        return parts[name].select(key, F.col("n").alias("_n"), mean, F.col("m2").alias("_m2"), F.col("first").alias("_first"), F.col("last").alias("_last"))

    known = parts["ratings_by_movie"].where("movie_sk IS NOT NULL")
    summary = known.select("movie_sk", F.col("rows").alias("_rows"), F.col("total").alias("_sum"), F.col("n").alias("_cnt"))
    titles = titles_of(summary, dim_movie, "movie_sk", "title", gold.MIN_TITLE_ROWS)
    users, beliefs, errors = parts["ratings_by_user"], parts["beliefs_by_user"], parts["errors_by_movie"]
    metrics = lambda: [
        round_half_away(exact_ratio(merge_exact_sums("absolute"), F.sum("rows")), 4).alias("mae"),
        round_half_away(F.sqrt(exact_ratio(merge_exact_sums("squared"), F.sum("rows"))), 4).alias("rmse"),
        round_half_away(exact_ratio(merge_exact_sums("signed"), F.sum("rows")), 4).alias("bias"),
        round_half_away(F.try_divide(F.sum("close"), F.sum("rows")), 4).alias("accuracy_rate"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n"),
    ]
    by_tag = errors.where("movie_sk IS NOT NULL").select("movie_sk", F.col("absolute").alias("_sum"), F.col("rows").alias("_cnt"))
    return {
        "user_kpis": gold.user_columns(
            kpis_of(dim_user.select("user_sk"), stats("ratings_by_user", "user_sk"), "user_sk", beliefs.select("user_sk", F.col("rows").alias("_k"))),
            users.select("user_sk", F.col("movies").alias("total_movies_rated")),
            beliefs.select("user_sk", F.col("movies").alias("total_movies_seen")),
        ),
        "movie_kpis": gold.movie_columns(kpis_of(dim_movie.select("movie_sk", "title"), stats("ratings_by_movie", "movie_sk"), "movie_sk")),
        "top_10_movies": gold.best_titles(titles),
        "genre_performance": gold.genre_columns(tag_performance_of(summary, dim_movie, "movie_sk", "genres")),
        "ratings_temporal": period_volume_of(parts["ratings_by_day"].withColumnRenamed("rows", "_n"), dim_date, "total_ratings"),
        "movies_50_plus": gold.most_rated_titles(titles),
        "recommendation_quality": gold.quality_columns(errors.agg(*metrics())),
        "error_by_genre": gold.genre_error_columns(tag_error_of(by_tag, dim_movie, "movie_sk", "genres")),
        "error_by_movie": errors.groupBy("movie_sk").agg(*metrics()).select("movie_sk", F.col("mae").alias("mae_movie"), F.col("n").alias("total_predictions")),
    }


def _refresh_gold(tables: StoredTables, folders: dict[str, list[tuple[str, int]]]) -> dict[str, list[tuple[str, int]]]:
    """Merge the fact rows that ``folders`` adds to ``tables`` into the partial results, and write the gold tables anew."""
    spark = tables.spark
    work_root(spark)  # a checkpoint folder must exist before checkpoint()
    now = StoredTables(spark, tables.root, dict(folders))
    added = StoredTables(spark, tables.root, {name: [p for p in parts if p not in tables.folders.get(name, [])] for name, parts in folders.items()})
    facts = added.read("fact_user_rating"), added.read("fact_belief")

    pairs = {}
    for name, rows in _pairs(*facts).items():
        earlier = tables.read(name)
        pairs[name] = rows if earlier is None else rows.join(earlier, ["user_sk", "movie_sk"], "left_anti")
    done = run_jobs({name: (lambda name=name: tables.write(name, pairs[name])) for name in pairs})
    new = {name: [*tables.folders.get(name, []), part] for name, part in done.items()}

    reduced = _reduced(*facts)
    for name, counted in PAIRS.items():
        reduced[counted] = _with_pairs(reduced[counted], spark.read.parquet(done[name][0]))
    for name, key in BY_KEY.items():
        earlier = tables.read(name)
        reduced[name] = reduced[name] if earlier is None else _merge(earlier, reduced[name], key)
    done = run_jobs({name: (lambda name=name: tables.write(name, reduced[name])) for name in BY_KEY})
    new |= {name: [part] for name, part in done.items()}

    apart = _reduced(now.read(unlisted("fact_user_rating")), now.read(unlisted("fact_belief")))
    # Several gold tables share each part, so it is computed once.
    parts = {name: _merge(spark.read.parquet(done[name][0]), apart[name], key).checkpoint() for name, key in BY_KEY.items()}
    tables_now = _gold(parts, now.read("dim_movie"), now.read("dim_user"), now.read("dim_date"))
    done = run_jobs({name: (lambda name=name: tables.write(name, tables_now[name])) for name in gold.GOLD_TABLES})
    return new | {name: [part] for name, part in done.items()}


def store_gold(spark: SparkSession, src: RawSources, root: str) -> StoredTables:
    """Store the star schema of the sources, the partial results and the gold tables, ready for deliveries."""
    tables = store_star(spark, src, root)
    return tables.publish("gold", tables.folders | _refresh_gold(StoredTables(spark, root), tables.folders))


def update_gold(spark: SparkSession, records: DataFrame, root: str, delivery_id: str | None = None) -> DataFrame:
    """Add a delivery to the star schema and bring the gold tables up to date, both at once.

    Returns one row per gold table: its rows before and after, and the summed
    ratings, predictions or observations it holds afterwards.
    """
    before = open_tables(spark, root)
    load_delivery(spark, records, root, delivery_id, before_publish=_refresh_gold)
    after = open_tables(spark, root)

    def observed(name: str) -> int | None:
        column = OBSERVATIONS[name]
        return after.read(name).agg(F.coalesce(F.sum(column), F.lit(0))).first()[0] if column else None

    seen = run_jobs({name: (lambda name=name: observed(name)) for name in gold.GOLD_TABLES})
    return spark.createDataFrame([(name, before.rows(name), after.rows(name), seen[name]) for name in gold.GOLD_TABLES], COUNTS_SCHEMA)
