"""Warn when a delivery's ratings or predictions are distributed unlike the earlier ones.

The values of each watched column are kept as a quantile sketch, a few
kilobytes whatever their number, with their exact count. A delivery is sketched
the same way and compared with what is stored. Its sketches can then be merged in,
so earlier rows are never read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.store import read_table, replace_table
from starmart.sources.tables import RawSources

WATCHED = {
    "rating_history": ("rating",),
    "additional_ratings": ("rating",),
    "beliefs": ("userElicitRatin", "userPredictRating", "systemPredictRating"),
    "recommendations": ("predictedRating",),
}
#: Size of a sketch: shares are off by about 0.001.
SKETCH_SIZE = 4000
#: Values by which a distribution is compared.
STEPS = 1000
TABLE = "value_profiles"


def profiles(src: RawSources) -> DataFrame:
    """``table_name``, ``column_name``, number of ``values`` and their ``sketch`` (NULL without values)."""
    frames = []
    for table, columns in WATCHED.items():
        found = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("values"), F.expr(f"kll_sketch_agg_double(CAST({c} AS DOUBLE), {SKETCH_SIZE})").alias("sketch")) for c in columns]
        rows = getattr(src, table).agg(F.array(*found).alias("found"))
        frames.append(rows.select(F.lit(table).alias("table_name"), F.explode("found").alias("at")).select("table_name", "at.*"))
    return reduce(DataFrame.unionByName, frames)


def store_profiles(src: RawSources, root: str) -> None:
    """Keep what later deliveries are compared with."""
    replace_table(profiles(src), root, TABLE)


def compare(earlier: DataFrame, new: DataFrame, limit: float = 0.1) -> DataFrame:
    """The largest difference between the shares of earlier and of new values up to any number, for each column."""
    key = ["table_name", "column_name"]
    sides = earlier.select(*key, F.col("values").alias("earlier_values"), F.col("sketch").alias("one"))
    sides = sides.join(new.select(*key, F.col("values").alias("new_values"), F.col("sketch").alias("other")), key)
    # Each side becomes as many values as there are steps, each standing for an equal share of its rows.
    shares = "array(" + ", ".join(f"{(i + 0.5) / STEPS}D" for i in range(STEPS)) + ")"
    both = sides.where("earlier_values > 0 AND new_values > 0")
    points = [both.select(*key, F.explode(F.expr(f"kll_sketch_get_quantile_double({side}, {shares})")).alias("value"), F.lit(sign).alias("sign")) for side, sign in (("one", 1), ("other", -1))]
    steps = points[0].union(points[1]).groupBy(*key, "value").agg(F.sum("sign").alias("step"))
    gap = F.abs(F.sum("step").over(Window.partitionBy(*key).orderBy("value"))) / STEPS
    distance = steps.withColumn("gap", gap).groupBy(*key).agg(F.max("gap").alias("distance"))
    out = sides.drop("one", "other").join(distance, key, "left")
    return out.select(*key, "earlier_values", "new_values", "distance", F.coalesce(F.col("distance") > limit, F.lit(False)).alias("drifted"))


def check_delivery(spark: SparkSession, delivered: RawSources, root: str, limit: float = 0.1, accept: bool = True) -> DataFrame:
    """Compare a delivery with the stored profiles; if ``accept``, add it to what the next one is compared with."""
    earlier, new = read_table(spark, root, TABLE), profiles(delivered).checkpoint()
    report = compare(earlier, new, limit).checkpoint()
    if accept:
        merged = earlier.unionByName(new).groupBy("table_name", "column_name")
        replace_table(merged.agg(F.sum("values").alias("values"), F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE})").alias("sketch")), root, TABLE)
    return report
