"""Deliveries added to a stored star schema, compared with a build over all rows."""

import csv
import datetime
import io

import pytest
from pyspark.sql import functions as F

from starmart.plans import delivery, gold, gold_delivery
from starmart.plans.star import DIMENSION_BUILDERS, DIMENSIONS, FACT_BUILDERS, FACTS, Dimensions
from starmart.sources.records import malformed, read_records, well_formed
from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.tables import RawSources, load_sources
from tests.helpers import assert_same

# Made-up records; the second value tells whether the record is well-formed.
RECORDS = [
    ("movies", '9000001,"Late, ""Great""\r\nDay (2024)",Drama|Comedy', True),
    ("movies", "9000001,Late Day (2024),", True),
    ("movies", "9000002", True),
    ("movies", "", True),
    ("movies", '"","",', True),
    ("movies", "9000003,Title,Drama,", False),
    ("rating_history", "new,9000001,4.5,2025-01-14 09:30:00", True),
    ("rating_history", "new,9000001,4,2025-01-14 09:30:00", True),
    ("rating_history", "new,9000001,-1", True),
    ("rating_history", 'new,9000001,"4,5",2025-01-14 09:30:00', False),
    ("rating_history", "new,9000001, 4,2025-01-14 09:30:00", False),
    ("rating_history", "new,9000001,1e3,2025-01-14 09:30:00", False),
    ("rating_history", "new,9000001,NaN,2025-01-14 09:30:00", False),
    ("rating_history", "new,9000001,4.0,2025-02-30 09:30:00", False),
    ("rating_history", "new,9000001,4.0,2025-01-14 24:30:00", False),
    ("rating_history", "new,9000001,4.0,2025-01-14T09:30:00", False),
    ("rating_history", "new,9000001,4.0,2025-01-14", False),
    ("elicitation_set", "9000001,12.0,1,2025-01-14 09:30:00", False),
    ("elicitation_set", "9000001,99999999999999999999,1,2025-01-14 09:30:00", False),
    ("elicitation_set", "9000001,12,1,1999-01-14 09:30:00", True),
    ("no such table", "1,2,3", False),
    ("recommendations", "new,2025-01-14 09:30:00,9000001,4.1234", True),
]


def _frame(spark, records):
    return spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(records)], "record_id bigint, source string, record string")


def test_records_are_read_or_set_aside(spark):
    read = read_records(_frame(spark, RECORDS))
    bad = {r.record_id: (r.source, r.record) for r in malformed(read).collect()}
    assert bad == {i: r[:2] for i, r in enumerate(RECORDS) if not r[2]}
    src = well_formed(read)
    titles = [tuple(r) for r in src.movies.collect()]
    assert titles == [("9000001", 'Late, "Great"\r\nDay (2024)', "Drama|Comedy"), ("9000001", "Late Day (2024)", None), ("9000002", None, None), (None,) * 3, (None,) * 3]
    assert [r.rating for r in src.rating_history.collect()] == [4.5, 4.0, -1.0]
    at = src.recommendations.select(F.unix_micros("tstamp")).first()[0]
    assert at == datetime.datetime(2025, 1, 14, 9, 30, tzinfo=datetime.timezone.utc).timestamp() * 1_000_000


def _plain(row, name):
    """What Python's csv module reads, for the well-formed records of a delivery."""
    fields = next(csv.reader(io.StringIO(row, newline="")), [])
    return tuple(x or None for x in fields + [""] * (len(SOURCE_SCHEMAS[name].fields) - len(fields)))


def test_text_columns_equal_the_csv_module(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/source_records.parquet")
    read = read_records(records)
    bad = {r.record_id for r in malformed(read).collect()}
    rows = [r for r in records.collect() if r.source == "movies" and r.record_id not in bad]
    assert sorted(map(repr, (_plain(r.record, "movies") for r in rows))) == sorted(repr(tuple(r)) for r in well_formed(read).movies.collect())
    assert 0 < len(bad) < 0.1 * records.count()


def _with_names(star):
    """Every fact with natural ids and dates in place of keys, so that tables numbered otherwise can be compared."""
    names = {"dim_movie": ("movie_sk", F.struct("movieId", "title", "genres")), "dim_user": ("user_sk", F.struct("userId")), "dim_date": ("date_sk", F.struct("full_date"))}
    out = {}
    for fact in FACTS:
        df = getattr(star, fact)
        for dim, (key, value) in names.items():
            df = df.join(getattr(star, dim).select(key, value.alias(dim)), key, "left").drop(key)
        out[fact] = df
    return out | {dim: getattr(star, dim).drop(key) for dim, (key, _) in names.items()}


def _hashes(df):
    return sorted(r[0] for r in df.select(F.xxhash64(*sorted(df.columns))).collect())


@pytest.fixture(scope="module")
def delivered(spark, odd_dir, tmp_path_factory):
    """Two deliveries on the stored schema of the odd sources: the sample's own, cut in two, and made-up records."""
    root = str(tmp_path_factory.mktemp("star"))
    src = load_sources(spark, odd_dir)
    first = delivery.store_star(spark, src, root)
    records = spark.read.parquet(f"{odd_dir}/source_records.parquet")
    extra = _frame(spark, RECORDS).withColumn("record_id", F.col("record_id") + 10**9)
    parts = [records.where("record_id % 3 = 0"), records.where("record_id % 3 != 0").union(extra)]
    counts = [{r.table_name: (r.rows_before, r.rows_after) for r in delivery.load_delivery(spark, part, root, f"day {i}").collect()} for i, part in enumerate(parts)]
    added = [well_formed(read_records(part)) for part in parts]
    every = RawSources(**{name: df.union(getattr(added[0], name)).union(getattr(added[1], name)) for name, df in src.as_dict().items()})
    return root, first, counts, every


def test_deliveries_equal_a_build_over_all_rows(spark, delivered):
    root, first, counts, every = delivered
    dims = {name: DIMENSION_BUILDERS[name](every).cache() for name in DIMENSIONS}
    facts = {name: FACT_BUILDERS[name](every, Dimensions(**dims)) for name in FACTS}
    want = _with_names(delivery.StarSchema(**dims, **facts))
    got = _with_names(delivery.stored_star(delivery.open_tables(spark, root)))
    for name, df in want.items():
        hashes = _hashes(df)
        assert _hashes(got[name]) == hashes, name
        assert counts[1][name][1] == len(hashes)
    assert all(a[1] == b[0] for a, b in ((counts[0][n], counts[1][n]) for n in counts[0]))
    assert counts[0]["quarantine"][0] == 0 and counts[1]["quarantine"][1] > counts[1]["quarantine"][0] > 0


def test_stored_members_keep_their_keys(spark, delivered):
    root, first, _, _ = delivered
    star = delivery.stored_star(delivery.open_tables(spark, root))
    for name in DIMENSIONS:
        df, key = getattr(star, name), delivery.DIMENSION_KEYS[name][1]
        assert first.read(name).exceptAll(df).isEmpty()
        span = df.agg(F.count(F.lit(1)), F.count_distinct(key), F.min(key), F.max(key)).first()
        assert span[0] == span[1] == span[3] and span[2] == 1


def test_a_delivery_counts_once(spark, delivered):
    root, _, counts, _ = delivered
    again = delivery.load_delivery(spark, _frame(spark, RECORDS), root, "day 1").collect()
    assert all(r.rows_before == r.rows_after == counts[1][r.table_name][1] for r in again)


@pytest.fixture(scope="module")
def updated(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("gold"))
    gold_delivery.store_gold(spark, load_sources(spark, odd_dir), root)
    records = spark.read.parquet(f"{odd_dir}/source_records.parquet")
    for part in ("record_id % 3 = 0", "record_id % 3 != 0"):
        counts = gold_delivery.update_gold(spark, records.where(part), root)
    return root, {r.table_name: r for r in counts.collect()}


@pytest.mark.parametrize("name", gold.GOLD_TABLES)
def test_gold_tables_equal_a_full_computation(spark, updated, name):
    root, counts = updated
    tables = delivery.open_tables(spark, root)
    want = gold.GOLD_BUILDERS[name](delivery.stored_star(tables)).toPandas()
    got = tables.read(name).toPandas()
    assert_same(got, want)
    column = gold_delivery.OBSERVATIONS[name]
    assert counts[name].rows_after == len(want) and counts[name].observations_after == (want[column].sum() if column else None)


def test_malformed_records_change_no_gold_table(spark, updated):
    root, counts = updated
    bad = _frame(spark, [r for r in RECORDS if not r[2]])
    after = gold_delivery.update_gold(spark, bad, root).collect()
    assert all((r.rows_before, r.rows_after, r.observations_after) == (counts[r.table_name].rows_after,) * 2 + (counts[r.table_name].observations_after,) for r in after)
