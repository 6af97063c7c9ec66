"""Typed CSV reading, table replacement and the catalog, on small files written here."""

import csv
import datetime
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import store
from starmart.sources.csv import read_quarantined, read_raw, write_csv

SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

# made-up records: quoting, a line break inside a field, a short row, an extra field and a bad number
GOOD = (
    'id,title,score,n,ts\n'
    '1,"say ""hi"", ok",4.5,3,2023-01-01 10:00:00.123456Z\n'
    '2,"line\nbreak",,7,2023-01-02 00:00:00\n'
    '3, padded ,1.0\n'
)
BAD = 'id,title,score,n,ts\n4,extra,1.0,1,2023-01-01 00:00:00Z,surplus\n5,bad number,four,1,2023-01-01 00:00:00Z\n'


def _files(text_by_name):
    folder = tempfile.mkdtemp(prefix="starmart-csv-")
    for name, text in text_by_name.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return folder


def test_reads_quotes_line_breaks_and_short_rows(spark):
    rows = sorted(read_raw(spark, _files({"a.csv": GOOD}), SCHEMA).collect(), key=lambda r: r.id)
    assert rows[0].title == 'say "hi", ok' and rows[0].score == 4.5 and rows[0].n == 3
    assert rows[0].ts == datetime.datetime(2023, 1, 1, 10, 0, 0, 123456)
    assert rows[1].title == "line\nbreak" and rows[1].score is None
    assert rows[1].ts == datetime.datetime(2023, 1, 2)
    assert rows[2].title == " padded " and rows[2].n is None and rows[2].ts is None


def test_bad_records_fail_null_or_quarantine(spark):
    folder = _files({"a.csv": GOOD, "b.csv": BAD})
    with pytest.raises(Exception, match="bad record"):
        read_raw(spark, folder, SCHEMA, on_bad_row="fail").collect()
    nulled = {r.id: r for r in read_raw(spark, folder, SCHEMA, on_bad_row="null").collect()}
    assert len(nulled) == 5 and nulled["5"].score is None and nulled["4"].title == "extra"
    kept = read_raw(spark, folder, SCHEMA, on_bad_row="quarantine").collect()
    assert sorted(r.id for r in kept) == ["1", "2", "3"]
    bad = {r.fields[0]: r.reason for r in read_quarantined(spark, folder, SCHEMA, "demo").collect()}
    assert bad == {"4": "extra fields", "5": "unparseable score"}


def test_large_files_with_line_breaks_are_read_by_several_tasks(spark):
    rng = random.Random(8)
    words = ["a", "", 'say ""x""', "\n", "\r\n", ",", "\n\n", "long " * 30, "é"]
    field = lambda: '"' + "".join(rng.choices(words, k=rng.randint(0, 4))) + '"'
    texts = {}
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n")):
        rows = [f"{name}{i},{field() if rng.random() < 0.6 else 'plain'},1.5,{i}" for i in range(300)]
        header = '"id\nof",title,score,n,ts' if name == "c.csv" else "id,title,score,n,ts"
        texts[name] = end.join([header, *rows]) + (end if name == "b.csv" else "")
    folder = _files(texts)
    want = sorted((r[0], r[1], r[3]) for text in texts.values() for r in list(csv.reader(io.StringIO(text, newline="")))[1:])
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("64", "700", "20000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1")
            rows = read_raw(spark, folder, SCHEMA)
            assert sorted((r.id, r.title or "", str(r.n)) for r in rows.collect()) == want
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
        tasks = read_raw(spark, f"{folder}/a.csv", SCHEMA).select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 2
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_csv_round_trip(spark):
    df = spark.createDataFrame(
        [("a", 'x, "y"', 1.5, 2, datetime.datetime(2020, 5, 1, 1, 2, 3, 4)), ("b", None, None, None, None), ("c", "é\n中", -1.0, 0, None)],
        SCHEMA,
    )
    path = os.path.join(tempfile.mkdtemp(prefix="starmart-csv-"), "out")
    write_csv(df, path)
    back = read_raw(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_replace_table_keeps_only_the_new_rows(spark):
    root = tempfile.mkdtemp(prefix="starmart-store-")
    first = spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string")
    second = spark.createDataFrame([(3, "new"), (3, "new"), (4, None)], "k long, v string")
    assert store.current_path(spark, root, "t") is None
    assert store.replace_table(first, root, "t") == 2
    assert store.replace_table(second, root, "t") == 3
    got = store.read_table(spark, root, "t")
    assert got.schema == second.schema
    assert sorted(got.collect(), key=str) == sorted(second.collect(), key=str)


def test_register_makes_frames_queryable(spark):
    store.register(spark, {"small_numbers": spark.range(5)})
    assert spark.sql("SELECT SUM(id) AS s FROM small_numbers").collect()[0].s == 10


def test_columns_bind_by_position_not_header_name(spark):
    # the header names are made up and in another order; values still land by position
    folder = _files({"h.csv": "score,id,when,title,n\n7,\"A, B\",2.5,9,2023-01-01 00:00:00Z\n"})
    row = read_raw(spark, folder, SCHEMA).collect()[0]
    assert (row.id, row.title, row.score, row.n) == ("7", "A, B", 2.5, 9)
    assert row.ts == datetime.datetime(2023, 1, 1)


def test_any_extra_field_sets_a_record_aside_whole(spark, tmp_path):
    # Made-up records: an empty extra field before a filled one, three extra fields, a short one and a quoted comma.
    lines = ["movieId,title,genres", "1,A,Drama,,lost", "2,B,Drama,x,y,z", "3,C", '4,"D, E",Drama', "5,F,,"]
    (tmp_path / "movies.csv").write_text("\n".join(lines) + "\n")
    from starmart.sources.csv import read_quarantined, read_raw
    from starmart.sources.schemas import SOURCE_SCHEMAS

    for multi_line in (True, False):
        args = (spark, str(tmp_path / "movies.csv"), SOURCE_SCHEMAS["movies"])
        aside = read_quarantined(*args, "movies", multi_line=multi_line).collect()
        assert sorted(r.record for r in aside) == ["1,A,Drama,,lost", "2,B,Drama,x,y,z", "5,F,,"]
        good = read_raw(*args, on_bad_row="quarantine", multi_line=multi_line).collect()
        assert sorted(r.movieId for r in good) == ["3", "4"]
