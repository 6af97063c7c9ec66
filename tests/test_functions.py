import datetime

from starmart.functions import exact_mean, round_half_away, strict_date, sunday_week, utc_date


def test_round_half_away_judges_half_on_scaled_double(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.5,), (0.125,), (-0.00001,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    # 1.005 * 100 is 100.49999999999999 in double, 2.675 * 100 is exactly 267.5
    assert got == [1.0, 2.68, -2.5, 0.13, 0.0, None]
    assert str(df.select(round_half_away("x", 4)).collect()[4][0]) == "0.0"


def test_sunday_week_matches_strftime(spark):
    start = datetime.date(1990, 1, 1)
    days = [start + datetime.timedelta(days=i) for i in range(0, 14610, 7)] + [
        datetime.date(2021, 1, 1),
        datetime.date(2023, 1, 1),
        datetime.date(2024, 12, 31),
    ]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week("d")).collect()]
    assert got == [int(d.strftime("%U")) for d in days]
    assert got[-3:] == [0, 1, 52]


def test_strict_date_accepts_only_whole_ymd(spark):
    cases = {
        "2023-05-04": datetime.date(2023, 5, 4),
        "2023-5-4": datetime.date(2023, 5, 4),
        "": None,
        "unknown": None,
        "2023-05": None,
        "14/05/2023": None,
        "2023-05-04 10:00:00": None,
        " 2023-05-04": None,
        "2023-02-30": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r[0]: r[1] for r in df.select("s", strict_date("s")).collect()}
    assert got == cases


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2023, 1, 1, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = df.select(utc_date("t", df.schema["t"].dataType)).collect()[0][0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = df.select(utc_date("t", df.schema["t"].dataType)).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == tokyo == datetime.date(2023, 1, 1)


def test_exact_mean_is_order_independent(spark):
    # the exact mean of these errors is 0.71515, whose double times 10**4 is just below a half
    vals = [0.8231999999999999, 0.4215, 0.18579999999999997, 1.1742999999999997,
            0.4922000000000004, 0.5815000000000001, 0.1355000000000004, 1.9071999999999996]
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(v,) for v in vals], "e double").repartition(parts)
        mean, rounded = df.agg(exact_mean("e").alias("m")).select("m", round_half_away("m", 4)).collect()[0]
        assert mean == 0.71515
        assert rounded == 0.7151


def test_iso_week_option(spark):
    from starmart.functions import date_parts

    days = [datetime.date(2021, 1, 1), datetime.date(2023, 1, 1), datetime.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.week for r in df.select(*date_parts("d", "iso")).collect()]
    assert got == [d.isocalendar()[1] for d in days]


def test_exact_mean_with_outliers_and_non_finite_values(spark):
    import math

    def mean(values):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        return df.agg(exact_mean("x")).collect()[0][0]

    assert mean([1.0, 1000.0, None]) == 500.5
    assert mean([1e300, 1.0]) == 5e299
    assert math.isnan(mean([1.0, float("nan")]))
    assert mean([1.0, float("inf")]) == float("inf")
    assert mean([None]) is None


def test_dates_of_extreme_instants_and_trailing_breaks(spark):
    from starmart.functions.calendar import strict_date, utc_date

    row = spark.sql(
        "SELECT timestamp'9999-12-31 23:59:59.999999' AS last, timestamp'1969-12-31 23:59:59.999999' AS early, '2023-05-04\\n' AS text"
    ).select(utc_date("last").cast("string"), utc_date("early").cast("string"), strict_date("text")).first()
    assert tuple(row) == ("9999-12-31", "1969-12-31", None)
