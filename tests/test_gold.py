"""Gold datasets on small inputs built here, against brute force."""

import datetime
import math
from statistics import stdev

from pyspark.sql import functions as F

from starmart.plans.gold import user_kpis
from starmart.plans.report import quality_report
from starmart.plans.star import StarSchema, session_star
from starmart.plans import checks, queries as q
from starmart.sources.tables import load_sources


def _star(spark, ratings, beliefs):
    dim_user = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "user_sk long, userId string")
    empty_movies = spark.createDataFrame([], "movie_sk long, movieId string, title string, genres string")
    empty_dates = spark.createDataFrame([], "date_sk long, full_date date, year long, month long, day long, quarter long, week long")
    fr = spark.createDataFrame(
        ratings, "user_sk long, movie_sk long, date_sk long, rating double, rating_timestamp timestamp, rating_source string"
    )
    fb = spark.createDataFrame(
        beliefs,
        "user_sk long, movie_sk long, date_sk long, is_seen long, watch_date date, user_elicit_rating double, "
        "user_predict_rating double, user_certainty long, month_idx long, src long, system_predict_rating double, "
        "belief_timestamp timestamp",
    )
    empty_rec = spark.createDataFrame(
        [], "user_sk long, movie_sk long, date_sk long, predicted_rating double, recommendation_timestamp timestamp"
    )
    return StarSchema(empty_movies, dim_user, empty_dates, fr, fb, empty_rec)


def test_user_kpis_equal_the_fanned_out_join(spark):
    t = datetime.datetime(2023, 1, 1)
    ratings = [
        (1, 10, None, 4.0, t, "history"),
        (1, 11, None, 3.5, t + datetime.timedelta(days=3), "history"),
        (1, 11, None, None, t - datetime.timedelta(days=1), "history"),
        (2, 12, None, 5.0, t, "additional"),
    ]
    def belief(u, m, seen):
        return (u, m, None, seen, None, None, 3.0, 1, 0, 1, 3.5, t)
    beliefs = [belief(1, 10, 1), belief(1, 20, 1), belief(1, 20, 0), belief(2, 12, 0), belief(2, 12, 1), belief(3, 30, 1)]
    star = _star(spark, ratings, beliefs)
    got = {r.user_sk: r for r in user_kpis(star).collect()}
    # user 1: 2 non-NULL ratings, 3 belief rows -> every rating repeats 3 times
    assert got[1].total_ratings == 6
    assert math.isclose(got[1].std_rating, stdev([4.0] * 3 + [3.5] * 3))
    assert got[1].avg_rating == 3.75 and got[1].avg_rating_round == 3.75
    assert got[1].first_activity == t - datetime.timedelta(days=1)
    assert (got[1].total_movies_rated, got[1].total_movies_seen) == (2, 2)
    # user 2: one rating repeated twice gives a deviation of 0, not NULL
    assert got[2].total_ratings == 2 and got[2].std_rating == 0.0
    # user 3: beliefs but no ratings
    assert (got[3].total_ratings, got[3].avg_rating, got[3].std_rating, got[3].total_movies_seen) == (0, None, None, 1)
    fixed = {r.user_sk: r for r in user_kpis(star, fanout=False).collect()}
    assert fixed[1].total_ratings == 2 and math.isclose(fixed[1].std_rating, stdev([4.0, 3.5]))
    assert fixed[2].total_ratings == 1 and fixed[2].std_rating is None


def _expected_report(star, src):
    """Every report number, recomputed check by check."""
    import inspect

    expected = {}
    names = [n for n in dir(checks) if n.startswith("dq_")]
    skip = {"dq_rating_sources", "dq_belief_seen_values", "dq_belief_certainty_values", "dq_rating_bad_values",
            "dq_belief_histogram", "dq_rec_histogram", "dq_rating_monthly", "dq_rec_monthly"}
    for name in sorted(set(names) - skip):
        fn = getattr(checks, name)
        args = (star, src) if len(inspect.signature(fn).parameters) == 2 else (star,)
        rows = fn(*args).collect()
        for row in rows:
            d = row.asDict()
            label = d.pop("check_type", None)
            values = list(d.items())
            if name.endswith("_parity"):
                ok = values[0][1] == values[1][1]
            elif name.endswith("_coverage"):
                ok = values[0][1] <= values[1][1]
            for metric, value in values:
                key = f"{label}.{metric}" if len(rows) > 1 else metric
                if not (name.endswith("_parity") or name.endswith("_coverage")):
                    ok = value == 0
                expected[(name, key)] = (value, ok)
    return expected


def test_quality_report_equals_individual_checks(spark, tiny_dir):
    star = q.session_star(spark, tiny_dir)
    src = load_sources(spark, tiny_dir)
    report = {(r.check_name, r.metric): (r.observed, r.passed) for r in quality_report(star, src).collect()}
    assert report == _expected_report(star, src)
    assert len(report) == 67


def test_prediction_error_without_scorable_rows(spark):
    # only no-answer (-1) and missing predictions: nothing is scorable
    t = datetime.datetime(2023, 1, 1)
    beliefs = [(1, 1, None, 0, None, -1.0, -1.0, 3, 0, 1, 3.5, t), (1, 1, None, 0, None, -1.0, 2.0, 3, 0, 1, None, t)]
    star = _star(spark, [], beliefs)
    from starmart.plans.gold import recommendation_quality

    row = recommendation_quality(star).collect()[0]
    assert row.asDict() == {"mae_global": None, "rmse_global": None, "bias_global": None, "accuracy_rate": None,
                            "total_observations": 0}


def test_null_ids_and_times_form_dimension_members_that_facts_never_match(spark):
    from starmart.plans.star import build_dim_date, build_dim_user, build_fact_user_rating, Dimensions, build_dim_movie
    from starmart.sources.tables import sources_from_frames

    t = datetime.datetime(2023, 1, 1, 12)
    rating_schema = "userId string, movieId string, rating double, tstamp timestamp"
    frames = {
        "movies": spark.createDataFrame([("1", "A (2000)", "Drama"), ("1", "A (2000)", "Drama| Comedy")], "movieId string, title string, genres string"),
        "rating_history": spark.createDataFrame([(None, "1", 4.0, t), ("u", "1", 3.0, None), ("u", "9", 2.0, t)], rating_schema),
        "additional_ratings": spark.createDataFrame([], rating_schema),
        "beliefs": spark.createDataFrame([], "userId string, movieId string, isSeen long, watchDate string, userElicitRatin double, "
                                          "userPredictRating double, userCertainty long, tstamp timestamp, month_idx long, src long, "
                                          "systemPredictRating double"),
        "elicitation_set": spark.createDataFrame([], "movieId string, month_idx long, src long, tstamp timestamp"),
        "recommendations": spark.createDataFrame([], "userId string, tstamp timestamp, movieId string, predictedRating double"),
    }
    src = sources_from_frames(frames)
    users = {r.userId: r.user_sk for r in build_dim_user(src).collect()}
    dates = {r.full_date: r.date_sk for r in build_dim_date(src).collect()}
    assert users == {None: 1, "u": 2} and dates == {None: 1, datetime.date(2023, 1, 1): 2}
    dims = Dimensions(build_dim_movie(src.movies), build_dim_user(src), build_dim_date(src))
    facts = sorted(build_fact_user_rating(src, dims).collect(), key=lambda r: (r.rating, r.movie_sk or 0))
    # the NULL user and the NULL time match nothing; movie '1' is listed twice and pairs twice; '9' is unknown
    assert [(r.rating, r.user_sk, r.movie_sk, r.date_sk) for r in facts] == [
        (2.0, 2, None, 2), (3.0, 2, 1, None), (3.0, 2, 2, None), (4.0, None, 1, 2), (4.0, None, 2, 2)
    ]


def test_titles_and_genres_worked_by_hand(spark):
    from dataclasses import replace

    from starmart.plans import gold

    t = datetime.datetime(2023, 1, 1)
    catalog = [(1, "a", "Same", "Drama|Drama"), (2, "b", "Same", None), (3, "c", "Fifty", ""), (4, "d", "Many", " Drama | Comedy"), (5, "e", "Unrated", None)]
    stars = {1: [4.0] * 30, 2: [5.0] * 21, 3: [5.0] * 50, 4: [3.0] * 59 + [None]}
    ratings = [(1, movie, None, value, t, "history") for movie, values in stars.items() for value in values]
    errors = {1: 1.0, 2: 0.5, 3: 2.5, 4: -0.25, None: 2.0}
    beliefs = [(1, movie, None, 0, None, -1.0, 2.0, 3, 0, 1, 2.0 + error, t) for movie, error in errors.items()]
    movies = spark.createDataFrame(catalog, "movie_sk long, movieId string, title string, genres string")
    star = replace(_star(spark, ratings, beliefs), dim_movie=movies)

    def rows(dataset):
        return [tuple(r) for r in dataset(star).collect()]

    # two catalog rows named 'Same' count together: 51 rows; 50 rows are not enough
    assert rows(gold.top_10_movies) == [("Same", 225 / 51, 4.41, 51), ("Many", 3.0, 3.0, 60)]
    assert rows(gold.movies_50_plus) == [("Many", 60, 3.0, 3.0), ("Same", 51, 225 / 51, 4.41)]
    # a genre listed twice counts twice, but its movie once; without genres there is nothing to count
    assert sorted(rows(gold.genre_performance)) == [("", 5.0, 50, 1), ("Comedy", 3.0, 60, 1), ("Drama", 417 / 119, 120, 2)]
    by_genre = rows(gold.error_by_genre)
    assert by_genre[:2] == [("", 1.5, 2), ("Drama", 1.0, 2)] and sorted(by_genre[2:]) == [(" Comedy", 0.25, 1), (" Drama ", 0.25, 1)]
    assert dict(r[:2] for r in rows(gold.error_by_movie)) == {1: 1.0, 2: 0.5, 3: 2.5, 4: 0.25, None: 2.0}
    kpis = {r.movie_sk: r for r in gold.movie_kpis(star).collect()}
    assert (kpis[4].total_ratings, kpis[4].avg_rating, kpis[4].std_rating) == (59, 3.0, 0.0)
    assert (kpis[5].total_ratings, kpis[5].avg_rating, kpis[5].first_rating) == (0, None, None)


def test_recommendations_count_as_accepted_when_rated_later(spark):
    from dataclasses import replace

    from starmart.plans.gold import recommendation_acceptance

    t, hour = datetime.datetime(2023, 1, 1), datetime.timedelta(hours=1)
    served = [(1, 1, 1, 4.0, t), (1, 1, 1, 4.0, t), (1, 2, 1, 4.0, t), (None, 1, 1, 4.0, t), (1, 1, None, 4.0, None), (2, 1, 2, 4.0, t)]
    # rated twice later counts once, a rating at the same instant does not count, a NULL rating does
    ratings = [(1, 1, 1, None, t + hour, "history"), (1, 1, 1, 3.0, t + 2 * hour, "history"), (1, 2, 1, 3.0, t, "history")]
    dates = [(1, t.date(), 2023, 1, 1, 1, 1), (2, t.date(), 2023, 2, 1, 1, 5)]
    star = replace(
        _star(spark, ratings, []),
        fact_recommendation=spark.createDataFrame(served, "user_sk long, movie_sk long, date_sk long, predicted_rating double, recommendation_timestamp timestamp"),
        dim_date=spark.createDataFrame(dates, "date_sk long, full_date date, year long, month long, day long, quarter long, week long"),
    )
    assert [tuple(r) for r in recommendation_acceptance(star).collect()] == [(2023, 1, 4, 2, 0.5), (2023, 2, 1, 0, 0.0)]


def test_report_counts_orphans_with_dense_and_other_keys(spark, odd_dir):
    star, src = session_star(spark, odd_dir), load_sources(spark, odd_dir)
    names = ("orphan_users", "orphan_movies", "orphan_dates")
    orphans = lambda s: {r.metric: r.observed for r in quality_report(s, src).where(F.col("metric").isin(*names)).collect()}
    last = star.dim_movie.agg(F.max("movie_sk")).first()[0]
    one = star.fact_user_rating.where("movie_sk IS NOT NULL").first().movie_sk
    lost = star.fact_user_rating.where(F.col("movie_sk") == one).count()
    # the key of the chosen movie is out of range in the fact, or missing from the dimension
    moved = star.fact_user_rating.withColumn("movie_sk", F.when(F.col("movie_sk") == one, last + 5).otherwise(F.col("movie_sk")))
    for changed in ({"fact_user_rating": moved}, {"dim_movie": star.dim_movie.where(F.col("movie_sk") != one)}):
        assert orphans(StarSchema(**{**star.as_dict(), **changed})) == {"orphan_users": 0, "orphan_movies": lost, "orphan_dates": 0}
