"""Quality reports over small hand-made tables with every kind of odd row."""

from marquee.plans import quality

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"
MOVIES = "movieId bigint, title string, genres string"


def test_range_violations_name_the_problem(spark):
    rows = [
        (1, 1, 4.5, 10),
        (1, 1, 4.5, 10),
        (2, 1, None, 11),
        (3, 2, float("nan"), 12),
        (4, 2, 0.0, None),
        (5, 3, 5.5, 13),
        (6, 3, 4.25, 14),
        (7, None, -1.0, 15),
        (8, 9, 0.5, 16),
    ]
    got = sorted((r["userId"], r["problem"]) for r in quality.rating_range_violations(spark.createDataFrame(rows, RATINGS)).collect())
    assert got == [(2, "missing"), (3, "range"), (4, "range"), (5, "range"), (6, "step"), (7, "range")]


def test_ratings_profile_counts_every_kind_of_row(spark):
    rows = [
        (1, 1, 4.5, 10),
        (1, 1, 4.5, 10),
        (2, 1, None, 11),
        (3, 2, float("nan"), 12),
        (4, 2, 0.0, None),
        (5, 3, 4.25, 14),
        (7, None, 3.0, 15),
        (8, 9, 0.5, 16),
        (8, 9, 0.5, 16),
        (8, 9, 0.5, 16),
    ]
    movies = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B", None), (3, "C (2001)", "")], MOVIES)
    (row,) = quality.ratings_quality_report(movies, spark.createDataFrame(rows, RATINGS)).collect()
    assert row.asDict() == {
        "rows": 10,
        "repeatedRows": 3,
        "nullRating": 1,
        "nullMovie": 1,
        "nullTime": 1,
        "offScale": 3,
        "orphanRows": 3,
        "users": 7,
    }


def test_catalogue_profile_and_duplicates(spark):
    movies = spark.createDataFrame(
        [
            (1, "Alder (1995)", "Drama"),
            (1, "Alder (1995)", "Drama"),
            (1, "Alder (1995)", "drama"),
            (2, "", "(no genres listed)"),
            (3, "Cedar (85)", None),
            (3, "Cedar (85)", None),
            (4, "Dogwood (1985) (2004)", ""),
        ],
        MOVIES,
    )
    (row,) = quality.catalogue_quality_report(movies).collect()
    assert row.asDict() == {
        "rows": 7,
        "ids": 4,
        "repeatedRows": 2,
        "noYear": 3,
        "sentinel": 1,
        "emptyGenres": 1,
        "nullGenres": 2,
        "emptyTitle": 1,
    }
    dupes = sorted(tuple(r) for r in quality.duplicate_catalogue_ids(movies).collect())
    assert dupes == [(1, 3, 2), (3, 2, 1)]
    anomalies = sorted((r["movieId"], r["candidates"], r["year"]) for r in quality.title_year_anomalies(movies).collect())
    assert anomalies == [(2, 0, None), (3, 0, None), (3, 0, None), (4, 2, 1985)]


def test_repeated_ratings_of_most_users_are_dealt_once(spark):
    nan = float("nan")
    odd = [(1, 1, nan, 5), (1, 1, nan, 4), (2, 1, 0.0, 1), (2, 1, -0.0, 1), (3, 1, None, None), (3, 1, None, None), (4, 1, None, 3), (4, 1, 2.0, None)]
    odd += [(5, None, 1.0, 1), (5, None, 1.0, 1), (None, 5, 1.0, 1), (None, 5, 1.0, 1), (6, 1, 3.0, 1), (6, 2, 3.0, 1)]
    want = {(1, 1, 2, 1, 4, 5), (2, 1, 2, 1, 1, 1), (3, 1, 2, 0, None, None), (4, 1, 2, 1, 3, 3)}
    others = [(u, 1, 4.0, u) for u in range(10, 60)]
    busy = [(99, i % 2, i % 5 + 0.5, i) for i in range(1000)]
    for rows, more in ((odd + others, set()), (odd + others + busy, {(99, 0, 500, 5, 0, 998), (99, 1, 500, 5, 1, 999)})):
        found = quality.repeated_user_ratings(spark.createDataFrame(rows, RATINGS))
        got = list(map(tuple, found.collect()))
        assert len(got) == len(want | more) and set(got) == want | more
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple").split("Initial Plan")[-1]
    ordinary, large = (x.count("Exchange ") for x in plan.split("Scan ")[:2])
    assert (ordinary, large) == (1, 2)
