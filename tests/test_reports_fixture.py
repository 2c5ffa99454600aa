"""The reports over a small hand-made catalogue whose results are worked out by hand.

Each movie exercises one rule: a rating counts once per genre item, a
threshold is inclusive, a title without a year leaves the year reports,
rounding is half up, full ties go to the smaller id or genre name, orphan
ratings and unrated movies vanish. Titles are invented.
"""

import pytest

from marquee.plans import reports
from marquee.plans.catalogue import catalogue_genres, catalogue_years

MOVIES = [
    (1, "Alder (1995)", "Drama|War"),
    (2, "Birch, The (1995)", "Drama"),
    (3, "Cedar (1999)", "(no genres listed)"),
    (4, "Dogwood", "Comedy"),
    (5, "Elm (1985) (2004)", "War|War"),
    (6, "Fir (2001)", ""),
    (7, "Gum (1899)", "Comedy"),
    (8, "Hazel (1990)", "Drama"),
    (9, "Dogwood", "Comedy"),
    (10, "Ivy (2010)", "Horror"),
    (11, "Juniper (2011)", "Horror"),
    (12, "Larch (2012)", "Horror|Crime"),
]

RATINGS_SPEC = {
    1: [(50, 4.0)],
    2: [(49, 5.0)],
    3: [(50, 4.5)],
    4: [(6, 3.0), (2, 3.5)],
    5: [(10, 2.0)],
    6: [(19, 1.0), (1, 1.5)],
    7: [(50, 3.0)],
    9: [(1, 2.0), (1, None)],
    10: [(100, 4.0), (1, 4.5)],
    11: [(102, 4.0)],
    12: [(102, 4.0)],
    99: [(5, 0.5)],
}


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")


@pytest.fixture(scope="module")
def ratings(spark):
    rows = []
    user = 0
    for movie, spec in RATINGS_SPEC.items():
        for copies, value in spec:
            for _ in range(copies):
                user += 1
                rows.append((user, movie, value, 1_000_000 + user))
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


def test_genre_summary(movies, ratings):
    got = sorted(tuple(r) for r in reports.genre_summary(movies, ratings).collect())
    assert got == [
        ("", 1.03, 20),
        ("Comedy", 3.0, 60),
        ("Crime", 4.0, 102),
        ("Drama", 4.49, 99),
        ("Horror", 4.0, 305),
        ("War", 3.43, 70),
    ]


def test_movie_summary(movies, ratings):
    got = sorted(tuple(r) for r in reports.movie_summary(movies, ratings).collect())
    assert got == sorted(
        [
            ("Alder (1995)", 4.0, 50),
            ("Birch, The (1995)", 5.0, 49),
            ("Cedar (1999)", 4.5, 50),
            ("Dogwood", 3.13, 8),
            ("Dogwood", 2.0, 2),
            ("Elm (1985) (2004)", 2.0, 10),
            ("Fir (2001)", 1.03, 20),
            ("Gum (1899)", 3.0, 50),
            ("Ivy (2010)", 4.0, 101),
            ("Juniper (2011)", 4.0, 102),
            ("Larch (2012)", 4.0, 102),
        ]
    )


def test_top_genre_by_year_in_year_order(movies, ratings):
    got = [tuple(r) for r in reports.top_genre_by_year(movies, ratings).collect()]
    assert got == [(1995, "Drama", 4.49), (2001, "", 1.03), (2010, "Horror", 4.0), (2011, "Horror", 4.0), (2012, "Crime", 4.0)]


def test_top_movie_by_decade_in_decade_order(movies, ratings):
    got = [tuple(r) for r in reports.top_movie_by_decade(movies, ratings).collect()]
    assert got == [(1990, "Cedar (1999)", 4.5), (2010, "Juniper (2011)", 4.0)]


def test_top_movie_by_decade_genre_in_key_order(movies, ratings):
    got = [tuple(r) for r in reports.top_movie_by_decade_genre(movies, ratings).collect()]
    assert got == [
        (1980, "War", "Elm (1985) (2004)", 2.0),
        (1990, "Drama", "Birch, The (1995)", 5.0),
        (1990, "War", "Alder (1995)", 4.0),
        (2000, "", "Fir (2001)", 1.03),
        (2010, "Crime", "Larch (2012)", 4.0),
        (2010, "Horror", "Juniper (2011)", 4.0),
    ]


def test_winner_decades_and_one_decades_winners(movies, ratings):
    assert [r[0] for r in reports.winner_decades(movies, ratings).collect()] == [1980, 1990, 2000, 2010]
    got = [tuple(r) for r in reports.decade_winners(movies, ratings, decade=1990).collect()]
    assert got == [("Drama", "Birch, The (1995)", 5.0), ("War", "Alder (1995)", 4.0)]
    assert reports.decade_winners(movies, ratings, decade=1950).count() == 0


def test_shown_leaderboards_cap_rows_per_display(movies, ratings):
    shown = [tuple(r) for r in reports.decade_winners_shown(movies, ratings, rows_per_decade=1).collect()]
    assert shown == [
        (1980, "War", "Elm (1985) (2004)", 2.0),
        (1990, "Drama", "Birch, The (1995)", 5.0),
        (2000, "", "Fir (2001)", 1.03),
        (2010, "Crime", "Larch (2012)", 4.0),
    ]
    assert reports.top_genre_by_year_shown(movies, ratings, rows=2).count() == 2


def test_rankings_have_no_gaps(movies, ratings):
    ranked = reports.decade_movie_ranking(movies, ratings).collect()
    by_decade = {}
    for r in ranked:
        by_decade.setdefault(r["decade"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_decade.values())
    assert [(r["title"], r["rank"]) for r in ranked if r["decade"] == 2010] == [
        ("Juniper (2011)", 1),
        ("Larch (2012)", 2),
        ("Ivy (2010)", 3),
    ]


def test_catalogue_views(movies):
    years = {r["movieId"]: (r["year"], r["decade"]) for r in catalogue_years(movies).collect()}
    assert years[4] == (None, None) and years[5] == (1985, 1980) and years[7] == (1899, 1890)
    genres = sorted((r["movieId"], r["genre"]) for r in catalogue_genres(movies).collect())
    assert (5, "War") in genres and genres.count((5, "War")) == 2
    assert (6, "") in genres and all(m != 3 for m, _ in genres)


def test_duplicated_catalogue_row_repeats_in_movie_summary_and_doubles_counts(spark, movies, ratings):
    doubled = movies.unionByName(movies.where("movieId = 1"))
    summary = [tuple(r) for r in reports.movie_summary(doubled, ratings).where("title = 'Alder (1995)'").collect()]
    assert summary == [("Alder (1995)", 4.0, 50), ("Alder (1995)", 4.0, 50)]
    genres = {r["genre"]: r["movieCount"] for r in reports.genre_summary(doubled, ratings).collect()}
    assert genres["War"] == 120 and genres["Drama"] == 149
    stats = reports.decade_movie_stats(doubled, ratings).where("movieId = 1").collect()
    assert [(r["ratingCount"], r["avgRating"]) for r in stats] == [(100, 4.0)]


def test_orphans_and_partitioning_change_nothing(spark, movies, ratings):
    orphans = spark.createDataFrame([(9000 + i, 555, 1.0, 1) for i in range(30)], ratings.schema)
    wider = ratings.unionByName(orphans).repartition(7)
    for report in (
        reports.genre_summary,
        reports.movie_summary,
        reports.top_genre_by_year,
        reports.top_movie_by_decade,
        reports.top_movie_by_decade_genre,
        reports.winner_decades,
    ):
        assert sorted(map(tuple, report(movies, ratings).collect())) == sorted(map(tuple, report(movies, wider).collect()))
