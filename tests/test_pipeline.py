"""The whole job from raw lines and a raw feed: counts, leaderboards, exports, reruns."""

import os

import pytest

from marquee.errors import MarqueeError
from marquee.plans import reports
from marquee.plans.pipeline import full_analysis_run
from marquee.sources.catalogue import clean_catalogue_lines
from marquee.sources.exports import GENRE_EXPORT_SCHEMA, MOVIE_EXPORT_SCHEMA, read_csv_report
from marquee.sources.ratings import type_ratings

# Invented catalogue lines and feed rows in the delivered shapes.
LINES = [
    (0, "movieId,title,genres"),
    (1, "1,Alder (1995),Drama|War"),
    (2, '2,"Birch, The (1995)",Drama'),
    (3, "3,Cedar (1999),(no genres listed)"),
    (4, "4,Dogwood,Comedy"),
    (5, "5,Elm (1985) (2004),War|War"),
    (6, "junk"),
    (7, "6,Fir (2001),"),
]


def feed_rows():
    rows = []
    spec = {"1": [("4.0", 50)], "2": [("5.0", 49)], "3": [("4.5", 50)], "4": [("3.0", 6), ("3.5", 2), ("bad", 1)],
            "5": [("2.0", 25)], "6": [("1.0", 19), ("1.5", 1)], "77": [("0.5", 3)], None: [("4.0", 2)]}
    user = 0
    for movie, values in spec.items():
        for value, copies in values:
            for _ in range(copies):
                user += 1
                rows.append((str(user), movie, value, str(1_500_000_000 + user), "app"))
    return rows


@pytest.fixture
def inputs(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, value string")
    feed = spark.createDataFrame(feed_rows(), "userId string, movieId string, rating string, timestamp string, source string")
    return lines, feed


def test_full_run_counts_and_writes_everything(spark, scratch, inputs):
    lines, feed = inputs
    counts = full_analysis_run(lines, feed, scratch).collect()
    assert [tuple(r) for r in counts] == [(6, len(feed_rows()))]
    catalogue, ratings = clean_catalogue_lines(lines), type_ratings(feed)
    genres = read_csv_report(spark, os.path.join(scratch, "genre_analysis"), GENRE_EXPORT_SCHEMA)
    assert sorted(map(tuple, genres.collect())) == sorted(map(tuple, reports.genre_summary(catalogue, ratings).collect()))
    movies = read_csv_report(spark, os.path.join(scratch, "top_movies"), MOVIE_EXPORT_SCHEMA)
    assert sorted(map(tuple, movies.collect())) == sorted(map(tuple, reports.movie_summary(catalogue, ratings).collect()))
    boards = spark.read.parquet(os.path.join(scratch, "leaderboards", "top_movie_by_decade"))
    assert [tuple(r) for r in boards.orderBy("Decade").collect()] == [(1990, "Cedar (1999)", 4.5)]


def test_rerun_leaves_the_same_exports(spark, scratch, inputs):
    lines, feed = inputs
    full_analysis_run(lines, feed, scratch)
    first = sorted(map(tuple, read_csv_report(spark, os.path.join(scratch, "top_movies"), MOVIE_EXPORT_SCHEMA).collect()))
    full_analysis_run(lines, feed, scratch)
    second = sorted(map(tuple, read_csv_report(spark, os.path.join(scratch, "top_movies"), MOVIE_EXPORT_SCHEMA).collect()))
    assert first == second


def test_a_feed_without_a_required_column_fails_the_run(spark, scratch, inputs):
    lines, feed = inputs
    with pytest.raises(MarqueeError):
        full_analysis_run(lines, feed.drop("rating"), scratch)
