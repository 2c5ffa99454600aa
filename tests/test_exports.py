"""CSV exports: header, quoting, no trimming, NULLs and overwriting."""

import os

from marquee.sources.exports import export_genre_summary, export_movie_summary


def test_movie_export_round_trips_awkward_titles(spark, scratch):
    rows = [
        ("Elm, The (1995)", 4.0, 3),
        ('Gum "Tree" (1995)', 3.5, 2),
        ("  padded  ", 1.03, 20),
        ("", None, 1),
        ("\\N", 3.0, 4),
        ("\\N", None, 5),
        ("null", None, 6),
        ('""', 4.5, 7),
        ("Line\rbreak", 2.0, 1),
        ("two\nlines", 1.0, 1),
        ('quote " and\r\nend', 2.5, 2),
    ]
    df = spark.createDataFrame(rows, "title string, avgRating double, ratingCount bigint")
    path = os.path.join(scratch, "top_movies")
    back = export_movie_summary(df, path)
    assert back.columns == ["Title", "AvgRating", "RatingCount"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    header = None
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as fh:
                header = fh.readline().rstrip("\n")
                break
    assert header == "Title,AvgRating,RatingCount"


def test_genre_export_keeps_the_empty_genre_and_overwrites(spark, scratch):
    path = os.path.join(scratch, "genre_analysis")
    first = spark.createDataFrame([("Old", 1.0, 1)], "genre string, avgRating double, movieCount bigint")
    export_genre_summary(first, path)
    rows = [("", 1.03, 20), ("Drama", 4.49, 99), ("Sci|Fi", None, 4)]
    df = spark.createDataFrame(rows, "genre string, avgRating double, movieCount bigint")
    back = export_genre_summary(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_export_creates_missing_parent_folders(spark, scratch):
    path = os.path.join(scratch, "a", "b", "c")
    df = spark.createDataFrame([("x", 1.0, 1)], "genre string, avgRating double, movieCount bigint")
    assert export_genre_summary(df, path).count() == 1
