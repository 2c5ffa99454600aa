"""Names with typing errors, against a comparison of each name with each."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of
from marquee.plans.spelling import MISSPELT_TITLES_SQL, catalogue_names, misspelt_titles, similar_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(names):
    out = []
    for year, a in names:
        for other, b in names:
            if year == other and (len(a), a) < (len(b), b) and [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"]:
                n = edits(a, b)
                if n <= min(2, len(a) // 5):
                    out.append((year, a, b, n))
    return out


def changed(word):
    word = list(word)
    for _ in range(random.randrange(4)):
        place = random.randrange(len(word))
        word[place : place + random.randrange(2)] = random.choice(["", "a", "é", "7", "xy"])
    return "".join(word)


def test_all_pairs_within_the_edits_are_found(spark):
    random.seed(5)
    words = ["".join(random.choices("abc dé", k=random.randrange(4, 24))) for _ in range(25)]
    names = sorted({(1990 + random.randrange(2), changed(random.choice(words))) for _ in range(1000)} | {(1990, "")})
    want = plain(names)
    assert len(want) > 300
    assert rows_of(similar_names(spark.createDataFrame(names, "releaseYear int, name string")).collect()) == rows_of(want)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_tables(spark, data_root, size):
    names = catalogue_names(spark.read.parquet(f"{data_root}/{size}/movies.parquet")).select("releaseYear", "name").distinct()
    assert rows_of(similar_names(names).collect()) == rows_of(plain([tuple(r) for r in names.collect()]))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1", "odd"])
def test_report_matches_a_join_of_all_names(spark, data_root, size):
    movies, ratings = (spark.read.parquet(f"{data_root}/{size}/{t}.parquet") for t in ("movies", "ratings"))
    want = duck(f"{data_root}/{size}").execute(MISSPELT_TITLES_SQL).fetchall()
    assert rows_of(misspelt_titles(movies, ratings).collect()) == rows_of(want)


def test_names_that_share_words_only_do_not_meet(spark):
    names = spark.createDataFrame([(1999, f"silent {a}{b} lantern") for a in "abcdefghij" for b in ("wharf", "orchard", "quarry")], "releaseYear int, name string")
    plan = similar_names(names)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    assert similar_names(names).count() == 3 * 45


def test_a_long_name_of_one_letter_is_compared_once(spark):
    names = spark.createDataFrame([(1999, "a" * 400), (1999, "a" * 402)], "releaseYear int, name string")
    assert [r.edits for r in similar_names(names).collect()] == [2]


def test_the_name_with_more_ratings_is_right(spark):
    titles = [(1, "The Lantern Keeper (1999)"), (2, "Lantern Kepeer, The (1999)"), (3, "Lantern Keeper (2001)"), (4, "Part 2 of it (1999)"), (5, "Part 3 of it (1999)")]
    titles += [(6, "Up (1999)"), (7, "It (1999)"), (8, None), (9, "No year"), (10, "lantern  KEEPER (1999)")]
    movies = spark.createDataFrame([(*t, "Drama") for t in titles], "movieId long, title string, genres string")
    ratings = spark.createDataFrame([(1, m, 3.0, 1) for m in (1, 2, 2, 10, 10, None)], "userId long, movieId long, rating double, timestamp long")
    assert [tuple(r) for r in misspelt_titles(movies, ratings).collect()] == [(1999, "lantern keeper", 3, "lantern kepeer", 2, 2)]
    unrated = misspelt_titles(movies, ratings.limit(0)).select("name", F.col("ratingCount") + F.col("misspeltRatingCount"))
    assert [tuple(r) for r in unrated.collect()] == [("lantern keeper", 0)]
    assert misspelt_titles(movies.limit(0), ratings).count() == 0
