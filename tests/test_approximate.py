"""Approximate and sampled views against exact answers on the test tables."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck
from marquee.plans import analytics, approximate
from marquee.sources.tables import load_tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.01")


def test_distinct_raters_per_movie_within_bounds(tables, data_root):
    got = {r["movieId"]: r["raters"] for r in approximate.approx_distinct_raters_per_movie(tables.ratings).collect()}
    exact = dict(
        duck(f"{data_root}/sf0.01")
        .execute("SELECT movieId, count(DISTINCT userId) FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    errors = [abs(got[m] - n) / n for m, n in exact.items() if n]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_movies_with_few_raters_are_counted_exactly(spark):
    ratings = spark.range(200_000).select(
        F.col("id").alias("movieId"), F.explode(F.array(*(F.xxhash64("id", F.lit(k)) for k in (1, 2, 3)))).alias("userId")
    )
    got = approximate.approx_distinct_raters_per_movie(ratings)
    assert got.where("raters <> 3").count() == 0
    nobody = spark.createDataFrame([(1, None)], "movieId long, userId long")
    assert [tuple(r) for r in approximate.approx_distinct_raters_per_movie(nobody).collect()] == [(1, 0)]


def test_distinct_raters_per_genre_within_bounds(tables, data_root):
    got = {r["genre"]: r["raters"] for r in approximate.approx_distinct_raters_per_genre(tables.movies, tables.ratings).collect()}
    exact = dict(
        duck(f"{data_root}/sf0.01")
        .execute(
            "SELECT g, count(DISTINCT r.userId) FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g "
            "FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)') m "
            "JOIN ratings r ON m.movieId = r.movieId GROUP BY g"
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for genre, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.15
        assert abs(got[genre] - n) <= bound * n, genre


def test_rating_quartiles_are_present_values_near_the_exact_ranks(tables, data_root):
    got = {r["genre"]: (r["q25"], r["q50"], r["q75"]) for r in analytics.approx_rating_quantiles_per_genre(tables.movies, tables.ratings).collect()}
    pairs = (
        duck(f"{data_root}/sf0.01")
        .execute(
            "SELECT g, r.rating FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g "
            "FROM movies WHERE genres IS NOT NULL AND genres <> '(no genres listed)') m "
            "JOIN ratings r ON m.movieId = r.movieId"
        )
        .fetchall()
    )
    by_genre = {}
    for g, r in pairs:
        by_genre.setdefault(g, [])
        if r is not None:
            by_genre[g].append(r)
    assert got.keys() == by_genre.keys()
    for genre, values in by_genre.items():
        values.sort()
        n = len(values)
        if n == 0:
            assert got[genre] == (None, None, None)
            continue
        for q, v in zip((0.25, 0.5, 0.75), got[genre]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (genre, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (genre, q)


def test_heavy_hitters_are_exact(tables):
    got = dict(map(tuple, approximate.heavy_hitter_movies(tables.ratings).collect()))
    rated = tables.ratings.where(F.col("movieId").isNotNull())
    n = rated.count()
    exact = {r["movieId"]: r["count"] for r in rated.groupBy("movieId").count().collect() if r["count"] >= 0.01 * n}
    assert got == exact and 1 in got


def test_stratified_sample_keeps_each_genres_share_and_repeats(tables):
    f = 0.01
    sample = approximate.stratified_rating_sample(tables.movies, tables.ratings, fraction=f, seed=7)
    kept = {r["genre"]: r["count"] for r in sample.groupBy("genre").count().collect()}
    sizes = {r["genre"]: r["pairs"] for r in approximate.genre_sample_sizes(tables.movies, tables.ratings).collect()}
    for genre, n in sizes.items():
        assert abs(kept.get(genre, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1e-9, genre
    again = approximate.stratified_rating_sample(tables.movies, tables.ratings, fraction=f, seed=7)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_repeated_rating_rows_are_drawn_one_by_one(spark):
    movies = spark.createDataFrame([(1, "a", "Drama|War|Drama"), (2, "b", "Noir"), (3, "c", None)], "movieId long, title string, genres string")
    copies, rows, f = 40, 500, 0.2
    ratings = spark.range(rows * copies).selectExpr(f"id % {rows} AS userId", f"id % {rows} % 3 + 1 AS movieId", "4.0D AS rating", "7L AS timestamp")
    kept = approximate.stratified_rating_sample(movies, ratings, fraction=f, seed=3).groupBy("userId", "movieId", "genre").count().collect()
    pairs = {1: {"Drama": 2 * copies, "War": copies}, 2: {"Noir": copies}}
    assert {r.movieId for r in kept} == {1, 2}
    spread = [(r["count"] - f * pairs[r.movieId][r.genre]) / math.sqrt(f * (1 - f) * pairs[r.movieId][r.genre]) for r in kept]
    assert len(spread) == 2 * 167 + 167
    assert abs(sum(spread) / len(spread)) < 0.2 and 0.8 < sum(x * x for x in spread) / len(spread) < 1.2
    everything = approximate.stratified_rating_sample(movies, ratings, fraction=1.0, seed=3).count()
    assert everything == copies * sum({1: 3, 2: 1, 3: 0}[i % 3 + 1] for i in range(rows))
