"""Week figures from stored deliveries, and the greedy list for newcomers."""

import random

import duckdb
import pytest

from conftest import duck_frames, rows_of
from marquee.plans.newcomers import newcomer_movie_list
from marquee.plans.revisions import RATING_WEEK_REVISIONS_SQL, RatingLog, rating_week_revisions, week_revisions
from marquee.sources.tables import load_tables


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_revisions_match_first_deliveries(spark, data_root, scratch, size):
    path = f"{data_root}/{size}/rating_arrivals.parquet"
    arrivals = spark.read.parquet(path)
    got = rows_of(rating_week_revisions(arrivals, scratch).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW rating_arrivals AS SELECT * FROM read_parquet('{path}')")
    assert got == rows_of(con.execute(RATING_WEEK_REVISIONS_SQL).fetchall())
    log = RatingLog(spark, scratch)
    assert log.read().count() == arrivals.drop("delivery").distinct().count()
    assert log.apply(3, arrivals) is False and rows_of(week_revisions(log.read()).collect()) == got


def test_a_delivery_that_died_is_done_again(spark, scratch):
    rows = [(1, 1, 4.0, 1_600_000_000), (1, 1, 4.0, 1_600_000_000), (2, 1, None, None)]
    delivery = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    log = RatingLog(spark, scratch)
    # A made-up half-finished delivery: ratings are there, but it isn't in the list.
    delivery.limit(1).selectExpr("*", "'2020-09-07' AS week").write.partitionBy("week").parquet(f"{scratch}/ratings/delivery=1")
    assert log.read().count() == 0
    assert log.apply(1, delivery) and log.apply(2, delivery)
    assert sorted(log.read().select("userId", "delivery", "week").collect()) == [(1, 1, "2020-09-07"), (2, 1, "untimed")]


def plain_list(movies, pairs, picks, enough):
    titles = {}
    for movie, title in movies:
        titles[movie] = min(title, titles.get(movie, title))
    known, out = {}, []
    for user, movie in pairs:
        if movie in titles:
            known.setdefault(user, set()).add(movie)
    chosen = set()
    while len(out) < picks:
        left = [x for x in known.values() if len(x & chosen) < enough]
        most, movie = max(((sum(m in x for x in left), -m) for m in titles if m not in chosen), default=(0, 0))
        if not most:
            break
        chosen.add(-movie)
        out.append((len(out) + 1, -movie, titles[-movie], most, sum(len(x & chosen) >= enough for x in known.values())))
    return out


@pytest.mark.parametrize("candidates", [3, 512])
def test_picks_match_a_plain_greedy_choice(spark, data_root, candidates):
    random.seed(2)
    movies = [(m, random.choice("abc"), None) for m in [*range(40), 1, 2]]
    pairs = [(u, min(50, int(random.paretovariate(0.5)))) for u in range(90) for _ in range(random.randrange(12))]
    catalogue = spark.createDataFrame(movies, "movieId long, title string, genres string")
    ratings = spark.createDataFrame([(u, m, None, None) for u, m in pairs], "userId long, movieId long, rating double, timestamp long")
    got = newcomer_movie_list(catalogue, ratings, picks=12, enough=3, candidates=candidates).collect()
    assert sorted(map(tuple, got)) == plain_list([m[:2] for m in movies], pairs, 12, 3)


def test_newcomer_list_of_the_odd_tables(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    got = sorted(map(tuple, newcomer_movie_list(t.movies, t.ratings, picks=8).collect()))
    assert got == plain_list([(r.movieId, r.title) for r in t.movies.collect()], [(r.userId, r.movieId) for r in t.ratings.collect()], 8, 5)
    assert newcomer_movie_list(t.movies, t.ratings.limit(0)).count() == 0
