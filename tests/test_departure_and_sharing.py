"""Departures from a movie's standing, and the shareable copy of the log."""

import random
from collections import Counter

import duckdb
import pytest

from conftest import duck, duck_frames, rows_of
from marquee.plans.sharing import shareable_ratings
from marquee.plans.standing import RATER_DEPARTURE_SQL, rater_departure_from_standing

SCHEMA = "userId long, movieId long, rating double, timestamp long"


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_departures_match_a_window_over_each_movie(spark, data_root, size):
    ratings = spark.read.parquet(f"{data_root}/{size}/ratings.parquet")
    want = rows_of(duck(f"{data_root}/{size}").execute(RATER_DEPARTURE_SQL).fetchall())
    assert want and rows_of(rater_departure_from_standing(ratings).collect()) == want


def test_a_movie_with_all_ratings_spans_tasks(spark):
    random.seed(1)
    rows = [(random.randrange(50), 7, random.randrange(1, 11) / 2, random.randrange(300)) for _ in range(3000)] + [(1, 8, 3.0, 5), (None, 7, 9.0, 1)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    want = duck_frames(duckdb.connect(), {"ratings": ratings}).execute(RATER_DEPARTURE_SQL).fetchall()
    assert rows_of(rater_departure_from_standing(ratings).collect()) == rows_of(want)
    assert rater_departure_from_standing(ratings.limit(0)).count() == 0


def released(rows, movies_each, raters_each):
    latest = {}
    for user, movie, rating, time in rows:
        if movie is not None and rating is not None and rating in [x / 2 for x in range(1, 11)]:
            latest[user, movie] = max(latest.get((user, movie), (-1, 0)), (-1 if time is None else time, rating))
    while True:
        movies, users = Counter(m for _, m in latest), Counter(u for u, _ in latest)
        kept = {(u, m): x for (u, m), x in latest.items() if movies[m] >= raters_each and users[u] >= movies_each}
        if len(kept) == len(latest):
            return {(u, m, r, None if t < 0 else t) for (u, m), (t, r) in kept.items()}
        latest = kept


def test_the_release_is_the_largest_set_without_rare_movies_or_raters(spark, scratch):
    random.seed(4)
    rows = [(u, int(random.paretovariate(0.6)) % 90, random.choice([None, 0.7, 3.0, 4.5]), random.choice([None, 86_399, 86_400])) for u in range(140) for _ in range(random.randrange(30))]
    want = released(rows, 6, 5)
    assert 0 < len(want) < len(released(rows, 1, 1))
    got = shareable_ratings(spark.createDataFrame(rows, SCHEMA), f"{scratch}/copy", 6, 5).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    copy = spark.read.parquet(f"{scratch}/copy")
    assert copy.columns == ["raterNo", "movieId", "rating", "ratedOn"]
    shared = copy.collect()
    def by_rater(rows):
        return sorted(tuple(sorted(x)) for x in rows.values())

    groups, wanted = {}, {}
    for r in shared:
        groups.setdefault(r.raterNo, []).append((r.movieId, r.rating, str(r.ratedOn)))
    for u, m, r, t in want:
        wanted.setdefault(u, []).append((m, r, str(None if t is None else ["1970-01-01", "1970-01-02"][t // 86_400])))
    assert by_rater(groups) == by_rater(wanted)


def test_pairs_are_stored_again_only_when_some_are_taken_out(spark, monkeypatch):
    from marquee.plans import sharing

    sizes, store = [], sharing.checkpointed
    monkeypatch.setattr(sharing, "checkpointed", lambda df: sizes.append(df.count()) or store(df))
    pairs = spark.createDataFrame([(u, m) for u in range(9) for m in range(9)] + [(0, 77)], "userId long, movieId long")
    assert sharing.well_connected(pairs, {"movieId": 3, "userId": 3}).count() == 81
    assert [n for n in sizes if n > 9] == [82, 81]
