"""Taste segments: bounds on the result, and what happens with few or odd profiles."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import duck
from marquee.plans.segments import first_centres, nearest, rater_taste_segments, settled
from marquee.sources.tables import load_tables

PROFILES_SQL = r"""
SELECT userId, genre, count(*) AS n FROM (
    SELECT movieId, unnest(list_distinct(list_filter(list_transform(string_split(genres, '|'),
        lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre
    FROM movies WHERE genres IS NOT NULL) JOIN ratings USING (movieId) GROUP BY userId, genre
"""


def distance(a, b):
    return sum((a.get(g, 0) - b.get(g, 0)) ** 2 for g in {*a, *b}) ** 0.5


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_raters_belong_to_the_nearest_centre(spark, data_root, scratch, size):
    folder = f"{data_root}/{size}"
    t = load_tables(spark, folder)
    found = {r.userId: (r.segment, r.distance) for r in rater_taste_segments(t.movies, t.ratings, scratch).collect()}
    profiles = defaultdict(dict)
    for user, genre, n in duck(folder).execute(PROFILES_SQL).fetchall():
        profiles[user][genre] = n
    profiles = {u: {g: n / sum(p.values()) for g, n in p.items()} for u, p in profiles.items()}
    assert found.keys() == profiles.keys()
    raters = Counter(s for s, _ in found.values())
    assert set(raters) == set(range(8))
    centres = {s: defaultdict(float) for s in raters}
    for user, (s, _) in found.items():
        for g, x in profiles[user].items():
            centres[s][g] += x / raters[s]
    assert all(abs(d - distance(profiles[u], centres[s])) < 1e-9 for u, (s, d) in found.items())
    astray = sum(min(distance(profiles[u], c) for c in centres.values()) < d - 1e-9 for u, (_, d) in found.items())
    assert astray <= 0.02 * len(found)
    stored = {r.segment: r for r in spark.read.parquet(f"{scratch}/segments").collect()}
    assert {s: r.raters for s, r in stored.items()} == raters
    assert all(distance(r.centre, centres[s]) < 1e-9 for s, r in stored.items())


@pytest.mark.parametrize("kinds", [0, 1, 3, 8, 9])
def test_few_different_profiles(spark, scratch, kinds):
    movies = spark.createDataFrame([(i, "t", f"g{i}") for i in range(9)], "movieId long, title string, genres string")
    rows = [(u, u % kinds, 3.0, 1) for u in range(400)] if kinds else []
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    found = rater_taste_segments(movies, ratings, scratch).collect()
    assert len(found) == len(rows)
    assert len({r.segment for r in found}) == min(kinds, 8)
    assert len({(r.userId % kinds, r.segment) for r in found}) == kinds  # equal profiles share a segment
    assert spark.read.parquet(f"{scratch}/segments").count() == min(kinds, 8)


def test_first_centres_are_means_of_the_profiles_they_are_drawn_from():
    drawn = np.random.default_rng(1).dirichlet(np.ones(5), 300)
    centres = settled(drawn, first_centres(drawn, 8))
    own = nearest(drawn, centres)[0]
    assert np.allclose(centres, [drawn[own == i].mean(0) for i in range(8)])
