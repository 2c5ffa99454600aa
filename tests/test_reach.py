"""Distinct raters of all groups, against exact counts."""

from conftest import duck
from marquee.plans.reach import audience_reach

EXACT = """
SELECT decade, year, genre, count(DISTINCT userId) FROM (
    SELECT movieId, year - year % 10 AS decade, year, unnest(string_split(genres, '|')) AS genre FROM (
        SELECT movieId, genres, CAST(nullif(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS year FROM movies)
    WHERE year IS NOT NULL AND genres <> '(no genres listed)')
JOIN ratings USING (movieId) GROUP BY GROUPING SETS ((decade, year, genre), (decade, year), (decade, genre), (decade), (genre), ())
"""


def test_estimates_are_close_in_every_group(spark, data_root):
    folder = f"{data_root}/sf0.01"
    movies, ratings = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("movies", "ratings"))
    want = {r[:3]: r[3] for r in duck(folder).execute(EXACT).fetchall()}
    got = {tuple(r)[:3]: r.raters for r in audience_reach(movies, ratings).collect()}
    assert got.keys() == want.keys() and (None, None, None) in got
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())
    assert audience_reach(movies.limit(0), ratings).count() == audience_reach(movies, ratings.limit(0)).count() == 0
