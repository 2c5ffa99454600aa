"""The nightly refresh and merged films, on small tables made up for the tests."""

from marquee.plans.films import film_ids, film_summary
from marquee.plans.refresh import changed_winners, nightly_refresh
from marquee.plans.reports import decade_genre_winners

MOVIES = "movieId long, title string, genres string"
RATINGS = "userId long, movieId long, rating double, timestamp long"


def test_winners_change_with_the_deliveries(spark, scratch):
    movies = spark.createDataFrame([(1, "One (1994)", "Drama"), (2, "Two (1995)", "Drama"), (3, "Old (1985)", "Noir")], MOVIES)
    ratings = spark.createDataFrame([(u, m, r, u) for u in range(2000) for m, r in ((1, 4.0), (2, 3.0), (3, 3.0))], RATINGS)
    lines = spark.createDataFrame([(1, "1,One (1994),Comedy"), (2, "x,bad"), (3, "4,Four (2001),Noir")], "line_id long, value string")
    feed = spark.createDataFrame(
        [(str(u), "4", "5.0", "9", "app") for u in range(2000)] + [("u1", "4", "5.0", "9", "app")],
        "userId string, movieId string, rating string, timestamp string, source string",
    )
    got = nightly_refresh(movies, ratings, lines, feed, scratch)
    rows = {(r.Decade, r.Genre): (r.change, r.movieIdBefore, r.movieIdAfter) for r in got.collect()}
    assert rows == {
        (1990, "Drama"): ("replaced", 1, 2),
        (1990, "Comedy"): ("new", None, 1),
        (2000, "Noir"): ("new", None, 4),
    }
    assert spark.read.parquet(f"{scratch}/log/ratings").count() == 8000
    assert spark.read.parquet(f"{scratch}/log/quarantine").count() == 1
    assert spark.read.parquet(f"{scratch}/movies/quarantine").count() == 1
    winners = decade_genre_winners(movies, ratings)
    assert changed_winners(winners, winners).count() == 0
    assert {r.change for r in changed_winners(winners, winners.limit(0)).collect()} == {"gone"}


def test_ids_of_one_film_are_merged(spark, scratch):
    rows = [
        (5, "Lantern, The (1999)", "x"),
        (3, " the  LANTERN (1999) (2004)", "x"),
        (3, "Lamp (1999)", "x"),
        (9, "Lamp (1999)", None),
        (7, "Lamp (2000)", "x"),
        (8, "(1999)", "x"),
        (6, "Lamp", "x"),
    ]
    movies = spark.createDataFrame(rows, MOVIES)
    films = {r.movieId: r.filmId for r in film_ids(movies).collect()}
    assert films == {3: 3, 5: 3, 9: 3, 7: 7, 8: 8, 6: 6}
    ratings = spark.createDataFrame([(1, 3, 4.0, 1), (1, 5, 5.0, 2), (2, 9, None, 3), (2, 99, 1.0, 3), (3, 7, None, 1)], RATINGS)
    got = {r.filmId: tuple(r)[1:] for r in film_summary(movies, ratings, f"{scratch}/ids").collect()}
    assert got == {3: (3, 2, 3, 4.5), 7: (1, 1, 1, None), 8: (1, 0, 0, None), 6: (1, 0, 0, None)}
    assert spark.read.parquet(f"{scratch}/ids").count() == 6
