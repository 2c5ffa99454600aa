"""The ratings reports: genre and movie summaries and the leaderboards.

Every report joins the catalogue to per-movie totals (see
``marquee.operators.totals``) instead of to raw ratings, then rolls the totals
up to its own grouping. The pairing semantics are those of joining every
catalogue row with every rating of its id: a repeated catalogue row or a
repeated genre item counts the ratings again, NULL ratings count in the
counts but not the means, and orphan ratings and unrated movies vanish.

Means are rounded half up to two places; leaderboards rank by the rounded
mean. Full ties are broken by the genre, or by movie id and then title, so
every run gives the same winners.

Each function takes an optional precomputed ``totals`` so that one run can
share a single pass over the ratings among all reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_items, has_genre_list
from marquee.operators.ranking import best_per_group, rank_within, top_k_per_group
from marquee.operators.totals import TOTAL_COLUMNS, movie_totals, roll_up, with_mean
from marquee.plans import sqlparts
from marquee.plans.catalogue import catalogue_years, dated_movies

GENRE_YEAR_MIN = 1990
DECADE_MOVIE_MIN_YEAR = 1900
DECADE_MOVIE_MIN_RATINGS = 50
DECADE_GENRE_MIN_YEAR = 1980
DECADE_GENRE_MIN_RATINGS = 20


def _totals(ratings: DataFrame | None, totals: DataFrame | None) -> DataFrame:
    if totals is not None:
        return totals
    if ratings is None:
        raise ValueError("give ratings or totals")
    return movie_totals(ratings)


def _explode_items(rows: DataFrame, *keep: str) -> DataFrame:
    return rows.select(*keep, F.explode(genre_items("genres")).alias("genre"), *TOTAL_COLUMNS)


def _by_count_then_mean(count: str, tie: str) -> list[Column]:
    return [F.col(count).desc(), F.col("avgRating").desc_nulls_last(), F.col(tie).asc()]


def _by_mean_then_count(count: str) -> list[Column]:
    return [
        F.col("avgRating").desc_nulls_last(),
        F.col(count).desc(),
        F.col("movieId").asc(),
        F.col("title").asc(),
    ]


# -- summaries -----------------------------------------------------------------


def rated_movie_totals(ratings: DataFrame) -> DataFrame:
    """Per non-NULL movie id: ``ratingSum``, ``ratedCount`` and ``rowCount``."""
    return movie_totals(ratings)


RATED_MOVIE_TOTALS_SQL = """
SELECT movieId, sum(rating) AS ratingSum, count(rating) AS ratedCount, count(*) AS rowCount
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""


def genre_summary(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """``genre, avgRating, movieCount``: mean and number of ratings per genre item.

    ``movieCount`` counts ratings, not movies: one per (rating, genre item).
    """
    rows = (
        movies.where(has_genre_list("genres"))
        .select("movieId", "genres")
        .join(_totals(ratings, totals), "movieId")
    )
    return with_mean(roll_up(_explode_items(rows), ["genre"])).select(
        "genre", "avgRating", F.col("rowCount").alias("movieCount")
    )


GENRE_SUMMARY_SQL = f"""
SELECT g.genre, {sqlparts.round2('avg(r.rating)')} AS avgRating, count(*) AS movieCount
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
GROUP BY g.genre
"""


def movie_summary(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """``title, avgRating, ratingCount`` for every rated catalogue row."""
    return with_mean(movies.select("movieId", "title").join(_totals(ratings, totals), "movieId")).select(
        "title", "avgRating", F.col("rowCount").alias("ratingCount")
    )


MOVIE_SUMMARY_SQL = f"""
SELECT m.title, t.avgRating, t.ratingCount
FROM movies m JOIN (
    SELECT movieId, {sqlparts.round2('avg(rating)')} AS avgRating, count(*) AS ratingCount
    FROM ratings GROUP BY movieId) t ON m.movieId = t.movieId
"""


def movie_summary_with_year(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Every catalogue row with year, decade, rounded mean and rating count.

    Unrated rows are kept with count 0 and a NULL mean.
    """
    joined = with_mean(catalogue_years(movies).join(_totals(ratings, totals), "movieId", "left"))
    return joined.select(
        "movieId",
        "title",
        "year",
        "decade",
        "avgRating",
        F.coalesce(F.col("rowCount"), F.lit(0)).alias("ratingCount"),
    )


MOVIE_SUMMARY_WITH_YEAR_SQL = f"""
SELECT m.movieId, m.title, {sqlparts.year('m.title')} AS year, {sqlparts.decade('m.title')} AS decade,
       t.avgRating, coalesce(t.ratingCount, 0) AS ratingCount
FROM movies m LEFT JOIN (
    SELECT movieId, {sqlparts.round2('avg(rating)')} AS avgRating, count(*) AS ratingCount
    FROM ratings GROUP BY movieId) t ON m.movieId = t.movieId
"""


# -- top genre per release year ---------------------------------------------------


def genre_year_stats(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = GENRE_YEAR_MIN,
) -> DataFrame:
    """``year, genre, avgRating, movieCount`` from ``min_year`` on."""
    rows = dated_movies(movies, min_year, True).join(_totals(ratings, totals), "movieId")
    return with_mean(roll_up(_explode_items(rows, "year"), ["year", "genre"])).select(
        "year", "genre", "avgRating", F.col("rowCount").alias("movieCount")
    )


GENRE_YEAR_STATS_SQL = f"""
SELECT g.year, g.genre, {sqlparts.round2('avg(r.rating)')} AS avgRating, count(*) AS movieCount
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
WHERE g.year >= {GENRE_YEAR_MIN}
GROUP BY g.year, g.genre
"""


def genre_year_ranking(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = GENRE_YEAR_MIN,
) -> DataFrame:
    """Every genre of every year, ranked by count, then mean, then name."""
    stats = genre_year_stats(movies, ratings, totals, min_year)
    return rank_within(stats, ["year"], _by_count_then_mean("movieCount", "genre"))


GENRE_YEAR_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY year
    ORDER BY movieCount DESC, avgRating DESC NULLS LAST, genre) AS INTEGER) AS rank
FROM ({GENRE_YEAR_STATS_SQL})
"""


def top_genre_by_year(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = GENRE_YEAR_MIN,
) -> DataFrame:
    """``Year, Genre, Rating``: each year's most-rated genre, ascending by year."""
    stats = genre_year_stats(movies, ratings, totals, min_year)
    best = best_per_group(stats, ["year"], _by_count_then_mean("movieCount", "genre"))
    return best.select(
        F.col("year").alias("Year"), F.col("genre").alias("Genre"), F.col("avgRating").alias("Rating")
    ).orderBy("Year")


TOP_GENRE_BY_YEAR_SQL = f"""
SELECT year AS Year, genre AS Genre, avgRating AS Rating
FROM ({GENRE_YEAR_RANKING_SQL}) WHERE rank = 1 ORDER BY Year
"""


def top_genre_by_year_shown(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None, rows: int = 35
) -> DataFrame:
    """The first ``rows`` rows of the top-genre-per-year leaderboard."""
    return top_genre_by_year(movies, ratings, totals).limit(rows)


TOP_GENRE_BY_YEAR_SHOWN_SQL = f"SELECT * FROM ({TOP_GENRE_BY_YEAR_SQL}) ORDER BY Year LIMIT 35"


# -- top movie per decade --------------------------------------------------------


def decade_movie_stats(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_MOVIE_MIN_YEAR,
) -> DataFrame:
    """``decade, movieId, title, avgRating, ratingCount`` from ``min_year`` on.

    Catalogue rows of any genres count; identical catalogue rows add up.
    """
    rows = dated_movies(movies, min_year, False).join(_totals(ratings, totals), "movieId")
    return with_mean(roll_up(rows, ["decade", "movieId", "title"])).select(
        "decade", "movieId", "title", "avgRating", F.col("rowCount").alias("ratingCount")
    )


DECADE_MOVIE_STATS_SQL = f"""
SELECT m.decade, m.movieId, m.title, {sqlparts.round2('avg(r.rating)')} AS avgRating,
       count(*) AS ratingCount
FROM (SELECT movieId, title, {sqlparts.year()} AS year, {sqlparts.decade()} AS decade FROM movies) m
JOIN ratings r ON m.movieId = r.movieId
WHERE m.year >= {DECADE_MOVIE_MIN_YEAR}
GROUP BY m.decade, m.movieId, m.title
"""


def decade_movie_ranking(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_MOVIE_MIN_YEAR,
    min_ratings: int = DECADE_MOVIE_MIN_RATINGS,
) -> DataFrame:
    """Movies with at least ``min_ratings`` ratings, ranked within their decade."""
    stats = decade_movie_stats(movies, ratings, totals, min_year)
    qualified = stats.where(F.col("ratingCount") >= min_ratings)
    return rank_within(qualified, ["decade"], _by_mean_then_count("ratingCount"))


DECADE_MOVIE_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY decade
    ORDER BY avgRating DESC NULLS LAST, ratingCount DESC, movieId, title) AS INTEGER) AS rank
FROM ({DECADE_MOVIE_STATS_SQL}) WHERE ratingCount >= {DECADE_MOVIE_MIN_RATINGS}
"""


def top_movie_by_decade(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_MOVIE_MIN_YEAR,
    min_ratings: int = DECADE_MOVIE_MIN_RATINGS,
) -> DataFrame:
    """``Decade, Title, Rating``: each decade's best-rated well-supported movie."""
    stats = decade_movie_stats(movies, ratings, totals, min_year)
    qualified = stats.where(F.col("ratingCount") >= min_ratings)
    best = best_per_group(qualified, ["decade"], _by_mean_then_count("ratingCount"))
    return best.select(
        F.col("decade").alias("Decade"), F.col("title").alias("Title"), F.col("avgRating").alias("Rating")
    ).orderBy("Decade")


TOP_MOVIE_BY_DECADE_SQL = f"""
SELECT decade AS Decade, title AS Title, avgRating AS Rating
FROM ({DECADE_MOVIE_RANKING_SQL}) WHERE rank = 1 ORDER BY Decade
"""


def top_movie_by_decade_shown(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None, rows: int = 20
) -> DataFrame:
    """The first ``rows`` rows of the top-movie-per-decade leaderboard."""
    return top_movie_by_decade(movies, ratings, totals).limit(rows)


TOP_MOVIE_BY_DECADE_SHOWN_SQL = f"SELECT * FROM ({TOP_MOVIE_BY_DECADE_SQL}) ORDER BY Decade LIMIT 20"


# -- top movie per decade and genre ------------------------------------------------


def decade_genre_movie_stats(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_GENRE_MIN_YEAR,
) -> DataFrame:
    """``decade, genre, movieId, title, avgRating, ratingCount`` from ``min_year`` on."""
    rows = dated_movies(movies, min_year, True).join(_totals(ratings, totals), "movieId")
    keys = ["decade", "genre", "movieId", "title"]
    return with_mean(roll_up(_explode_items(rows, "decade", "movieId", "title"), keys)).select(
        *keys, "avgRating", F.col("rowCount").alias("ratingCount")
    )


DECADE_GENRE_MOVIE_STATS_SQL = f"""
SELECT g.decade, g.genre, g.movieId, g.title, {sqlparts.round2('avg(r.rating)')} AS avgRating,
       count(*) AS ratingCount
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
WHERE g.year >= {DECADE_GENRE_MIN_YEAR}
GROUP BY g.decade, g.genre, g.movieId, g.title
"""


def decade_genre_movie_ranking(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_GENRE_MIN_YEAR,
    min_ratings: int = DECADE_GENRE_MIN_RATINGS,
) -> DataFrame:
    """Movies with at least ``min_ratings`` ratings in a genre, ranked per decade and genre."""
    stats = decade_genre_movie_stats(movies, ratings, totals, min_year)
    qualified = stats.where(F.col("ratingCount") >= min_ratings)
    return rank_within(qualified, ["decade", "genre"], _by_mean_then_count("ratingCount"))


DECADE_GENRE_MOVIE_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY decade, genre
    ORDER BY avgRating DESC NULLS LAST, ratingCount DESC, movieId, title) AS INTEGER) AS rank
FROM ({DECADE_GENRE_MOVIE_STATS_SQL}) WHERE ratingCount >= {DECADE_GENRE_MIN_RATINGS}
"""


def decade_genre_winners(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_GENRE_MIN_YEAR,
    min_ratings: int = DECADE_GENRE_MIN_RATINGS,
) -> DataFrame:
    """The statistics row of the best-rated movie per decade and genre."""
    stats = decade_genre_movie_stats(movies, ratings, totals, min_year)
    qualified = stats.where(F.col("ratingCount") >= min_ratings)
    return best_per_group(qualified, ["decade", "genre"], _by_mean_then_count("ratingCount"))


def top_movie_by_decade_genre(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    min_year: int = DECADE_GENRE_MIN_YEAR,
    min_ratings: int = DECADE_GENRE_MIN_RATINGS,
) -> DataFrame:
    """``Decade, Genre, Title, Rating``: best-rated movie per decade and genre."""
    best = decade_genre_winners(movies, ratings, totals, min_year, min_ratings)
    return best.select(
        F.col("decade").alias("Decade"),
        F.col("genre").alias("Genre"),
        F.col("title").alias("Title"),
        F.col("avgRating").alias("Rating"),
    ).orderBy("Decade", "Genre")


TOP_MOVIE_BY_DECADE_GENRE_SQL = f"""
SELECT decade AS Decade, genre AS Genre, title AS Title, avgRating AS Rating
FROM ({DECADE_GENRE_MOVIE_RANKING_SQL}) WHERE rank = 1 ORDER BY Decade, Genre
"""


def winner_decades(
    movies: DataFrame, ratings: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """``Decade``: decades with at least one per-genre winner, ascending."""
    return top_movie_by_decade_genre(movies, ratings, totals).select("Decade").distinct().orderBy("Decade")


WINNER_DECADES_SQL = f"SELECT DISTINCT Decade FROM ({TOP_MOVIE_BY_DECADE_GENRE_SQL}) ORDER BY Decade"


def decade_winners(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    decade: int = 2010,
) -> DataFrame:
    """``Genre, Title, Rating``: one decade's per-genre winners, by genre."""
    winners = top_movie_by_decade_genre(movies, ratings, totals)
    return winners.where(F.col("Decade") == decade).select("Genre", "Title", "Rating").orderBy("Genre")


DECADE_WINNERS_SQL = f"""
SELECT Genre, Title, Rating FROM ({TOP_MOVIE_BY_DECADE_GENRE_SQL}) WHERE Decade = 2010 ORDER BY Genre
"""


def decade_winners_shown(
    movies: DataFrame,
    ratings: DataFrame | None = None,
    totals: DataFrame | None = None,
    rows_per_decade: int = 50,
) -> DataFrame:
    """Each decade's first ``rows_per_decade`` winners by genre, decade by decade.

    One distributed plan for all decades instead of one job per decade.
    """
    winners = top_movie_by_decade_genre(movies, ratings, totals)
    shown = top_k_per_group(winners, ["Decade"], [F.col("Genre").asc()], rows_per_decade, "_row")
    return shown.drop("_row").orderBy("Decade", "Genre")


DECADE_WINNERS_SHOWN_SQL = f"""
SELECT Decade, Genre, Title, Rating FROM (
    SELECT *, row_number() OVER (PARTITION BY Decade ORDER BY Genre) AS n
    FROM ({TOP_MOVIE_BY_DECADE_GENRE_SQL})) WHERE n <= 50 ORDER BY Decade, Genre
"""
