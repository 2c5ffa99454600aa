"""Catalogue views: release years, decades and genre items per catalogue row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import decade_of, genre_items, has_genre_list, release_year
from marquee.plans import sqlparts


def catalogue_years(movies: DataFrame) -> DataFrame:
    """``movieId, title, year, decade`` for every catalogue row, repeats kept."""
    year = release_year("title")
    return movies.select("movieId", "title", year.alias("year"), decade_of(year).alias("decade"))


def catalogue_genres(movies: DataFrame) -> DataFrame:
    """``movieId, genre``: one row per catalogue row and genre item.

    Rows whose list is NULL or the no-genres sentinel are left out; the list
    ``''`` gives one empty genre and ``War|War`` gives two ``War`` rows.
    """
    return movies.where(has_genre_list("genres")).select(
        "movieId", F.explode(genre_items("genres")).alias("genre")
    )


def dated_movies(movies: DataFrame, min_year: int | None, listed_genres_only: bool) -> DataFrame:
    """Catalogue rows released in or after ``min_year``, with year and decade.

    Rows without a release year drop out; ``min_year=None`` keeps every year. With ``listed_genres_only``, rows
    whose genre list is NULL or the sentinel drop out too.
    """
    if listed_genres_only:
        movies = movies.where(has_genre_list("genres"))
    year = release_year("title")
    return (
        movies.select("movieId", "title", "genres", year.alias("year"))
        .where(F.col("year").isNotNull() if min_year is None else F.col("year") >= min_year)
        .withColumn("decade", decade_of("year"))
    )


CATALOGUE_YEARS_SQL = f"""
SELECT movieId, title, {sqlparts.year()} AS year, {sqlparts.decade()} AS decade FROM movies
"""

CATALOGUE_GENRES_SQL = f"""
SELECT movieId, unnest(string_split(genres, '|')) AS genre FROM movies WHERE {sqlparts.LISTED}
"""
