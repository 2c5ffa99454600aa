"""Films that the catalogue lists under several ids.

Catalogue ids whose titles agree in name and year are one film. An id may
have several rows and so several names, which links further ids; the groups
are the connected components of ids and names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import mean_rounded
from marquee.operators.components import bipartite_components
from marquee.operators.skew import heavy_keys, salted_join, shuffle_partitions
from marquee.operators.totals import movie_totals
from marquee.plans import sqlparts

YEAR_IN_TITLE = r"(?s)\A(.*?)\(([0-9]{4})\)"


def film_key(title: str) -> F.Column:
    """Name and year of a title as one text, or NULL if it lacks either.

    The name is lower-cased with single spaces and its article in front:
    ``Lantern, The (1999)`` gives ``1999 the lantern``.
    """
    before = F.regexp_extract(title, YEAR_IN_TITLE, 1)
    year = F.regexp_extract(title, YEAR_IN_TITLE, 2)
    name = F.trim(F.regexp_replace(F.lower(before), r"\s+", " "))
    name = F.trim(F.regexp_replace(name, r"(?s)\A(.*), (the|an?)\z", "$2 $1"))
    return F.when((year != "") & (name != ""), F.concat_ws(" ", year, name))


def film_ids(movies: DataFrame) -> DataFrame:
    """``movieId, filmId``: the smallest id of the film that each catalogue id belongs to.

    The joins are merge joins, so that no names or ids of the whole catalogue pass through the driver.
    """
    named = movies.where(F.col("movieId").isNotNull()).select("movieId", film_key("title").alias("film"))
    labels, _ = bipartite_components(named.where(F.col("film").isNotNull()).hint("merge"), "film", "movieId")
    return (
        named.select("movieId")
        .distinct()
        .join(labels.hint("merge"), "movieId", "left")
        .select("movieId", F.coalesce("label", "movieId").alias("filmId"))
    )


def film_summary(movies: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """Per film, its ids, distinct raters, ratings and rounded mean over all its ids.

    The table of ``film_ids`` is written to ``path`` first. Ratings are
    reduced to one row per film and rater before the raters are counted.
    """
    film_ids(movies).write.parquet(path)
    ids = movies.sparkSession.read.parquet(path)
    heavy = heavy_keys(movie_totals(ratings), "movieId", "rowCount")
    rated = salted_join(ratings.select("userId", "movieId", "rating"), ids, "movieId", heavy, shuffle_partitions(ratings))
    per_rater = rated.groupBy("filmId", "userId").agg(
        F.sum("rating").alias("ratingSum"), F.count("rating").alias("ratedCount"), F.count(F.lit(1)).alias("rowCount")
    )
    totals = per_rater.groupBy("filmId").agg(
        F.count("userId").alias("raters"),
        F.sum("rowCount").alias("ratingCount"),
        mean_rounded(F.sum("ratingSum"), F.sum("ratedCount")).alias("avgRating"),
    )
    films = ids.groupBy("filmId").agg(F.count(F.lit(1)).alias("ids"))
    return films.join(totals.hint("merge"), "filmId", "left").select(
        "filmId",
        "ids",
        F.coalesce("raters", F.lit(0)).cast("bigint").alias("raters"),
        F.coalesce("ratingCount", F.lit(0)).cast("bigint").alias("ratingCount"),
        "avgRating",
    )


FILM_SUMMARY_SQL = f"""
WITH RECURSIVE titles AS (
    SELECT movieId, regexp_extract(title, '\\(([0-9]{{4}})\\)', 1) AS year,
           trim(regexp_replace(lower(regexp_extract(title, '^(.*?)\\([0-9]{{4}}\\)', 1, 's')), '\\s+', ' ', 'g')) AS name
    FROM movies),
keys AS (
    SELECT DISTINCT movieId, year, trim(regexp_replace(name, '^(.*), (the|an?)$', '\\2 \\1')) AS name
    FROM titles WHERE year <> '' AND name <> ''),
reach(movieId, other) AS (
    SELECT DISTINCT movieId, movieId FROM movies
    UNION
    SELECT r.movieId, b.movieId FROM reach r JOIN keys a ON a.movieId = r.other
    JOIN keys b ON a.name = b.name AND a.year = b.year),
films AS (SELECT movieId, min(other) AS filmId FROM reach GROUP BY movieId)
SELECT filmId, count(DISTINCT f.movieId) AS ids, count(DISTINCT userId) AS raters, count(r.movieId) AS ratingCount,
       {sqlparts.round2('avg(rating)')} AS avgRating
FROM films f LEFT JOIN ratings r ON f.movieId = r.movieId GROUP BY filmId
"""
