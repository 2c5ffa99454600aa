"""Per-movie rating totals and their roll-ups.

Every report in this package is rolled up from one small table: per movie,
the sum of its non-NULL ratings, how many were non-NULL and how many rows it
has. Building it is a single aggregate over the ratings log whose partial
step runs before the shuffle, so a movie holding a third of all ratings still
leaves each map task as one row. Joins to the catalogue and the unnesting of
genre lists then grow with the number of movies, not with the number of
ratings.

Means are divided once, from summed totals, and rounded last; totals are
never rounded or averaged on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import mean_rounded

TOTAL_COLUMNS = ("ratingSum", "ratedCount", "rowCount")


def movie_totals(ratings: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """``movieId, ratingSum, ratedCount, rowCount`` per movie id of ``ratings``.

    ``ratingSum`` is NULL when every rating of the id is NULL. Orphan ids are
    kept. Rows without a movie id are left out, unless ``keep_null_ids`` asks
    for them as one NULL-keyed row (they never join, but they count).
    """
    rows = ratings.select("movieId", "rating")
    if not keep_null_ids:
        rows = rows.where(F.col("movieId").isNotNull())
    return rows.groupBy("movieId").agg(
        F.sum("rating").alias("ratingSum"),
        F.count("rating").alias("ratedCount"),
        F.count(F.lit(1)).alias("rowCount"),
    )


def total_sums() -> list[Column]:
    """Aggregates that add totals up; use inside ``groupBy(...).agg``."""
    return [
        F.sum("ratingSum").alias("ratingSum"),
        F.sum("ratedCount").alias("ratedCount"),
        F.sum("rowCount").alias("rowCount"),
    ]


def roll_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add totals up per ``keys``."""
    return rows.groupBy(*keys).agg(*total_sums())


def with_mean(totals: DataFrame, name: str = "avgRating") -> DataFrame:
    """Add the rounded mean of non-NULL ratings (NULL when there are none)."""
    return totals.withColumn(name, mean_rounded(F.col("ratingSum"), F.col("ratedCount")))
