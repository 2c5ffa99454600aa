"""How raters depart from what others thought of a movie when they rated it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.running import with_earlier_totals
from marquee.plans.models import on_scale

EARLIER_RATINGS = 10


def rater_departure_from_standing(ratings: DataFrame, least: int = EARLIER_RATINGS) -> DataFrame:
    """``userId, judgedRatings, meanDeparture, meanDistance`` of every rater of a movie with a standing.

    A movie's standing is the mean of its ratings from before the second of the
    rating, once there are ``least`` of them. Later ratings never change it. The
    departure is the rating minus the standing; the distance drops its sign.
    Ratings off the half-star scale or without a time are left out. Totals are
    kept in half stars, as whole numbers, so they are exact in any order.
    """
    used = on_scale(ratings).where(F.col("timestamp").isNotNull())
    halves = used.select("userId", "movieId", "timestamp", (F.col("rating") * 2).cast("bigint").alias("halves"))
    judged = with_earlier_totals(halves, "movieId", "timestamp", "halves").where(F.col("earlierRows") >= least)
    departure = F.col("halves") / 2 - F.col("earlierSum") / F.col("earlierRows") / 2
    return judged.groupBy("userId").agg(
        F.count(F.lit(1)).alias("judgedRatings"),
        F.avg(departure).alias("meanDeparture"),
        F.avg(F.abs(departure)).alias("meanDistance"),
    )


RATER_DEPARTURE_SQL = """
WITH used AS (
    SELECT userId, rating, movieId, timestamp FROM ratings
    WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
judged AS (
    SELECT userId, rating - avg(rating) OVER before AS departure, count(*) OVER before AS earlier FROM used
    WINDOW before AS (PARTITION BY movieId ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT userId, count(*) AS judgedRatings, avg(departure) AS meanDeparture, avg(abs(departure)) AS meanDistance
FROM judged WHERE earlier >= 10 GROUP BY userId
"""
