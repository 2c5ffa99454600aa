"""How raters and movies change over time: retention of cohorts, and weeks that break a movie's pattern.

Months and weeks are UTC and are computed from whole days since the epoch,
so the session's time zone has no part in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.models import on_scale

DAY_SECONDS = 86400


def rater_retention_by_cohort(ratings: DataFrame) -> DataFrame:
    """For raters who started in the same month, how many rate in each later month.

    Each rater is reduced to the set of their active months, which has one
    entry per calendar month at most, in a single shuffle.
    """
    day = F.floor(F.col("timestamp") / DAY_SECONDS).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")
    months = (
        ratings.where(F.col("timestamp").isNotNull())
        .select("userId", month.alias("month"))
        .groupBy("userId")
        .agg(F.collect_set("month").alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohortMonth"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohortMonth").cast("int")
    counts = active.groupBy("cohortMonth", since.alias("monthsSince")).agg(F.count(F.lit(1)).alias("activeRaters"))
    # All raters of a cohort are active in its first month.
    whole = F.sum(F.when(F.col("monthsSince") == 0, F.col("activeRaters"))).over(Window.partitionBy("cohortMonth"))
    return counts.withColumn("cohortRaters", whole).select(
        "cohortMonth",
        "monthsSince",
        "cohortRaters",
        "activeRaters",
        (F.col("activeRaters") / F.col("cohortRaters")).alias("share"),
    )


RATER_RETENTION_BY_COHORT_SQL = """
WITH active AS (
    SELECT DISTINCT userId, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month
    FROM ratings WHERE timestamp IS NOT NULL),
cohorts AS (SELECT userId, min(month) AS cohortMonth FROM active GROUP BY userId),
sizes AS (SELECT cohortMonth, count(*) AS cohortRaters FROM cohorts GROUP BY cohortMonth)
SELECT cohortMonth, CAST(date_diff('month', cohortMonth, month) AS INTEGER) AS monthsSince, cohortRaters,
       count(*) AS activeRaters, count(*) / cohortRaters AS share
FROM active JOIN cohorts USING (userId) JOIN sizes USING (cohortMonth)
GROUP BY cohortMonth, month, cohortRaters
"""


def unusual_rating_weeks(
    ratings: DataFrame, min_rows: int = 5, min_history: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Weeks in which a movie's mean rating departs sharply from all its earlier ratings.

    ``score`` is the distance of the week's mean from the mean of the
    history, in standard errors. Ratings are first summed per movie and week,
    so the running history of even the most rated movie has one row per week.
    """
    week = F.floor((F.floor(F.col("timestamp") / DAY_SECONDS) + 3) / 7)  # the epoch began on a Thursday
    r = F.col("rating")
    weeks = (
        on_scale(ratings)
        .where(F.col("timestamp").isNotNull())
        .groupBy("movieId", week.alias("week"))
        .agg(F.count(F.lit(1)).alias("weekRows"), F.sum("rating").alias("total"), F.sum(r * r).alias("squares"))
    )
    earlier = Window.partitionBy("movieId").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    rows = F.sum("weekRows").over(earlier)
    scored = weeks.select(
        "movieId",
        F.timestamp_seconds((F.col("week") * 7 - 3) * DAY_SECONDS).alias("weekStart"),
        "weekRows",
        (F.col("total") / F.col("weekRows")).alias("weekMean"),
        rows.alias("historyRows"),
        (F.sum("total").over(earlier) / rows).alias("historyMean"),
        (F.sum("squares").over(earlier) / rows).alias("historySquare"),
    )
    variance = F.col("historySquare") - F.col("historyMean") * F.col("historyMean")
    score = (F.col("weekMean") - F.col("historyMean")) / F.sqrt(F.col("variance") / F.col("weekRows"))
    varied = scored.withColumn("variance", variance).where(
        (F.col("weekRows") >= min_rows) & (F.col("historyRows") >= min_history) & (F.col("variance") > 1e-12)
    )
    return (
        varied.withColumn("score", score)
        .where(F.abs("score") >= threshold)
        .select("movieId", "weekStart", "weekRows", "weekMean", "historyMean", "score")
    )


UNUSUAL_RATING_WEEKS_SQL = """
WITH used AS (
    SELECT movieId, rating, date_trunc('week', make_timestamp(timestamp * 1000000))::TIMESTAMP AS weekStart
    FROM ratings
    WHERE movieId IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
weeks AS (
    SELECT movieId, weekStart, count(*) AS weekRows, avg(rating) AS weekMean FROM used GROUP BY movieId, weekStart),
histories AS (
    SELECT DISTINCT movieId, weekStart, count(*) OVER earlier AS n, avg(rating) OVER earlier AS historyMean,
           stddev_pop(rating) OVER earlier AS s
    FROM used
    WINDOW earlier AS (PARTITION BY movieId ORDER BY weekStart
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT movieId, weekStart, weekRows, weekMean, historyMean, (weekMean - historyMean) / (s / sqrt(weekRows)) AS score
FROM weeks JOIN histories USING (movieId, weekStart)
WHERE weekRows >= 5 AND n >= 30 AND s > 1e-6 AND abs((weekMean - historyMean) / (s / sqrt(weekRows))) >= 3
"""
