"""A ratings log kept from weekly deliveries, and how past weeks' figures change with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.functions import mean_rounded
from marquee.plans.maintenance import utc_date

KEYS = ("userId", "movieId", "rating", "timestamp")
UNTIMED = "untimed"


def week_start(seconds: str):
    """The Monday (UTC) on or before a time in epoch seconds."""
    return F.date_sub(utc_date(seconds), F.weekday(utc_date(seconds)))


class RatingLog:
    """A stored log that holds each rating once, with the delivery that first brought it.

    Layout below ``path``: ``ratings/delivery=<n>/week=<monday>/`` holds what
    delivery ``n`` added, and ``applied/`` has a row for each applied delivery.
    That row is written last: a delivery that died on the way is done again and
    replaces what it left, and one that is in the list changes nothing. Equal
    ratings have equal times, so a delivery is compared only with the stored
    weeks it has ratings of.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def applied(self) -> set[int]:
        try:
            return {row[0] for row in self.spark.read.schema("delivery long").parquet(f"{self.path}/applied").collect()}
        except AnalysisException:
            return set()

    def read(self) -> DataFrame:
        """``userId, movieId, rating, timestamp, delivery, week`` of every rating."""
        schema = "userId long, movieId long, rating double, timestamp long, delivery long, week string"
        applied = self.applied()
        if not applied:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/ratings").where(F.col("delivery").isin(*applied))

    def apply(self, delivery: int, ratings: DataFrame) -> bool:
        """Add what is new in a delivery; False if it was applied before."""
        if delivery in self.applied():
            return False
        week = F.coalesce(week_start("timestamp").cast("string"), F.lit(UNTIMED))
        rows = ratings.select(*KEYS).distinct().withColumn("week", week)
        weeks = [row[0] for row in rows.select("week").distinct().collect()]
        known = self.read().where(F.col("week").isin(*weeks)).alias("known")
        same = F.col("new.week") == F.col("known.week")
        for key in KEYS:
            same = same & F.col(f"new.{key}").eqNullSafe(F.col(f"known.{key}"))
        new = rows.alias("new").join(known, same, "left_anti")
        new.repartition("week", F.pmod(F.xxhash64(*KEYS), F.lit(8))).write.partitionBy("week").mode("overwrite").parquet(f"{self.path}/ratings/delivery={delivery}")
        self.spark.createDataFrame([(delivery,)], "delivery long").write.mode("append").parquet(f"{self.path}/applied")
        return True


def week_revisions(log: DataFrame) -> DataFrame:
    """``weekStart, delivery, newRatings, ratingCount, avgRating, completeness``: a week's figures after each delivery that changed them."""
    each = log.where(F.col("timestamp").isNotNull()).groupBy("week", "delivery").agg(
        F.count(F.lit(1)).alias("newRatings"), F.sum("rating").alias("sum"), F.count("rating").alias("rated")
    )
    # One row a week and delivery from here on.
    week = Window.partitionBy("week")
    so_far = week.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
    known = F.sum("newRatings").over(so_far)
    return each.select(
        F.col("week").cast("date").alias("weekStart"),
        "delivery",
        "newRatings",
        known.alias("ratingCount"),
        mean_rounded(F.sum("sum").over(so_far), F.sum("rated").over(so_far)).alias("avgRating"),
        (known / F.sum("newRatings").over(week)).alias("completeness"),
    )


def rating_week_revisions(arrivals: DataFrame, path: str) -> DataFrame:
    """Apply the deliveries in ``arrivals`` to the log at ``path`` in turn; returns the figures of every week as they were revised."""
    log = RatingLog(arrivals.sparkSession, path)
    for (delivery,) in arrivals.select("delivery").distinct().orderBy("delivery").collect():
        log.apply(delivery, arrivals.where(F.col("delivery") == delivery))
    return week_revisions(log.read())


RATING_WEEK_REVISIONS_SQL = """
WITH first AS (
    SELECT userId, movieId, rating, timestamp, min(delivery) AS delivery FROM rating_arrivals GROUP BY ALL),
each AS (
    SELECT CAST(date_trunc('week', make_timestamp(timestamp * 1000000)) AS DATE) AS weekStart, delivery,
           count(*) AS n, sum(rating) AS total, count(rating) AS rated
    FROM first WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT weekStart, delivery, n AS newRatings, CAST(sum(n) OVER w AS BIGINT) AS ratingCount,
       floor(sum(total) OVER w / nullif(sum(rated) OVER w, 0) * 100 + 0.5) / 100 AS avgRating,
       sum(n) OVER w / sum(n) OVER (PARTITION BY weekStart) AS completeness
FROM each WINDOW w AS (PARTITION BY weekStart ORDER BY delivery)
"""
