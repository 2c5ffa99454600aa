"""The catalogue as it was at any time, and ratings by the title a movie then had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.totals import with_mean
from marquee.plans import sqlparts


def catalogue_history(deliveries: DataFrame) -> DataFrame:
    """Versions of each movie: ``movieId, title, genres`` from ``validFrom`` to before ``validTo``.

    ``deliveries`` holds ``movieId, title, genres``, the date ``validFrom`` of the
    delivery and the ``position`` of the row in it. The last row of a movie in a
    delivery counts. A delivery that repeats what is already valid opens no new
    version. The newest version has no ``validTo``. Rows without an id or a date
    are left out.

    Rows are reduced to one for each movie and delivery before the window, so an
    id that fills a delivery is no large group.
    """
    known = deliveries.where("movieId IS NOT NULL AND validFrom IS NOT NULL")
    last = known.groupBy("movieId", "validFrom").agg(F.max(F.struct("position", "title", "genres")).alias("row"))
    in_time = Window.partitionBy("movieId").orderBy("validFrom")
    now, before = F.struct("row.title", "row.genres"), F.lag(F.struct("row.title", "row.genres")).over(in_time)
    changed = last.withColumn("same", before.isNotNull() & now.eqNullSafe(before)).where("NOT same")
    return changed.select("movieId", "row.title", "row.genres", "validFrom", F.lead("validFrom").over(in_time).alias("validTo"))


def ratings_by_version(history: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rows and mean of the ratings that each version of a movie got while it was valid.

    Days are in the session's time zone. Ratings without a time, and those from
    before the first version of their movie, count nowhere. Ratings are added up by
    movie and day first, so a movie with a third of the log joins as one row a day.
    """
    day = F.to_date(F.timestamp_seconds("timestamp")).alias("day")
    timed = ratings.where("movieId IS NOT NULL AND timestamp IS NOT NULL")
    daily = timed.groupBy(F.col("movieId").alias("rated"), day).agg(
        F.sum("rating").alias("ratingSum"), F.count("rating").alias("ratedCount"), F.count(F.lit(1)).alias("rowCount")
    )
    valid = (F.col("day") >= F.col("validFrom")) & (F.col("validTo").isNull() | (F.col("day") < F.col("validTo")))
    keys = ["movieId", "title", "genres", "validFrom", "validTo"]
    found = history.join(daily, (F.col("movieId") == F.col("rated")) & valid, "left")
    totals = found.groupBy(*keys).agg(
        F.sum("ratingSum").alias("ratingSum"), F.sum("ratedCount").alias("ratedCount"), F.coalesce(F.sum("rowCount"), F.lit(0)).alias("ratingRows")
    )
    return with_mean(totals).select(*keys, "ratingRows", "avgRating")


#: Over the views ``deliveries`` and ``ratings``.
RATINGS_BY_VERSION_SQL = f"""
WITH last AS (
    SELECT * FROM deliveries WHERE movieId IS NOT NULL AND validFrom IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movieId, validFrom
        ORDER BY position DESC NULLS LAST, title DESC NULLS LAST, genres DESC NULLS LAST) = 1),
changed AS (
    SELECT * FROM last
    WINDOW w AS (PARTITION BY movieId ORDER BY validFrom)
    QUALIFY row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w OR genres IS DISTINCT FROM lag(genres) OVER w),
versions AS (SELECT *, lead(validFrom) OVER (PARTITION BY movieId ORDER BY validFrom) AS validTo FROM changed)
SELECT v.movieId, v.title, v.genres, v.validFrom, v.validTo, count(r.timestamp) AS ratingRows, {sqlparts.round2('avg(r.rating)')} AS avgRating
FROM versions v LEFT JOIN ratings r ON r.movieId = v.movieId
    AND make_timestamp(r.timestamp * 1000000) >= v.validFrom AND (v.validTo IS NULL OR make_timestamp(r.timestamp * 1000000) < v.validTo)
GROUP BY ALL
"""
