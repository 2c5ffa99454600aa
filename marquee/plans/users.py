"""Per-rater reports: activity, genre taste and rating sessions.

These reports keep the user, so the ratings cannot be collapsed to one row
per movie before meeting the catalogue. The join to the genre lists salts the
few movies that hold a large share of all ratings (``marquee.operators.skew``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import genre_items, has_genre_list, mean_rounded
from marquee.operators.ranking import best_per_group
from marquee.operators.skew import SALT, dealt, heavy_keys, salt_large_side, salted_join, shuffle_partitions
from marquee.operators.totals import movie_totals
from marquee.plans import sqlparts
from marquee.session import checkpointed

SESSION_GAP_SECONDS = 1800


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct movies, rounded mean and first and last time."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("ratingRows"),
        F.count_distinct("movieId").alias("movies"),
        mean_rounded(F.sum("rating"), F.count("rating")).alias("avgRating"),
        F.min("timestamp").alias("firstTime"),
        F.max("timestamp").alias("lastTime"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT userId, count(*) AS ratingRows, count(DISTINCT movieId) AS movies,
       {sqlparts.round2('avg(rating)')} AS avgRating, min(timestamp) AS firstTime, max(timestamp) AS lastTime
FROM ratings GROUP BY userId
"""


def user_genre_totals(
    movies: DataFrame, ratings: DataFrame, items_of: Callable[[str], Column] = genre_items
) -> DataFrame:
    """``userId, genre, ratingSum, ratedCount, ratingCount`` over every (rating, genre item) pair.

    Genre lists are dealt by rater before they are unnested, so that a task adds
    up few different keys however many rows it reads. Raters with a large share of
    all ratings are spread over many tasks, and their sums added up afterwards. Large
    logs are dealt to more tasks.
    """
    rows = ratings.count()
    lists = movies.where(has_genre_list("genres")).select("movieId", "genres")
    heavy = heavy_keys(movie_totals(ratings), "movieId", "rowCount")
    rated = ratings.where(F.col("movieId").isNotNull()).select("userId", "movieId", "rating")
    joined = salted_join(rated, lists, "movieId", heavy, shuffle_partitions(ratings))
    busy = heavy_keys(ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("n")), "userId", "n")
    spread = dealt(salt_large_side(joined, "userId", busy, shuffle_partitions(ratings)), rows, "userId", SALT)
    items = spread.select("userId", SALT, F.explode(items_of("genres")).alias("genre"), "rating")
    sums = items.groupBy("userId", SALT, "genre").agg(
        F.sum("rating").alias("ratingSum"), F.count("rating").alias("ratedCount"), F.count(F.lit(1)).alias("ratingCount")
    )
    return dealt(sums.drop(SALT), rows, "userId").groupBy("userId", "genre").agg(
        # Decimal ratings add up to the same sum in any order only without the last digits.
        F.round(F.sum("ratingSum"), 9).alias("ratingSum"),
        F.sum("ratedCount").alias("ratedCount"),
        F.sum("ratingCount").alias("ratingCount"),
    )


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rater and genre: ratings, rounded mean and share of the rater's genre ratings."""
    totals = user_genre_totals(movies, ratings)
    share = F.col("ratingCount") / F.sum("ratingCount").over(Window.partitionBy("userId"))
    return totals.select(
        "userId",
        "genre",
        "ratingCount",
        mean_rounded(F.col("ratingSum"), F.col("ratedCount")).alias("avgRating"),
        share.alias("share"),
    )


_USER_GENRE_SQL = f"""
SELECT r.userId, g.genre, count(*) AS ratingCount, {sqlparts.round2('avg(r.rating)')} AS avgRating
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
GROUP BY r.userId, g.genre
"""

USER_GENRE_AFFINITY_SQL = f"""
SELECT userId, genre, ratingCount, avgRating,
       ratingCount / sum(ratingCount) OVER (PARTITION BY userId) AS share
FROM ({_USER_GENRE_SQL})
"""


def user_top_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rater, the genre rated most often, then with the best mean, then by name."""
    stats = user_genre_affinity(movies, ratings).drop("share")
    order = [F.col("ratingCount").desc(), F.col("avgRating").desc_nulls_last(), F.col("genre").asc()]
    return best_per_group(stats, ["userId"], order).select("userId", "genre", "ratingCount", "avgRating")


USER_TOP_GENRE_SQL = f"""
SELECT userId, genre, ratingCount, avgRating FROM (
    SELECT *, row_number() OVER (PARTITION BY userId
        ORDER BY ratingCount DESC, avgRating DESC NULLS LAST, genre) AS n
    FROM ({_USER_GENRE_SQL})) WHERE n = 1
"""


def user_rating_sessions(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each rater's ratings grouped into sessions split by ``gap_seconds`` of inactivity.

    A session starts at a rater's first time and wherever the time exceeds
    the previous time by more than the gap; equal times stay together.

    Ratings are dealt by rater once, and stay there until the sessions are added
    up. Their tasks are small, since each sorts its rows and adds them up twice.
    Only raters with more rows than such a task are spread over many tasks.
    """
    timed = ratings.where(F.col("timestamp").isNotNull() & F.col("userId").isNotNull()).select("userId", "timestamp", "movieId")
    tasks = 4 * shuffle_partitions(timed)
    counts = timed.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busy = F.col("userId").isin(heavy_keys(counts, "userId", "n", share=1 / tasks))
    in_time = Window.partitionBy("userId").orderBy("timestamp")
    starts = timed.where(~busy).repartition(tasks, "userId").withColumn("_start", _after_gap(F.lag("timestamp").over(in_time), gap_seconds))
    numbered = starts.select("userId", "timestamp", "movieId", F.sum("_start").over(in_time).alias("session"))
    sessions = _session_totals(numbered).union(_session_totals(_numbered_in_ranges(timed.where(busy), gap_seconds)))
    return sessions.select(
        "userId",
        F.timestamp_seconds("first").alias("sessionStart"),
        F.timestamp_seconds(F.col("last") + gap_seconds).alias("sessionEnd"),
        "ratingRows",
        "movies",
    )


def _after_gap(previous: Column, gap_seconds: int) -> Column:
    """1 where ``timestamp`` is more than the gap after ``previous``, else 0."""
    return F.when(F.col("timestamp") - previous > gap_seconds, 1).otherwise(0)


def _numbered_in_ranges(timed: DataFrame, gap_seconds: int) -> DataFrame:
    """``userId, timestamp, movieId, session`` of raters whose rows are too many for one task.

    Rows are range-partitioned on (user, time), so a rater with a large share of
    all rows spans many tasks instead of one. Each task finds session starts
    among its own rows; a table with one row per (task, user) carries each
    task's first and last time, so the first row of a task is compared with the
    user's last time in the task before, and session numbers continue across
    tasks.
    """
    tasks = shuffle_partitions(timed)
    # Range bounds come from a sample, so the task of each row is fixed once
    # by a checkpoint before two branches read it.
    ranged = checkpointed(
        timed.repartitionByRange(tasks, "userId", "timestamp").withColumn("_task", F.spark_partition_id())
    )

    in_task = Window.partitionBy("_task", "userId").orderBy("timestamp")
    local = ranged.withColumn("_inner", _after_gap(F.lag("timestamp").over(in_task), gap_seconds)).withColumn(
        "_inner_so_far", F.sum("_inner").over(in_task.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )

    across = Window.partitionBy("userId").orderBy("_task")
    bounds = local.groupBy("_task", "userId").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.sum("_inner").alias("_inner_total")
    )
    prev_last = F.lag("_last").over(across)
    bounds = bounds.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_seconds), 1).otherwise(0)
    )
    bounds = bounds.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_first_start") + F.col("_inner_total")).over(
                across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_task", "userId", "_first_start", "_before")

    return local.join(bounds, ["_task", "userId"]).select(
        "userId",
        "timestamp",
        "movieId",
        (F.col("_before") + F.col("_first_start") + F.col("_inner_so_far")).alias("session"),
    )


def _session_totals(numbered: DataFrame) -> DataFrame:
    """``userId, session, first, last, ratingRows, movies`` of each session.

    Each session is added up per movie first, which counts its distinct movies without a join.
    """
    per_movie = numbered.groupBy("userId", "session", "movieId").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_movie.groupBy("userId", "session").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("ratingRows"),
        F.count("movieId").alias("movies"),
    )


USER_RATING_SESSIONS_SQL = f"""
WITH t AS (
    SELECT userId, movieId, timestamp,
           lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS prev
    FROM ratings WHERE timestamp IS NOT NULL),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > {SESSION_GAP_SECONDS} THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY timestamp
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM t)
SELECT userId, make_timestamp(min(timestamp) * 1000000) AS sessionStart,
       make_timestamp((max(timestamp) + {SESSION_GAP_SECONDS}) * 1000000) AS sessionEnd,
       count(*) AS ratingRows, count(DISTINCT movieId) AS movies
FROM s GROUP BY userId, session
"""
