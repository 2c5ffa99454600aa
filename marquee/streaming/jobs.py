"""Streaming ingestion and running aggregates over the ratings log.

Each job reads its input as a file stream, processes whatever is available,
and stops; started again with the same output folder it resumes from its
checkpoint. Outputs go through the exactly-once sinks of
``marquee.streaming.sinks``:

* ingestion appends each micro-batch's kept rows to a table and its
  rejected rows to a quarantine;
* running totals that never drop a late row add up each micro-batch by itself
  and are read back as sums over all batches, so no state grows with the log;
* hourly counts keep their state in Spark's state store behind a watermark, emit
  changed keys in update mode, and are read back as the newest row per key;
* sessions pass the ratings that are still open from one micro-batch to the next.

Event time is the ``timestamp`` column (epoch seconds); windows are aligned
to UTC midnight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import best_per_group
from marquee.operators.skew import shuffle_partitions
from marquee.operators.totals import with_mean
from marquee.plans import sqlparts
from marquee.plans.reports import genre_summary
from marquee.session import checkpointed
from marquee.sources.catalogue import classify_catalogue_lines
from marquee.sources.ratings import RATING_COLUMNS, validated_ratings
from marquee.streaming.sinks import BATCH, read_batches, read_latest, read_sums, run_to_end, write_batch

EVENT_TIME = "eventTime"
DAY_SECONDS = 86400
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

TYPED_RATINGS_SCHEMA = "userId INT, movieId INT, rating DOUBLE, timestamp BIGINT"
FEED_QUARANTINE_SCHEMA = "userId STRING, movieId STRING, rating STRING, timestamp STRING, reason STRING"
CATALOGUE_SCHEMA = "movieId INT, title STRING, genres STRING"
LINE_QUARANTINE_SCHEMA = "line_id BIGINT, value STRING, reason STRING"
MOVIE_TOTALS_SCHEMA = "movieId BIGINT, ratingSum DOUBLE, ratedCount BIGINT, rowCount BIGINT"
DAY_USER_SCHEMA = (
    "dayStart TIMESTAMP, userId BIGINT, ratingRows BIGINT, ratingSum DOUBLE, ratedCount BIGINT"
)
DAY_MOVIE_SCHEMA = "dayStart TIMESTAMP, movieId BIGINT, ratingRows BIGINT"
SESSION_SCHEMA = "userId BIGINT, sessionStart TIMESTAMP, lastRating TIMESTAMP, ratingRows BIGINT, ratingSum DOUBLE, ratedCount BIGINT"
OPEN_RATINGS_SCHEMA = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"
HOURLY_SCHEMA = "windowStart TIMESTAMP, windowEnd TIMESTAMP, ratingRows BIGINT"


def file_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over the files of ``folder`` (those matching ``pattern``).

    The schema is taken from the files already there; new files must share it.
    """
    options = {}
    if pattern:
        options["pathGlobFilter"] = pattern
    schema = spark.read.options(**options).parquet(folder).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _with_event_time(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("timestamp").isNotNull()).withColumn(
        EVENT_TIME, F.timestamp_seconds("timestamp")
    )


# -- ingestion --------------------------------------------------------------------------


def ingest_ratings_feed(feed_stream: DataFrame, out_dir: str) -> None:
    """Type arriving feed rows into ``out_dir/ratings``; invalid rows go to ``out_dir/quarantine``."""
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validated_ratings(batch).persist()
        valid = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
        invalid = checked.where(F.col("reason").isNotNull()).select(
            *[F.col(f"raw_{c}").alias(c) for c in RATING_COLUMNS], "reason"
        )
        write_batch(valid, batch_id, f"{out_dir}/ratings")
        write_batch(invalid, batch_id, f"{out_dir}/quarantine")
        checked.unpersist()

    run_to_end(feed_stream, handle, f"{out_dir}/_checkpoint")


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/ratings", TYPED_RATINGS_SCHEMA)


def quarantined_feed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Raw texts and reason of every feed row the ingestion rejected."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", FEED_QUARANTINE_SCHEMA)


def ingest_catalogue_lines(lines_stream: DataFrame, out_dir: str) -> None:
    """Clean arriving lines into ``out_dir/catalogue``; dropped lines go to ``out_dir/quarantine``."""
    out_dir = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = classify_catalogue_lines(batch.select("line_id", "value")).persist()
        kept = checked.where(F.col("reason").isNull()).select("movieId", "title", "genres")
        dropped = checked.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
        write_batch(kept, batch_id, f"{out_dir}/catalogue")
        write_batch(dropped, batch_id, f"{out_dir}/quarantine")
        checked.unpersist()

    run_to_end(lines_stream, handle, f"{out_dir}/_checkpoint")


def ingested_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir.rstrip('/')}/catalogue", CATALOGUE_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``line_id, value, reason`` of every catalogue line the ingestion dropped."""
    return read_batches(spark, f"{out_dir.rstrip('/')}/quarantine", LINE_QUARANTINE_SCHEMA)


# -- running aggregates -------------------------------------------------------------------


def _run_update(aggregate: DataFrame, out_dir: str) -> None:
    out_dir = out_dir.rstrip("/")
    run_to_end(
        aggregate,
        lambda batch, batch_id: write_batch(batch, batch_id, f"{out_dir}/state"),
        f"{out_dir}/_checkpoint",
        output_mode="update",
    )


def _run_totals(stream: DataFrame, totals: Callable[[DataFrame], DataFrame], out_dir: str) -> None:
    """Write the ``totals`` of each micro-batch to ``out_dir/totals``, to be added up when read."""
    out_dir = out_dir.rstrip("/")
    run_to_end(
        stream,
        lambda batch, batch_id: write_batch(totals(batch), batch_id, f"{out_dir}/totals"),
        f"{out_dir}/_checkpoint",
    )


def run_movie_totals(ratings_stream: DataFrame, out_dir: str) -> None:
    """Keep per-movie totals of the arriving ratings; no row is dropped as late."""

    def totals(ratings: DataFrame) -> DataFrame:
        return (
            ratings.where(F.col("movieId").isNotNull())
            .groupBy(F.col("movieId").cast("bigint").alias("movieId"))
            .agg(
                F.sum("rating").alias("ratingSum"),
                F.count("rating").alias("ratedCount"),
                F.count(F.lit(1)).alias("rowCount"),
            )
        )

    _run_totals(ratings_stream, totals, out_dir)


def streamed_movie_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = read_sums(spark, f"{out_dir.rstrip('/')}/totals", MOVIE_TOTALS_SCHEMA, ["movieId"])
    return with_mean(totals)


def streamed_genre_summary(spark: SparkSession, movies: DataFrame, out_dir: str) -> DataFrame:
    """The genre summary of all ratings that ``run_movie_totals`` has seen.

    The stream keeps one row for each movie, so a movie with a third of the
    ratings stays one row, and ratings always meet the newest catalogue.
    """
    return genre_summary(movies, totals=streamed_movie_totals(spark, out_dir))


def run_daily_counts(ratings_stream: DataFrame, out_dir: str) -> None:
    """Keep per (UTC day, rater) counts, from which daily rows and distinct raters follow."""

    def totals(ratings: DataFrame) -> DataFrame:
        return (
            _with_event_time(ratings)
            .groupBy(F.window(EVENT_TIME, "1 day").start.alias("dayStart"), F.col("userId").cast("bigint").alias("userId"))
            .agg(
                F.count(F.lit(1)).alias("ratingRows"),
                F.sum("rating").alias("ratingSum"),
                F.count("rating").alias("ratedCount"),
            )
        )

    _run_totals(ratings_stream, totals, out_dir)


def streamed_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    per_day_user = read_sums(
        spark, f"{out_dir.rstrip('/')}/totals", DAY_USER_SCHEMA, ["dayStart", "userId"]
    )
    days = per_day_user.groupBy("dayStart").agg(
        F.sum("ratingRows").alias("ratingRows"),
        F.count(F.lit(1)).alias("raters"),
        F.sum("ratingSum").alias("ratingSum"),
        F.sum("ratedCount").alias("ratedCount"),
    )
    return with_mean(days).select("dayStart", "ratingRows", "raters", "avgRating")


def run_daily_movie_counts(ratings_stream: DataFrame, out_dir: str) -> None:
    """Keep per (UTC day, movie) counts, from which longer windows are added up."""

    def totals(ratings: DataFrame) -> DataFrame:
        return (
            _with_event_time(ratings)
            .where(F.col("movieId").isNotNull())
            .groupBy(F.window(EVENT_TIME, "1 day").start.alias("dayStart"), F.col("movieId").cast("bigint").alias("movieId"))
            .agg(F.count(F.lit(1)).alias("ratingRows"))
        )

    _run_totals(ratings_stream, totals, out_dir)


def weekly_contenders(days: DataFrame) -> DataFrame:
    """``windowStart, movieId`` of the movies that can be the most-rated one of a seven-day window.

    The winner has at least as many ratings in the window as any movie on one of
    its days, so on some day at least a seventh of that.
    """
    week = F.window("dayStart", "7 days", "1 day").start.alias("windowStart")
    tops = days.groupBy("dayStart").agg(F.max("ratingRows").alias("top"))
    tops = tops.select(week, "dayStart", "top").withColumn("top", F.max("top").over(Window.partitionBy("windowStart")))
    least = tops.groupBy("dayStart").agg(F.min("top").alias("least"))
    strong = days.join(least, "dayStart").where(F.col("ratingRows") * 7 >= F.col("least")).select(week, "dayStart", "movieId", "ratingRows")
    able = strong.join(tops, ["windowStart", "dayStart"]).where(F.col("ratingRows") * 7 >= F.col("top"))
    return able.select("windowStart", "movieId").distinct()


def streamed_weekly_top_movie(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most-rated movie of every seven-day window sliding by a day."""
    days = checkpointed(read_sums(spark, f"{out_dir.rstrip('/')}/totals", DAY_MOVIE_SCHEMA, ["dayStart", "movieId"]))
    day = F.explode(F.sequence(F.lit(0), F.lit(6 * DAY_SECONDS), F.lit(DAY_SECONDS)))
    able = weekly_contenders(days).withColumn("day", day)
    able = able.withColumn("dayStart", F.timestamp_seconds(F.unix_seconds("windowStart") + F.col("day")))
    counts = able.join(days, ["dayStart", "movieId"]).groupBy("windowStart", "movieId").agg(F.sum("ratingRows").alias("ratingRows"))
    best = best_per_group(counts, ["windowStart"], [F.col("ratingRows").desc(), F.col("movieId").asc()])
    end = F.timestamp_seconds(F.unix_seconds("windowStart") + 7 * DAY_SECONDS)
    return best.select("windowStart", end.alias("windowEnd"), "movieId", "ratingRows")


def run_hourly_counts(ratings_stream: DataFrame, out_dir: str, watermark: str = "1 day") -> None:
    """Hourly counts; rows older than the watermark when they arrive are dropped.

    The watermark trails the largest event time seen so far; state of hours
    behind it is discarded, which bounds the state however long the stream
    runs. Each task sends one row an hour, however many ratings there are, so the
    state is kept in a quarter of the session's shuffle partitions.
    """
    counts = (
        _with_event_time(ratings_stream)
        .withWatermark(EVENT_TIME, watermark)
        .groupBy(F.window(EVENT_TIME, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("ratingRows"))
        .select(F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "ratingRows")
    )
    conf, partitions = ratings_stream.sparkSession.conf, shuffle_partitions(ratings_stream)
    conf.set(SHUFFLE_PARTITIONS, max(1, partitions // 4))
    try:
        _run_update(counts, out_dir)
    finally:
        conf.set(SHUFFLE_PARTITIONS, partitions)


def streamed_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(
        spark, f"{out_dir.rstrip('/')}/state", HOURLY_SCHEMA, ["windowStart", "windowEnd"]
    )


def run_rating_sessions(ratings_stream: DataFrame, out_dir: str, gap_seconds: int = 1800, watermark_seconds: int = 5 * DAY_SECONDS) -> None:
    """Write each rater's sessions, split by ``gap_seconds`` of inactivity, once they are closed.

    A late row can join two open sessions into one. A session closes, and is
    written once, when the watermark has passed its end; rows that come later than
    the watermark are dropped. A rating that is sent again (same rater, movie and
    time) counts once. The watermark trails the newest rating. Each micro-batch
    stores the ratings of sessions still open as a table for the next one, which
    costs one write instead of a state store for each partition.
    """
    out_dir = out_dir.rstrip("/")
    pair_and_time = ("userId", "movieId", "timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = spark.createDataFrame([], OPEN_RATINGS_SCHEMA)
        if batch_id:
            kept = spark.read.schema(OPEN_RATINGS_SCHEMA).parquet(f"{out_dir}/open/{BATCH}={batch_id - 1}")
        # The newest rating is always in an open session.
        newest = kept.agg(F.max("timestamp")).first()[0]
        arrived = batch.where(F.col("timestamp").isNotNull())
        if newest is not None:
            arrived = arrived.where(F.col("timestamp") > newest - watermark_seconds)
        both = kept.select(*pair_and_time, "rating", F.lit(0).alias("sent")).union(arrived.select(*pair_and_time, "rating", F.lit(1)))
        # Dealt by rater, the ratings are in place for their sessions too.
        once = both.repartition("userId").groupBy(*pair_and_time).agg(F.min(F.struct("sent", "rating")).alias("first"))
        once = once.select(*pair_and_time, "first.rating").persist()
        newest = once.agg(F.max("timestamp")).first()[0]
        sessions = (
            _with_event_time(once)
            .groupBy(F.session_window(EVENT_TIME, f"{gap_seconds} seconds").alias("w"), "userId")
            .agg(
                F.max(EVENT_TIME).alias("lastRating"),
                F.count(F.lit(1)).alias("ratingRows"),
                F.sum("rating").alias("ratingSum"),
                F.count("rating").alias("ratedCount"),
            )
            .select("userId", F.col("w.start").alias("sessionStart"), "lastRating", "ratingRows", "ratingSum", "ratedCount")
            .persist()
        )
        closed = F.unix_seconds("lastRating") + gap_seconds <= F.lit(newest) - watermark_seconds
        write_batch(sessions.where(closed), batch_id, f"{out_dir}/sessions")
        # What a rater rated from the start of their first open session on is open.
        since = sessions.where(~closed).groupBy(F.col("userId").alias("rater")).agg(F.unix_seconds(F.min("sessionStart")).alias("since"))
        still_open = once.join(since, F.col("userId").eqNullSafe(F.col("rater")) & (F.col("timestamp") >= F.col("since")))
        write_batch(still_open.select(*pair_and_time, "rating"), batch_id, f"{out_dir}/open")
        sessions.unpersist()
        once.unpersist()

    typed = ratings_stream.select(F.col("userId").cast("bigint"), F.col("movieId").cast("bigint"), F.col("rating").cast("double"), F.col("timestamp").cast("bigint"))
    run_to_end(typed, handle, f"{out_dir}/_checkpoint")


def streamed_rating_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All sessions that are closed so far."""
    closed = read_batches(spark, f"{out_dir.rstrip('/')}/sessions", SESSION_SCHEMA)
    return with_mean(closed).select("userId", "sessionStart", "lastRating", "ratingRows", "avgRating")


# -- reference SQL ------------------------------------------------------------------------

STREAMING_RATINGS_INGEST_SQL = """
SELECT CAST(trim(userId) AS INTEGER) AS userId, CAST(trim(movieId) AS INTEGER) AS movieId,
       CAST(trim(rating) AS DOUBLE) AS rating, CAST(trim(timestamp) AS BIGINT) AS timestamp
FROM rating_feed
WHERE regexp_full_match(trim(userId), '[0-9]+') AND TRY_CAST(trim(userId) AS INTEGER) IS NOT NULL
  AND regexp_full_match(trim(movieId), '[0-9]+') AND TRY_CAST(trim(movieId) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(rating) AS DOUBLE) BETWEEN 0.5 AND 5.0 AND NOT isnan(TRY_CAST(trim(rating) AS DOUBLE))
  AND TRY_CAST(trim(rating) AS DOUBLE) * 2 = floor(TRY_CAST(trim(rating) AS DOUBLE) * 2)
  AND regexp_full_match(trim(timestamp), '[0-9]+') AND TRY_CAST(trim(timestamp) AS BIGINT) IS NOT NULL
"""

DAILY_RATING_COUNTS_SQL = """
SELECT make_timestamp(floor(timestamp / 86400)::BIGINT * 86400 * 1000000) AS dayStart,
       count(*) AS ratingRows, count(DISTINCT userId) AS raters, {mean} AS avgRating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY 1
""".format(mean=sqlparts.round2("avg(rating)"))

WEEKLY_TOP_MOVIE_SLIDING_SQL = """
WITH days AS (
    SELECT movieId, floor(timestamp / 86400)::BIGINT AS d FROM ratings
    WHERE timestamp IS NOT NULL AND movieId IS NOT NULL),
windows AS (
    SELECT d - k AS w, movieId FROM days, range(0, 7) t(k)),
counts AS (SELECT w, movieId, count(*) AS ratingRows FROM windows GROUP BY w, movieId)
SELECT make_timestamp(w * 86400 * 1000000) AS windowStart,
       make_timestamp((w + 7) * 86400 * 1000000) AS windowEnd, movieId, ratingRows
FROM (SELECT *, row_number() OVER (PARTITION BY w ORDER BY ratingRows DESC, movieId) AS n FROM counts)
WHERE n = 1
"""

STREAMING_MOVIE_TOTALS_SQL = f"""
SELECT movieId, sum(rating) AS ratingSum, count(rating) AS ratedCount, count(*) AS rowCount,
       {sqlparts.round2('avg(rating)')} AS avgRating
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
"""
