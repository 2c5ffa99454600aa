"""Streaming jobs: results equal the batch reports, across restarts and replays."""

import os

from marquee import jobs
from marquee.operators.totals import movie_totals
from marquee.sources.ratings import valid_ratings
from marquee.streaming import jobs as stream_jobs
from marquee.streaming.sinks import read_batches, write_batch

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
FEED_SCHEMA = "userId string, movieId string, rating string, timestamp string, source string"
DAY = 86400
T0 = 1_600_000_000 - 1_600_000_000 % DAY


def add_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def test_movie_totals_resume_after_a_restart(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first = [(1, 1, 4.0, T0), (2, 1, None, T0 + 5), (3, 2, 3.5, T0 + 9), (3, None, 2.0, T0 + 9)]
    second = [(4, 1, 5.0, T0 + 60), (1, 3, 1.0, T0 + 70), (1, 1, 4.0, T0)]
    add_file(spark, first, RATINGS_SCHEMA, inbox, "a")
    stream_jobs.run_movie_totals(stream_jobs.file_stream(spark, os.path.join(inbox, "a")), out)
    # A new start over the same checkpoint sees only files it has not committed.
    add_file(spark, second, RATINGS_SCHEMA, inbox, "a_more")
    stream = spark.readStream.schema(RATINGS_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
    stream_jobs.run_movie_totals(stream, os.path.join(scratch, "out_all"))
    stream_jobs.run_movie_totals(stream, os.path.join(scratch, "out_all"))
    got = sorted(map(tuple, stream_jobs.streamed_movie_totals(spark, os.path.join(scratch, "out_all")).collect()))
    everything = spark.createDataFrame(first + second, RATINGS_SCHEMA)
    want = sorted(
        (r["movieId"], r["ratingSum"], r["ratedCount"], r["rowCount"], round(r["ratingSum"] / r["ratedCount"], 2))
        for r in movie_totals(everything).collect()
    )
    assert got == want


def test_restart_over_new_files_adds_only_the_new_rows(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(inbox)
    batches = [
        [("1", "10", "4.5", str(T0), "app"), ("x", "10", "4.5", str(T0), "app")],
        [("2", "11", "9.0", str(T0), "web"), ("3", "11", "3.0", str(T0 + 1), None)],
        [("3", "11", "3.0", str(T0 + 1), None)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream = stream_jobs.file_stream(spark, inbox)
        stream_jobs.ingest_ratings_feed(stream, out)
    got = sorted(map(tuple, stream_jobs.ingested_ratings(spark, out).collect()))
    everything = spark.createDataFrame([r for rows in batches for r in rows], FEED_SCHEMA)
    assert got == sorted(map(tuple, valid_ratings(everything).collect()))
    assert len(got) == 3
    quarantine = stream_jobs.quarantined_feed_rows(spark, out)
    assert sorted(r["reason"] for r in quarantine.collect()) == ["rating", "userId"]


def test_a_replayed_batch_replaces_its_output(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, 7, scratch)
    write_batch(df, 7, scratch)
    write_batch(df.limit(1), 8, scratch)
    assert read_batches(spark, scratch, "k int, v string").count() == 3


def test_catalogue_stream_equals_batch_cleaning(spark, scratch, data_root):
    from marquee.sources.catalogue import clean_catalogue_lines

    lines = spark.read.parquet(f"{data_root}/odd/movie_lines.parquet")
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    lines.where("line_id % 2 = 0").coalesce(1).write.parquet(inbox)
    stream_jobs.ingest_catalogue_lines(stream_jobs.file_stream(spark, inbox), out)
    lines.where("line_id % 2 = 1").coalesce(1).write.mode("append").parquet(inbox)
    stream_jobs.ingest_catalogue_lines(stream_jobs.file_stream(spark, inbox), out)
    got = sorted(map(tuple, stream_jobs.ingested_catalogue(spark, out).collect()), key=str)
    assert got == sorted(map(tuple, clean_catalogue_lines(lines).collect()), key=str)
    dropped = stream_jobs.quarantined_lines(spark, out).count()
    assert dropped + len(got) == lines.where("value IS NOT NULL").count() + lines.where("value IS NULL").count()


def test_watermark_drops_rows_that_arrive_a_day_late(spark, scratch):
    """Spark drops a late row once the watermark of an earlier batch is behind it.

    Rows are judged against the watermark in force when their batch started
    planning, which trails one batch: the late row therefore comes in the
    third file.
    """
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    hour = T0 + 10 * DAY
    files = [
        [(1, 1, 4.0, hour), (2, 1, 4.0, hour + 10)],
        [(5, 3, 4.0, hour + 20)],
        [(3, 2, 3.0, hour - 2 * DAY), (4, 2, 3.0, hour + 3600)],
    ]
    for rows in files:
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
    stream_jobs.run_hourly_counts(stream_jobs.file_stream(spark, inbox, max_files_per_trigger=1), out)
    got = {r["windowStart"].timestamp(): r["ratingRows"] for r in stream_jobs.streamed_hourly_counts(spark, out).collect()}
    assert got == {float(hour): 3, float(hour + 3600): 1}


def test_hourly_counts_keep_their_state_in_few_partitions(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for rows in ([(1, 1, 4.0, T0), (None, None, None, T0 + 5), (1, 1, 4.0, None)], [(1, 1, 4.0, T0), (1, 1, 4.0, T0), (2, 1, 4.0, T0 + 3 * DAY)], [(3, 1, 4.0, T0)]):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream_jobs.run_hourly_counts(stream_jobs.file_stream(spark, inbox), out)
    got = {int(r.windowStart.timestamp()) - T0: r.ratingRows for r in stream_jobs.streamed_hourly_counts(spark, out).collect()}
    assert got == {0: 4, 3 * DAY: 1}
    kept = [x for x in os.listdir(os.path.join(out, "_checkpoint", "state", "0")) if x.isdigit()]
    assert len(kept) == int(before) // 4 and spark.conf.get("spark.sql.shuffle.partitions") == before


def test_daily_counts_add_up_over_restarts_without_state(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for rows in ([(1, 1, 4.0, T0), (2, 1, None, T0 + 5), (None, 1, 1.0, T0)], [(1, 2, 2.0, T0 + 9), (1, 1, 5.0, T0 + DAY), (3, 1, 5.0, None)]):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream_jobs.run_daily_counts(stream_jobs.file_stream(spark, inbox), out)
    got = sorted((int(r.dayStart.timestamp()) - T0, r.ratingRows, r.raters, r.avgRating) for r in stream_jobs.streamed_daily_counts(spark, out).collect())
    assert got == [(0, 4, 3, 2.33), (DAY, 1, 1, 5.0)]
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))


def test_only_movies_with_a_strong_day_are_added_up_over_weeks(spark, scratch):
    days = [(d, 1, 1) for d in range(7)] + [(0, 2, 6), (3, 3, 7), (3, 4, 1), (20, 5, 1)]
    rows = [(i, movie, 4.0, T0 + d * DAY + i) for d, movie, n in days for i in range(n)]
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    add_file(spark, rows, RATINGS_SCHEMA, inbox, "f")
    stream_jobs.run_daily_movie_counts(stream_jobs.file_stream(spark, os.path.join(inbox, "f")), out)
    got = {int(r.windowStart.timestamp() - T0) // DAY: (r.movieId, r.ratingRows) for r in stream_jobs.streamed_weekly_top_movie(spark, out).collect()}
    want = {}
    for w in range(-6, 21):
        counts = {}
        for d, movie, n in days:
            if w <= d < w + 7:
                counts[movie] = counts.get(movie, 0) + n
        if counts:
            want[w] = min(((-n, movie) for movie, n in counts.items()))
    assert got == {w: (movie, -n) for w, (n, movie) in want.items()}
    many = [(T0, 1, 70), (T0, 2, 10), (T0, 3, 9), (T0 + DAY, 3, 9)]
    table = spark.createDataFrame(many, "day long, movieId long, ratingRows long").selectExpr("timestamp_seconds(day) AS dayStart", "movieId", "ratingRows")
    at_start = stream_jobs.weekly_contenders(table).where(f"unix_seconds(windowStart) = {T0}")
    assert sorted(r.movieId for r in at_start.collect()) == [1, 2]


def test_weekly_windows_slide_by_a_day(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    rows = [(1, 5, 4.0, T0), (2, 5, 4.0, T0 + 1), (3, 6, 4.0, T0 + 2), (4, 6, 4.0, T0 + 3 * DAY)]
    add_file(spark, rows, RATINGS_SCHEMA, inbox, "f")
    stream_jobs.run_daily_movie_counts(stream_jobs.file_stream(spark, os.path.join(inbox, "f")), out)
    got = {int(r["windowStart"].timestamp()): (r["movieId"], r["ratingRows"]) for r in stream_jobs.streamed_weekly_top_movie(spark, out).collect()}
    assert len(got) == 10
    assert got[T0] == (5, 2)
    assert got[T0 + 3 * DAY] == (6, 1)
    assert got[T0 - 6 * DAY] == (5, 2)


def test_a_batch_that_failed_after_writing_is_replayed_without_duplicates(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from marquee.streaming.sinks import run_to_end

    inbox, sink, checkpoint = (os.path.join(scratch, d) for d in ("in", "sink", "checkpoint"))
    rows = [(i, i % 3, 4.0, T0 + i) for i in range(20)]
    add_file(spark, rows, RATINGS_SCHEMA, inbox, "a")
    stream = lambda: spark.readStream.schema(RATINGS_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)

    def write_then_fail(batch, batch_id):
        write_batch(batch, batch_id, sink)
        raise RuntimeError("made-up crash after the write, before the batch commits")

    try:
        run_to_end(stream(), write_then_fail, checkpoint)
    except StreamingQueryException:
        pass
    assert read_batches(spark, sink, RATINGS_SCHEMA).count() == 20
    run_to_end(stream(), lambda batch, batch_id: write_batch(batch, batch_id, sink), checkpoint)
    got = sorted(map(tuple, read_batches(spark, sink, RATINGS_SCHEMA).collect()))
    assert got == sorted(rows)


def test_tables_stored_as_parts_stream_like_single_files(spark, data_root, scratch):
    single = f"{data_root}/sf0.001"
    spark.read.parquet(f"{single}/ratings.parquet").repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    one, parts = (sorted(map(tuple, jobs.streaming_movie_totals(spark, x).select("movieId", "rowCount").collect()), key=str) for x in (single, scratch))
    assert one == parts


def test_late_ratings_join_open_sessions(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    minute = 60
    first = [(1, 1, 4.0, T0), (1, 2, None, T0 + 50 * minute), (2, 1, 3.0, T0), (2, 3, 5.0, T0 + 31 * minute), (2, 3, 5.0, None), (None, 1, 1.0, T0)]
    # The first row joins both sessions of rater 1; the second was sent before.
    second = [(1, 3, 2.0, T0 + 25 * minute), (2, 1, 3.0, T0), (3, 1, 2.5, T0 + 20 * DAY)]
    # Rater 1's row is later than the watermark by now, and rater 4's session stays open.
    third = [(1, 9, 1.0, T0 + 26 * minute), (4, 1, 4.0, T0 + 40 * DAY)]
    fourth = [(1, 8, 1.0, T0 + 27 * minute)]
    for rows in (first, second, third, fourth):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        stream_jobs.run_rating_sessions(stream_jobs.file_stream(spark, inbox), out)
    got = [
        (r.userId or 0, int(r.sessionStart.timestamp()) - T0, int(r.lastRating.timestamp()) - T0, r.ratingRows, r.avgRating)
        for r in stream_jobs.streamed_rating_sessions(spark, out).collect()
    ]
    assert sorted(got) == [
        (0, 0, 0, 1, 1.0),
        (1, 0, 50 * minute, 3, 3.0),
        (2, 0, 0, 1, 3.0),
        (2, 31 * minute, 31 * minute, 1, 5.0),
        (3, 20 * DAY, 20 * DAY, 1, 2.5),
    ]


def test_sessions_keep_no_state_store(spark, scratch):
    inbox, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.createDataFrame([(1, 1, 4.0, T0), (2, 1, 3.0, T0 + 9 * DAY)], RATINGS_SCHEMA).write.parquet(inbox)
    stream_jobs.run_rating_sessions(stream_jobs.file_stream(spark, inbox), out)
    assert [r.userId for r in stream_jobs.streamed_rating_sessions(spark, out).collect()] == [1]
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))
