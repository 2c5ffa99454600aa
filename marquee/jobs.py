"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds ``movies``, ``ratings``, ``movie_lines`` and ``rating_feed``
as Parquet. Every job returns a lazy DataFrame over the whole tables; jobs
that write (exports, the full run) write below the session's shared folder
(``spark.checkpoint.dir``) in a new folder per run and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import (
    analytics,
    approximate,
    films,
    ingest,
    maintenance,
    models,
    newcomers,
    pipeline,
    quality,
    rating_times,
    reach,
    recommend,
    refresh,
    reports,
    revisions,
    segments,
    sharing,
    similar,
    spelling,
    standing,
    together,
    trends,
    users,
)
from marquee.plans.catalogue import catalogue_genres as _catalogue_genres
from marquee.plans.catalogue import catalogue_years as _catalogue_years
from marquee.session import read_table, run_dir
from marquee.sources import catalogue as catalogue_source
from marquee.sources import exports
from marquee.sources import ratings as ratings_source
from marquee.sources.tables import load_tables
from marquee.streaming import jobs as stream_jobs


# -- summaries and leaderboards ----------------------------------------------------


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.genre_summary(t.movies, t.ratings)


def movie_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.movie_summary(t.movies, t.ratings)


def movie_summary_with_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.movie_summary_with_year(t.movies, t.ratings)


def rated_movie_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rated_movie_totals(load_tables(spark, folder).ratings)


def catalogue_years(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue_years(load_tables(spark, folder).movies)


def catalogue_genres(spark: SparkSession, folder: str) -> DataFrame:
    return _catalogue_genres(load_tables(spark, folder).movies)


def genre_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.genre_year_stats(t.movies, t.ratings)


def genre_year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.genre_year_ranking(t.movies, t.ratings)


def top_genre_by_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.top_genre_by_year(t.movies, t.ratings)


def top_genre_by_year_shown(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.top_genre_by_year_shown(t.movies, t.ratings)


def decade_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_movie_stats(t.movies, t.ratings)


def decade_movie_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_movie_ranking(t.movies, t.ratings)


def top_movie_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.top_movie_by_decade(t.movies, t.ratings)


def top_movie_by_decade_shown(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.top_movie_by_decade_shown(t.movies, t.ratings)


def decade_genre_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_genre_movie_stats(t.movies, t.ratings)


def decade_genre_movie_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_genre_movie_ranking(t.movies, t.ratings)


def top_movie_by_decade_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.top_movie_by_decade_genre(t.movies, t.ratings)


def winner_decades(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.winner_decades(t.movies, t.ratings)


def decade_winners(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_winners(t.movies, t.ratings)


def decade_winners_shown(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.decade_winners_shown(t.movies, t.ratings)


# -- ingestion ---------------------------------------------------------------------


def clean_catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_source.clean_catalogue_lines(load_tables(spark, folder).movie_lines)


def catalogue_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue_source.catalogue_line_fields(load_tables(spark, folder).movie_lines)


def rejected_catalogue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of dropped catalogue lines; return it as read back."""
    rejected = catalogue_source.rejected_catalogue_lines(load_tables(spark, folder).movie_lines)
    path = f"{run_dir(spark, 'rejected-catalogue-lines')}/quarantine"
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def invalid_rating_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of invalid feed rows; return it as read back."""
    invalid = ratings_source.invalid_rating_rows(load_tables(spark, folder).rating_feed)
    path = f"{run_dir(spark, 'invalid-rating-rows')}/quarantine"
    invalid.write.parquet(path)
    return spark.read.parquet(path)


def input_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return ingest.input_counts(t.movie_lines, t.rating_feed)


# -- exports -----------------------------------------------------------------------


def export_genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    path = f"{run_dir(spark, 'export')}/genre_analysis"
    return exports.export_genre_summary(reports.genre_summary(t.movies, t.ratings), path)


def export_movie_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    path = f"{run_dir(spark, 'export')}/top_movies"
    return exports.export_movie_summary(reports.movie_summary(t.movies, t.ratings), path)


# -- data quality and coverage -----------------------------------------------------


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.orphan_ratings(t.movies, t.ratings)


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.unrated_movies(t.movies, t.ratings)


def duplicate_catalogue_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_catalogue_ids(load_tables(spark, folder).movies)


def repeated_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_user_ratings(load_tables(spark, folder).ratings)


def rating_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rating_range_violations(load_tables(spark, folder).ratings)


def title_year_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.title_year_anomalies(load_tables(spark, folder).movies)


def catalogue_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.catalogue_quality_report(load_tables(spark, folder).movies)


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.ratings_quality_report(t.movies, t.ratings)


def genre_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.genre_vocabulary(load_tables(spark, folder).movies)


def movies_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.movies_per_decade(t.movies, t.ratings)


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return quality.year_coverage(t.movies, t.ratings)


# -- further reports -----------------------------------------------------------------


def genre_summary_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.genre_summary_by_decade(t.movies, t.ratings)


def top_genre_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.top_genre_by_decade(t.movies, t.ratings)


def genre_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.genre_share_by_decade(t.movies, t.ratings)


def most_rated_movie_per_year(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.most_rated_movie_per_year(t.movies, t.ratings)


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.top_movies_per_genre(t.movies, t.ratings)


def top_rated_movies_with_support(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.top_rated_movies_with_support(t.movies, t.ratings)


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.most_rated_movies(t.movies, t.ratings)


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_cooccurrence(load_tables(spark, folder).movies)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_distribution(load_tables(spark, folder).ratings)


def genre_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.genre_rating_distribution(t.movies, t.ratings)


def approx_rating_quantiles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.approx_rating_quantiles_per_genre(t.movies, t.ratings)


def rating_spread_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rating_spread_per_movie(load_tables(spark, folder).ratings)


def genre_summary_normalised(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.genre_summary_normalised(t.movies, t.ratings)


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_rating_per_user_movie(load_tables(spark, folder).ratings)


def movie_summary_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return analytics.movie_summary_latest_ratings(t.movies, t.ratings)


# -- raters ----------------------------------------------------------------------------


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_activity_summary(load_tables(spark, folder).ratings)


def user_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return users.user_genre_affinity(t.movies, t.ratings)


def user_top_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return users.user_top_genre(t.movies, t.ratings)


def rater_taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return segments.rater_taste_segments(t.movies, t.ratings, run_dir(spark, "taste-segments"))


def rater_departure_from_standing(spark: SparkSession, folder: str) -> DataFrame:
    return standing.rater_departure_from_standing(load_tables(spark, folder).ratings)


def shareable_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return sharing.shareable_ratings(load_tables(spark, folder).ratings, run_dir(spark, "shareable-ratings"))


def user_rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_rating_sessions(load_tables(spark, folder).ratings)


# -- approximate and sampled -------------------------------------------------------------


def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_raters_per_movie(load_tables(spark, folder).ratings)


def approx_distinct_raters_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approximate.approx_distinct_raters_per_genre(t.movies, t.ratings)


def audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reach.audience_reach(t.movies, t.ratings)


def heavy_hitter_movies(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.heavy_hitter_movies(load_tables(spark, folder).ratings)


def stratified_rating_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approximate.stratified_rating_sample(t.movies, t.ratings)


# -- whole runs and stored tables ----------------------------------------------------------


def full_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job from ``movie_lines`` and ``rating_feed`` into a new run folder."""
    t = load_tables(spark, folder)
    return pipeline.full_analysis_run(t.movie_lines, t.rating_feed, run_dir(spark, "full-analysis"))


def catalogue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``movie_lines`` to ``movies``; write catalogue and quarantine to a new run folder."""
    t = load_tables(spark, folder)
    return maintenance.write_catalogue_upsert(t.movies, t.movie_lines, run_dir(spark, "catalogue-upsert"))


def movie_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the ratings log batch by batch into a new stored totals table."""
    ratings = load_tables(spark, folder).ratings
    return maintenance.movie_totals_merge(ratings, run_dir(spark, "movie-totals"))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply both raw deliveries to the stored tables, in a new run folder; return the changed winners."""
    t = load_tables(spark, folder)
    return refresh.nightly_refresh(t.movies, t.ratings, t.movie_lines, t.rating_feed, run_dir(spark, "refresh"))


def rating_week_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all deliveries to a new log and returns the figures of every week."""
    return revisions.rating_week_revisions(read_table(spark, folder, "rating_arrivals"), run_dir(spark, "rating-log"))


def film_summary_merged_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film over all its catalogue ids; the id table goes to a new run folder."""
    t = load_tables(spark, folder)
    return films.film_summary(t.movies, t.ratings, run_dir(spark, "film-ids"))


def misspelt_titles(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return spelling.misspelt_titles(t.movies, t.ratings)


# -- changes over time ---------------------------------------------------------------------


def rating_time_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Stores sketches of all deliveries in a new run folder and merges them."""
    path = run_dir(spark, "rating-times")
    rating_times.store_rating_times(read_table(spark, folder, "rating_arrivals"), path)
    return rating_times.rating_time_quartiles(spark, path)


def rater_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rater_retention_by_cohort(load_tables(spark, folder).ratings)


def unusual_rating_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return trends.unusual_rating_weeks(load_tables(spark, folder).ratings)


# -- streaming ---------------------------------------------------------------------------


def _table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, one file or a folder of parts, read as a file stream."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return stream_jobs.file_stream(spark, path.toString())
    return stream_jobs.file_stream(spark, folder, path.getName())


def streaming_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``rating_feed`` into a typed ratings table, twice over one checkpoint.

    The second start resumes after the committed batches and adds nothing.
    """
    out = run_dir(spark, "stream-ratings-ingest")
    for _ in range(2):
        stream_jobs.ingest_ratings_feed(_table_stream(spark, folder, "rating_feed"), out)
    return stream_jobs.ingested_ratings(spark, out)


def streaming_catalogue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``movie_lines`` into a catalogue table, twice over one checkpoint."""
    out = run_dir(spark, "stream-catalogue-ingest")
    for _ in range(2):
        stream_jobs.ingest_catalogue_lines(_table_stream(spark, folder, "movie_lines"), out)
    return stream_jobs.ingested_catalogue(spark, out)


def streaming_movie_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream-movie-totals")
    for _ in range(2):
        stream_jobs.run_movie_totals(_table_stream(spark, folder, "ratings"), out)
    return stream_jobs.streamed_movie_totals(spark, out)


def streaming_genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream-genre-summary")
    for _ in range(2):
        stream_jobs.run_movie_totals(_table_stream(spark, folder, "ratings"), out)
    return stream_jobs.streamed_genre_summary(spark, load_tables(spark, folder).movies, out)


def daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream-daily-counts")
    stream_jobs.run_daily_counts(_table_stream(spark, folder, "ratings"), out)
    return stream_jobs.streamed_daily_counts(spark, out)


def weekly_top_movie_sliding(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream-weekly-top")
    stream_jobs.run_daily_movie_counts(_table_stream(spark, folder, "ratings"), out)
    return stream_jobs.streamed_weekly_top_movie(spark, out)


# -- models ------------------------------------------------------------------------------


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    return models.rating_graph_components(load_tables(spark, folder).ratings)


def baseline_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.baseline_bias_model(load_tables(spark, folder).ratings)


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_movies(load_tables(spark, folder).ratings)


def films_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    return together.films_liked_together(load_tables(spark, folder).ratings)


def newcomer_movie_list(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return newcomers.newcomer_movie_list(t.movies, t.ratings)


def movie_recommendations_per_user(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return recommend.movie_recommendations_per_user(t.movies, t.ratings)


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.rating_prediction_model(load_tables(spark, folder).ratings)
