"""The whole job: load both raw inputs, count them, build the leaderboards, save.

One run reads the ratings feed once. The typed feed is reduced to per-movie
totals (with a NULL-id row, so the row count stays complete), and the totals
and the cleaned catalogue are checkpointed to the shared folder. Every report
then starts from those two small checkpoints, and a lost executor costs a
re-read of them instead of a new pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.errors import MarqueeError
from marquee.operators.totals import movie_totals
from marquee.plans import reports
from marquee.session import checkpointed
from marquee.sources.catalogue import clean_catalogue_lines
from marquee.sources.exports import export_genre_summary, export_movie_summary
from marquee.sources.ratings import type_ratings

LEADERBOARDS = ("top_genre_by_year", "top_movie_by_decade", "top_movie_by_decade_genre")


def full_analysis_run(lines: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Run the job over raw catalogue lines and a raw ratings feed.

    Writes ``leaderboards/<name>`` as Parquet and the two CSV exports
    ``genre_analysis`` and ``top_movies`` below ``out_dir``, replacing
    earlier output there. Returns one row: ``catalogueRows`` kept by line
    cleaning and ``ratingRows`` in the feed. Any load or save failure raises
    ``MarqueeError``.
    """
    spark = lines.sparkSession
    out_dir = out_dir.rstrip("/")
    try:
        catalogue = checkpointed(clean_catalogue_lines(lines))
        all_totals = checkpointed(movie_totals(type_ratings(feed), keep_null_ids=True))
    except MarqueeError:
        raise
    except Exception as err:
        raise MarqueeError("full run: loading failed") from err

    totals = all_totals.where(F.col("movieId").isNotNull())
    boards = {
        "top_genre_by_year": reports.top_genre_by_year(catalogue, totals=totals),
        "top_movie_by_decade": reports.top_movie_by_decade(catalogue, totals=totals),
        "top_movie_by_decade_genre": reports.top_movie_by_decade_genre(catalogue, totals=totals),
    }
    try:
        for name, board in boards.items():
            board.write.mode("overwrite").parquet(f"{out_dir}/leaderboards/{name}")
    except Exception as err:
        raise MarqueeError("full run: saving a leaderboard failed") from err
    export_genre_summary(reports.genre_summary(catalogue, totals=totals), f"{out_dir}/genre_analysis")
    export_movie_summary(reports.movie_summary(catalogue, totals=totals), f"{out_dir}/top_movies")

    catalogue_rows = catalogue.count()
    rating_rows = all_totals.agg(F.sum("rowCount")).first()[0] or 0
    return spark.createDataFrame(
        [(int(catalogue_rows), int(rating_rows))], "catalogueRows BIGINT, ratingRows BIGINT"
    )
