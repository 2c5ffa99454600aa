"""Plan shape: what Spark will run at scale, checked on the optimized physical plans."""

import contextlib
import io
import re

import pytest

from marquee import jobs
from marquee.plans import reports
from marquee.session import checkpointed


def formatted(df) -> str:
    """The text of ``df.explain("formatted")``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize(
    "name",
    [
        "genre_summary",
        "movie_summary",
        "top_genre_by_year",
        "top_movie_by_decade",
        "top_movie_by_decade_genre",
        "user_genre_affinity",
        "clean_catalogue_lines",
        "catalogue_line_fields",
        "genre_cooccurrence",
        "latest_rating_per_user_movie",
    ],
)
def test_no_python_in_the_plan(spark, folder, name):
    text = formatted(getattr(jobs, name)(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text, name


def test_ratings_are_aggregated_before_the_catalogue_join(spark, folder):
    text = formatted(jobs.genre_summary(spark, folder))
    assert "partial_sum(rating" in text and "partial_count(rating" in text
    scan = [line for line in text.splitlines() if "ratings.parquet" in line or "ReadSchema" in line]
    assert any("struct<movieId:bigint,rating:double>" in line for line in scan)


def test_catalogue_filters_reach_the_parquet_scan(spark, folder):
    text = formatted(jobs.genre_summary(spark, folder))
    assert "IsNotNull(genres)" in text and "Not(EqualTo(genres,(no genres listed)))" in text


def test_winner_selection_limits_rows_before_the_shuffle(spark, folder):
    text = formatted(jobs.top_movie_by_decade_genre(spark, folder))
    assert "WindowGroupLimit" in text


def test_one_scan_of_ratings_per_report(spark, folder):
    for df in (jobs.genre_summary(spark, folder), jobs.top_genre_by_year(spark, folder)):
        assert formatted(df).count("Location: InMemoryFileIndex") == 2


def test_shared_totals_are_reused(spark, folder):
    from marquee.sources.tables import load_tables
    from marquee.operators.totals import movie_totals

    t = load_tables(spark, folder)
    df = reports.top_genre_by_year(t.movies, totals=checkpointed(movie_totals(t.ratings)))
    assert "ratings.parquet" not in formatted(df) and "movies.parquet" in formatted(df)


def test_ratings_profile_reads_the_log_twice(spark, folder):
    scans = [x for x in formatted(jobs.ratings_quality_report(spark, folder)).splitlines() if "Location:" in x and "ratings.parquet" in x]
    assert len(scans) == 2


def test_full_rankings_read_the_ranged_rows_once_without_a_group_window(spark):
    from pyspark.sql import functions as F

    from marquee.operators.ranking import rank_within

    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        rank_within(df, ["g"], [F.col("v").desc()]).explain()
    lines = out.getvalue().splitlines()
    join = next(i for i, line in enumerate(lines) if "BroadcastHashJoin" in line)
    # The checkpointed, range-partitioned rows go straight into the join.
    assert "Scan ExistingRDD" in lines[join + 1]
    # The only window runs over the per-(task, group) counts, ordered by task.
    windows = [line for line in lines if "Window [" in line]
    assert len(windows) == 1 and "_task" in windows[0] and "_rows" in windows[0]


def test_leaderboard_winners_use_a_group_limit_not_a_full_sort(spark, folder):
    for name in ("top_genre_by_year", "top_movie_by_decade", "top_movies_per_genre", "user_top_genre"):
        assert "WindowGroupLimit" in formatted(getattr(jobs, name)(spark, folder)), name


@pytest.mark.parametrize("name", ["latest_rating_per_user_movie"])
def test_latest_ratings_keep_no_hash_table_of_all_pairs(spark, folder, name):
    steps = re.split(r"\n\n+", formatted(getattr(jobs, name)(spark, folder)))
    by_pair = [x for x in steps if re.search(r"Keys \[2\]: \[userId#\w+, movieId#\w+\]|Keys \[3\]", x)]
    assert by_pair and all("SortAggregate" in x for x in by_pair)


@pytest.mark.parametrize("name", ["user_genre_affinity"])
def test_genre_lists_are_unnested_where_their_rater_is(spark, folder, name):
    text = formatted(getattr(jobs, name)(spark, folder))
    assert re.search(r"hashpartitioning\(userId#\w+, _salt#\w+, \d+\), REPARTITION", text)
