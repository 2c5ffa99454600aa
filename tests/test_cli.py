"""The command line runs the whole job and single reports."""

import os

from marquee.__main__ import main


def test_run_writes_exports_and_leaderboards(spark, data_root, scratch):
    main(["run", f"{data_root}/sf0.001", scratch])
    assert sorted(os.listdir(scratch)) == ["genre_analysis", "leaderboards", "top_movies"]


def test_report_writes_one_report(spark, data_root, scratch):
    out = os.path.join(scratch, "winners")
    main(["report", "top_movie_by_decade_genre", f"{data_root}/sf0.001", out])
    assert spark.read.parquet(out).columns == ["Decade", "Genre", "Title", "Rating"]
