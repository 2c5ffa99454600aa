"""Catalogue versions and their ratings against the reference SQL."""

from datetime import date

import duckdb
from conftest import rows_of

from marquee.plans.history import RATINGS_BY_VERSION_SQL, catalogue_history, ratings_by_version

SCHEMA = "movieId bigint, title string, genres string, validFrom date, position bigint"
OLD, MID, NEW = date(1996, 1, 1), date(2010, 5, 1), date(2020, 2, 29)
ROWS = [
    (1, "First", "Drama", OLD, 1), (1, "First", "Drama", MID, 1), (1, "Renamed", "Drama", NEW, 7), (1, "Early line", "Drama", NEW, 2),
    (2, None, None, OLD, None), (2, None, None, MID, 3), (2, None, "", NEW, 3),
    (3, "Back", "War", OLD, 1), (3, "Forth", "War", MID, 1), (3, "Back", "War", NEW, 1), (3, "Back", "War", NEW, 1),
    (4, "Late", "War", NEW, 1), (None, "No id", "War", OLD, 1), (5, "No date", "War", None, 1), (-9, "Never rated", "War", OLD, 1),
]


def test_versions_open_only_on_a_change(spark):
    history = catalogue_history(spark.createDataFrame(ROWS, SCHEMA))
    got = sorted((r.movieId, r.validFrom, r.title, r.validTo) for r in history.collect())
    assert [x for x in got if x[0] in (1, 3)] == [
        (1, OLD, "First", NEW), (1, NEW, "Renamed", None), (3, OLD, "Back", MID), (3, MID, "Forth", NEW), (3, NEW, "Back", None),
    ]
    assert [x[:2] for x in got if x[0] == 2] == [(2, OLD), (2, NEW)]
    assert {x[0] for x in got} == {1, 2, 3, 4, -9}


def test_ratings_match_the_reference_sql(spark, data_root):
    deliveries = spark.createDataFrame(ROWS, SCHEMA)
    for scale in ("sf0.001", "odd"):
        ratings = spark.read.parquet(f"{data_root}/{scale}/ratings.parquet")
        con = duckdb.connect()
        con.register("deliveries", deliveries.toArrow())
        con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{data_root}/{scale}/ratings.parquet')")
        got = ratings_by_version(catalogue_history(deliveries), ratings).collect()
        assert rows_of(got) == rows_of(con.execute(RATINGS_BY_VERSION_SQL).fetchall())
        assert ratings_by_version(catalogue_history(deliveries.limit(0)), ratings).count() == 0
