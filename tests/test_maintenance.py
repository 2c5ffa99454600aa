"""Stored tables: catalogue upserts and the per-movie totals merged batch by batch."""

import os

from marquee.operators.totals import movie_totals
from marquee.plans.maintenance import MovieTotalsTable, catalogue_upsert, movie_totals_merge, write_catalogue_upsert

MOVIES = "movieId bigint, title string, genres string"
LINES = "line_id bigint, value string"
RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


def test_delivered_rows_replace_their_ids_and_the_rest_stay(spark, scratch):
    movies = spark.createDataFrame(
        [(1, "Alder", "Drama"), (2, "Birch", "War"), (2, "Birch", "War"), (3, "Cedar", None)], MOVIES
    )
    lines = spark.createDataFrame(
        [(0, "movieId,title,genres"), (1, "2,Birch II,Comedy"), (2, "4,Dogwood,"), (5, "2,Birch III,Horror"), (6, "bad")],
        LINES,
    )
    got = sorted(map(tuple, catalogue_upsert(movies, lines).collect()), key=str)
    assert got == sorted(
        [
            (1, "Alder", "Drama", "catalogue"),
            (3, "Cedar", None, "catalogue"),
            (2, "Birch III", "Horror", "delivery"),
            (4, "Dogwood", "", "delivery"),
        ],
        key=str,
    )
    written = write_catalogue_upsert(movies, lines, scratch)
    assert written.count() == 4
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 2


def test_merging_batches_equals_totals_over_everything(spark, scratch):
    rows = [
        (1, 1, 4.0, 1_500_000_000),
        (2, 1, None, 1_600_000_000),
        (3, 2, 3.0, 1_610_000_000),
        (4, 2, 2.0, 1_650_000_000),
        (5, 3, None, None),
        (6, None, 1.0, 1_650_000_000),
    ]
    ratings = spark.createDataFrame(rows, RATINGS)
    got = sorted(map(tuple, movie_totals_merge(ratings, scratch).collect()))
    assert got == sorted(map(tuple, movie_totals(ratings).collect()))
    table = MovieTotalsTable(spark, scratch)
    batches = table.merged_batches()
    assert batches == {"initial", "2020", "2021", "2022", "untimed"}
    assert max(table.ledger(), key=lambda row: row[1])[0] == "untimed"
    assert table.merge("2022", ratings) is False
    assert sorted(map(tuple, table.read().collect())) == got


def test_a_merge_that_died_before_its_ledger_row_is_redone(spark, scratch):
    table = MovieTotalsTable(spark, scratch)
    first = spark.createDataFrame([(1, 1, 4.0, 1), (2, 2, 3.0, 1)], RATINGS)
    second = spark.createDataFrame([(3, 1, 2.0, 2), (4, 3, None, 2)], RATINGS)
    table.merge("a", first)
    # A made-up half-finished merge: version 2 written, no ledger row for it.
    spark.createDataFrame([(99, 1.0, 1, 1)], MovieTotalsTable.TOTALS_SCHEMA).write.parquet(os.path.join(scratch, "v=2"))
    assert table.current_version() == 1
    assert table.merge("b", second) is True
    got = sorted(map(tuple, table.read().collect()))
    assert got == sorted(map(tuple, movie_totals(first.unionByName(second)).collect()))


def test_a_new_year_does_not_merge_untimed_rows_again(spark, scratch):
    rows = [(1, 1, 4.0, 1_610_000_000), (2, 1, 3.0, None)]
    movie_totals_merge(spark.createDataFrame(rows, RATINGS), scratch)
    rows.append((3, 1, 2.0, 1_650_000_000))
    grown = spark.createDataFrame(rows, RATINGS)
    assert list(map(tuple, movie_totals_merge(grown, scratch).collect())) == list(map(tuple, movie_totals(grown).collect()))
