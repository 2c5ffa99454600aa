"""Ratings feed typing and validation, from files and from tables."""

import os

import pytest

from marquee.errors import MarqueeError
from marquee.sources.ratings import invalid_rating_rows, load_ratings_csv, type_ratings, valid_ratings

FEED_SCHEMA = "userId string, movieId string, rating string, timestamp string, source string"


def write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "feed.csv"), "w") as fh:
        fh.write(text)
    return path


def test_columns_bind_by_header_name(spark, scratch):
    a = write(os.path.join(scratch, "a"), "userId,movieId,rating,timestamp\n1,10,4.5,100\n")
    b = write(os.path.join(scratch, "b"), "movieId,userId,rating,timestamp,x\n10,1,4.5,100,a\n")
    assert [tuple(r) for r in load_ratings_csv(spark, a).collect()] == [(1, 10, 4.5, 100)]
    assert [tuple(r) for r in load_ratings_csv(spark, b).collect()] == [(1, 10, 4.5, 100)]


def test_unreadable_values_become_null_and_rows_stay(spark, scratch):
    path = write(
        scratch,
        "userId,movieId,rating,timestamp\n"
        "1,10,,100\n"
        "2,10,bad,100\n"
        "3,10,9.0,100\n"
        '4,10,"4,5",100\n'
        "5.0,1.6E1, 3.5,1.6E9\n"
        "x6,99999999999,NaN,1700000000000\n",
    )
    got = [tuple(r) for r in load_ratings_csv(spark, path).orderBy("timestamp", "userId").collect()]
    assert got[:4] == [(1, 10, None, 100), (2, 10, None, 100), (3, 10, 9.0, 100), (4, 10, None, 100)]
    assert got[4] == (5, 16, 3.5, 1600000000)
    assert got[5][0] is None and got[5][1] is None and got[5][2] != got[5][2] and got[5][3] == 1700000000000


@pytest.mark.parametrize("path", [None, "", " "])
def test_blank_path_is_an_error(spark, path):
    with pytest.raises(MarqueeError):
        load_ratings_csv(spark, path)


def test_missing_path_is_an_error(spark, scratch):
    with pytest.raises(MarqueeError):
        load_ratings_csv(spark, os.path.join(scratch, "none"))


def test_missing_column_is_an_error(spark, scratch):
    path = write(scratch, "userId,movieId,timestamp\n1,2,3\n")
    with pytest.raises(MarqueeError):
        load_ratings_csv(spark, path)


def test_validation_names_the_first_failing_column(spark):
    rows = [
        ("1", "2", "4.5", "100", "app"),
        (" 1", "2 ", " 0.5", "100", None),
        ("1.0", "2", "4.5", "100", None),
        ("1", "m2", "4.5", "100", None),
        ("1", "2", "4.25", "100", None),
        ("1", "2", "NaN", "100", None),
        ("1", "2", "5.5", "100", None),
        ("1", "2", "4", "1.6E9", None),
        ("1", "2", "4", None, None),
        (None, None, None, None, None),
        ("1", "2147483648", "4", "1", None),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    reasons = [(r["userId"], r["movieId"], r["rating"], r["timestamp"], r["reason"]) for r in invalid_rating_rows(feed).collect()]
    assert sorted(reasons, key=str) == sorted(
        [
            ("1.0", "2", "4.5", "100", "userId"),
            ("1", "m2", "4.5", "100", "movieId"),
            ("1", "2", "4.25", "100", "rating"),
            ("1", "2", "NaN", "100", "rating"),
            ("1", "2", "5.5", "100", "rating"),
            ("1", "2", "4", "1.6E9", "timestamp"),
            ("1", "2", "4", None, "timestamp"),
            (None, None, None, None, "userId"),
            ("1", "2147483648", "4", "1", "movieId"),
        ],
        key=str,
    )
    assert sorted(tuple(r) for r in valid_ratings(feed).collect()) == [(1, 2, 0.5, 100), (1, 2, 4.5, 100)]


def test_typing_keeps_every_feed_row(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/odd/rating_feed.parquet")
    assert type_ratings(feed).count() == feed.count()
    assert valid_ratings(feed).count() + invalid_rating_rows(feed).count() == feed.count()


def test_columns_bind_by_name_in_every_file(spark, scratch):
    # Deliveries made up for the test: other column orders, quotes and a line break in an extra column.
    for name, text in {
        "a.csv": "userId,movieId,rating,timestamp\n3,10,4.5,7\n",
        "b.csv": 'movieId,source,userId,timestamp,rating\n10,"say ""hi"", then\nbye",3,7,4.5\n',
    }.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    assert [tuple(r) for r in load_ratings_csv(spark, scratch).collect()] == [(3, 10, 4.5, 7)] * 2


def test_only_decimal_notation_is_a_rating(spark):
    texts = ["4.5d", "4f", "0x1p1", "Infinity", "4.5", "4e0", "NaN"]
    feed = spark.createDataFrame([("1", "2", x, "3") for x in texts], "userId string, movieId string, rating string, timestamp string")
    assert [str(r.rating) for r in type_ratings(feed).collect()] == ["None"] * 4 + ["4.5", "4.0", "nan"]


def test_a_large_file_is_read_by_many_tasks(spark, scratch):
    path = write(f"{scratch}/one file", "userId,movieId,rating,timestamp\n" + "".join(f'{i},"7",4.5,9\n' for i in range(60_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    try:
        for line_breaks in (None, False):
            got = load_ratings_csv(spark, path, line_breaks)
            assert got.rdd.getNumPartitions() > 4
            assert tuple(got.selectExpr("sum(userId)", "min(movieId)", "count(rating)").first()) == (60_000 * 59_999 // 2, 7, 60_000)
        with open(f"{path}/broken.csv", "w") as out:  # made up for the test: a line break in an extra column
            out.write('note,userId,movieId,rating,timestamp\n"a\nb",1,7,4.5,9\n')
        assert load_ratings_csv(spark, path).count() == 60_001
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
