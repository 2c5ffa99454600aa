"""Column functions: release year, decade, genre items, blank lines and ids."""

from pyspark.sql import functions as F

from marquee.functions import (
    decade_of,
    genre_items,
    has_genre_list,
    is_blank,
    release_year,
    strict_int32,
    year_candidates,
)


def test_release_year_takes_first_four_digits_in_parentheses(spark):
    titles = [
        ("Alder (1995)", 1995, 1),
        ("Elm (1985) (2004)", 1985, 2),
        ("Range (2006-2007)", None, 0),
        ("Short (85)", None, 0),
        ("Alias (The Tree) (2001)", 2001, 1),
        ("(1999) leading", 1999, 1),
        ("Arabic digits (١٩٩٥)", None, 0),
        ("", None, 0),
        ("Five (12345)", None, 0),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in titles], "title string")
    got = df.select(release_year("title"), year_candidates("title")).collect()
    assert [(r[0], r[1]) for r in got] == [(y, c) for _, y, c in titles]


def test_decade_truncates_to_ten_years(spark):
    df = spark.createDataFrame([(1999,), (2000,), (1874,), (None,)], "year int")
    assert [r[0] for r in df.select(decade_of("year")).collect()] == [1990, 2000, 1870, None]


def test_genre_items_keep_empty_items_case_and_spaces(spark):
    lists = ["Drama|War", "", "War|War", "a|", " Drama|drama", "(no genres listed)|War"]
    df = spark.createDataFrame([(g,) for g in lists], "genres string")
    got = [r[0] for r in df.select(genre_items("genres")).collect()]
    assert got == [["Drama", "War"], [""], ["War", "War"], ["a", ""], [" Drama", "drama"], ["(no genres listed)", "War"]]


def test_genre_list_filter_drops_only_null_and_the_whole_sentinel(spark):
    df = spark.createDataFrame([("(no genres listed)",), (None,), ("",), ("War|(no genres listed)",)], "genres string")
    assert [r[0] for r in df.select(has_genre_list("genres")).collect()] == [False, False, True, True]


def test_blank_means_only_characters_up_to_space(spark):
    values = [None, "", "   ", "\t\r", " x ", " "]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(is_blank("value")).collect()] == [True, True, True, True, False, False]


def test_strict_int32_accepts_signed_ascii_digits_in_range(spark):
    values = ["13", "+13", "-7", "007", "14 ", " 14", "1.0", "2147483647", "2147483648", "-2147483648", "", "x1"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_int32(F.col("v"))).collect()]
    assert got == [13, 13, -7, 7, None, None, None, 2147483647, None, -2147483648, None, None]
