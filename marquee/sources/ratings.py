"""Ratings ingestion: a text feed bound by header name to typed rows.

Typing keeps every row and turns unreadable values into NULL; validation is
stricter and sends rows that break the documented half-star scale, or hold
anything but plain integers, to a quarantine.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.errors import MarqueeError, require_path

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")

# Leading or trailing characters at or below U+0020.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_DIGITS = r"^[0-9]+\z"
# Decimal or exponent notation, or NaN; casts alone would also take 4.5d or 0x1p1.
_NUMBER = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"


def _trimmed(name: str) -> Column:
    return F.regexp_replace(F.col(name), _EDGE_SPACE, "")


def decimal_number(text: Column) -> Column:
    """A number in decimal or exponent notation, or NaN, as a double; NULL for anything else."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def whole_number(text: Column, type_name: str) -> Column:
    """A number in plain, decimal or exponent notation, truncated toward zero.

    NULL when it does not parse or does not fit ``type_name``.
    """
    return text.try_cast("decimal(38,18)").try_cast(type_name)


def _require_columns(feed: DataFrame, what: str) -> None:
    present = {c.lower() for c in feed.columns}
    missing = [c for c in RATING_COLUMNS if c.lower() not in present]
    if missing:
        raise MarqueeError(f"{what}: missing column(s) {', '.join(missing)}")


def type_ratings(feed: DataFrame) -> DataFrame:
    """``userId INT, movieId INT, rating DOUBLE, timestamp BIGINT`` per feed row.

    Columns bind by name, extra columns are ignored, and every row is kept.
    Values are trimmed; ids and times may be written ``123.0`` or ``1.6E9``;
    a rating is any number including ``NaN``, with no range check.
    """
    _require_columns(feed, "ratings")
    return feed.select(
        whole_number(_trimmed("userId"), "int").alias("userId"),
        whole_number(_trimmed("movieId"), "int").alias("movieId"),
        decimal_number(_trimmed("rating")).alias("rating"),
        whole_number(_trimmed("timestamp"), "bigint").alias("timestamp"),
    )


def _by_header(reader: DataFrameReader, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files that share each header. Spark reads only the start of a file to name its columns."""
    with ThreadPoolExecutor(16) as pool:
        headers = pool.map(lambda file: tuple(reader.csv(file).columns), files)
        found: dict[tuple[str, ...], list[str]] = {}
        for file, header in zip(files, headers, strict=True):
            found.setdefault(header, []).append(file)
    return found


def _with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """Files where a record may go on in the next line: a line of theirs has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = spark.read.text(files).where(quotes % 2 == 1).select(F.input_file_name()).distinct()
    return {unquote(row[0]) for row in odd.collect()}


def read_ratings_csv(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """A file or folder of ratings CSV files with headers, every column read as text.

    Columns bind by the header names of their own file: files with the same
    header are read together. Quotes inside quoted fields are doubled. A file
    whose fields hold no line breaks is split over many tasks; one with line
    breaks is read by a single task. ``line_breaks`` says whether fields may hold
    some. If it is not given, a light scan for open quotes finds the files that
    do; with False the text is read only once.
    """
    path = require_path(path, "ratings")
    reader = spark.read.options(
        header=True, inferSchema=False, enforceSchema=False, escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    try:
        files = [unquote(file) for file in spark.read.text(path).inputFiles()]
        whole = set(files) if line_breaks else set() if line_breaks is False or not files else _with_line_breaks(spark, files)
        feeds = []
        for multi_line in (False, True):
            reader = reader.option("multiLine", multi_line)
            feeds += [reader.csv(same) for same in _by_header(reader, [f for f in files if (f in whole) == multi_line]).values()]
        feeds = feeds or [reader.csv(path)]
    except AnalysisException as err:
        raise MarqueeError(f"ratings: cannot read {path}") from err
    for feed in feeds:
        _require_columns(feed, "ratings")
    if len(feeds) == 1:
        return feeds[0]
    return reduce(DataFrame.union, [feed.select(*RATING_COLUMNS) for feed in feeds])


def load_ratings_csv(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Read and type a ratings CSV delivery; see ``read_ratings_csv`` for ``line_breaks``."""
    return type_ratings(read_ratings_csv(spark, path, line_breaks))


def _plain_int(name: str, type_name: str) -> Column:
    t = _trimmed(name)
    return F.when(t.rlike(_DIGITS), t.try_cast(type_name))


def _half_star(name: str) -> Column:
    r = decimal_number(_trimmed(name))
    ok = ~F.isnan(r) & r.between(0.5, 5.0) & ((r * 2) == F.floor(r * 2))
    return F.when(ok, r)


def validated_ratings(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed values and ``reason``.

    ``reason`` is NULL for a valid row and otherwise names the first failing
    column in the order userId, movieId, rating, timestamp. Valid means plain
    ASCII-digit ids within 32 bits, a half-star rating from 0.5 to 5.0 and a
    plain ASCII-digit time within 64 bits.
    """
    _require_columns(feed, "ratings")
    typed = {
        "userId": _plain_int("userId", "int"),
        "movieId": _plain_int("movieId", "int"),
        "rating": _half_star("rating"),
        "timestamp": _plain_int("timestamp", "bigint"),
    }
    reason = F.when(typed["userId"].isNull(), F.lit("userId"))
    for name in RATING_COLUMNS[1:]:
        reason = reason.when(typed[name].isNull(), F.lit(name))
    return feed.select(
        *[F.col(c).alias(f"raw_{c}") for c in RATING_COLUMNS],
        *[expr.alias(name) for name, expr in typed.items()],
        reason.alias("reason"),
    )


def invalid_rating_rows(feed: DataFrame) -> DataFrame:
    """The quarantine: raw texts and ``reason`` of every row that is not valid."""
    return validated_ratings(feed).where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in RATING_COLUMNS], "reason"
    )


def valid_ratings(feed: DataFrame) -> DataFrame:
    """Typed rows of every valid feed row, repeats kept."""
    return validated_ratings(feed).where(F.col("reason").isNull()).select(*RATING_COLUMNS)
