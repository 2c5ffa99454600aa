"""CSV export of the summaries.

Each export is a folder of CSV parts written by the executors in parallel,
with one header line per part. Quotes inside values are doubled, values are
never trimmed, and the folder is replaced when it exists. A NULL is an empty
field and an empty text is ``""``, so every text reads back as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.errors import MarqueeError, require_path

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}

GENRE_EXPORT_SCHEMA = "Genre STRING, AvgRating DOUBLE, MovieCount BIGINT"
MOVIE_EXPORT_SCHEMA = "Title STRING, AvgRating DOUBLE, RatingCount BIGINT"


def write_csv_report(df: DataFrame, path: str, header: list[str]) -> None:
    """Write ``df`` under the given header names, replacing ``path``."""
    path = require_path(path, "export")
    if len(header) != len(df.columns):
        raise MarqueeError(f"export: {len(header)} header names for {len(df.columns)} columns")
    try:
        df.toDF(*header).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    except Exception as err:
        raise MarqueeError(f"export: cannot write {path}") from err


def read_csv_report(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read an exported folder back with its schema."""
    path = require_path(path, "export")
    # The reader turns an empty field into this value, and this value into NULL. As it
    # is new each time, no text in the files can be equal to it; "" stays a text.
    missing = uuid.uuid4().hex
    return spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=missing).csv(path)


def export_genre_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the genre summary; return the rows as read back."""
    write_csv_report(summary, path, ["Genre", "AvgRating", "MovieCount"])
    return read_csv_report(summary.sparkSession, path, GENRE_EXPORT_SCHEMA)


def export_movie_summary(summary: DataFrame, path: str) -> DataFrame:
    """Write the per-movie summary; return the rows as read back."""
    write_csv_report(summary, path, ["Title", "AvgRating", "RatingCount"])
    return read_csv_report(summary.sparkSession, path, MOVIE_EXPORT_SCHEMA)
