"""Catalogue ingestion: raw ``movieId,title,genres`` lines to typed rows.

Lines are parsed with column expressions, one line per row, so the work is a
narrow map over the input with no shuffle. Lines that do not parse are
dropped from the catalogue and can be kept aside with their reason.

Rules, in order:

1. A NULL line, or one made only of characters at or below U+0020, is blank.
2. A line starting with ``movieId`` is a header, wherever it occurs.
3. Fields split at commas outside double quotes; trailing empty fields are
   discarded; fewer than two fields is a bad line.
4. Field 1 must be an optionally signed ASCII-digit 32-bit integer. A line
   with an odd number of quotes always fails here, as its first field then
   holds a quote.
5. The title is field 2 without any double quote, the genres are field 3 as
   written, or ``''`` when there are only two fields. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.errors import MarqueeError, require_path
from marquee.functions import is_blank, quote_aware_fields, strict_int32, strip_quotes

CATALOGUE_COLUMNS = ("movieId", "title", "genres")


def catalogue_line_fields(lines: DataFrame) -> DataFrame:
    """``line_id, fields, nFields`` for every non-NULL line."""
    fields = quote_aware_fields("value")
    return lines.where(F.col("value").isNotNull()).select(
        "line_id", fields.alias("fields"), F.size(fields).cast("int").alias("nFields")
    )


def _rejection(value: Column, fields: Column, movie_id: Column) -> Column:
    """Why a line is dropped, or NULL when it is kept."""
    return (
        F.when(is_blank(value), F.lit("blank"))
        .when(value.startswith("movieId"), F.lit("header"))
        .when(F.size(fields) < 2, F.lit("fields"))
        .when(movie_id.isNull(), F.lit("id"))
    )


def classify_catalogue_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every input column plus ``movieId, title, genres, reason``.

    ``reason`` is NULL for a kept line and names the first failed rule
    otherwise: ``blank``, ``header``, ``fields`` or ``id``.
    """
    v = F.col(value)
    fields = quote_aware_fields(v)
    movie_id = strict_int32(F.get(fields, 0))
    return lines.select(
        "*",
        movie_id.alias("movieId"),
        strip_quotes(F.get(fields, 1)).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
        _rejection(v, fields, movie_id).alias("reason"),
    )


def clean_catalogue_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed catalogue rows ``movieId INT, title, genres`` from raw lines.

    Repeated lines give repeated rows; bad lines are dropped silently.
    """
    return (
        classify_catalogue_lines(lines.select(value), value)
        .where(F.col("reason").isNull())
        .select(*CATALOGUE_COLUMNS)
    )


def rejected_catalogue_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, value, reason`` of every dropped line."""
    return (
        classify_catalogue_lines(lines.select("line_id", "value"))
        .where(F.col("reason").isNotNull())
        .select("line_id", "value", "reason")
    )


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every text file under ``path``, as ``value``.

    Lines end at ``\\n`` only, so a carriage return before it stays part of
    the line, as it does in a delivered line.
    """
    path = require_path(path, "catalogue")
    try:
        return spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as err:
        raise MarqueeError(f"catalogue: cannot read {path}") from err


def load_catalogue_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of catalogue CSV text files into typed movie rows."""
    return clean_catalogue_lines(read_catalogue_text(spark, path))
