"""Load-side reports: what the loaders keep and what they reject.

The reference SQL here is DuckDB. Its regular expressions have no
look-ahead, so the quote-aware split is written with list functions: the
positions of the commas followed by an even number of quotes cut the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.catalogue import clean_catalogue_lines


def input_counts(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """One row: ``catalogueRows`` kept by line cleaning and ``ratingRows`` in the feed.

    Both counts come from one aggregate over the union of the two inputs, so
    the plan has no join.
    """
    kept = clean_catalogue_lines(lines).select(F.lit(1).alias("c"), F.lit(0).alias("r"))
    fed = feed.select(F.lit(0).alias("c"), F.lit(1).alias("r"))
    return kept.unionByName(fed).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("catalogueRows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("ratingRows"),
    )


# Quote-aware fields of every non-NULL line: the split points are the commas
# with an even number of quotes after them; trailing empty fields are cut.
LINE_FIELDS_CTE = """
line_splits AS (
    SELECT line_id, value,
        [0] || list_filter(range(1, length(value) + 1),
            lambda i: substr(value, i, 1) = ','
                AND (length(substr(value, i + 1)) - length(replace(substr(value, i + 1), '"', ''))) % 2 = 0)
        || [length(value) + 1] AS b
    FROM movie_lines WHERE value IS NOT NULL),
line_raw AS (
    SELECT line_id, value,
        list_transform(range(1, len(b)), lambda k: substr(value, b[k] + 1, b[k + 1] - b[k] - 1)) AS raw
    FROM line_splits),
line_fields AS (
    SELECT line_id, value,
        raw[1:coalesce(list_max(list_filter(range(1, len(raw) + 1), lambda k: raw[k] <> '')), 0)] AS f
    FROM line_raw)"""

_REASON = """CASE
    WHEN value IS NULL OR regexp_full_match(value, '[\\x00-\\x20]*') THEN 'blank'
    WHEN starts_with(value, 'movieId') THEN 'header'
    WHEN len(f) < 2 THEN 'fields'
    WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'id'
END"""

CLASSIFIED_LINES_SQL = f"""
WITH {LINE_FIELDS_CTE},
all_lines AS (
    SELECT m.line_id, m.value, coalesce(l.f, []::VARCHAR[]) AS f
    FROM movie_lines m LEFT JOIN line_fields l ON m.line_id = l.line_id)
SELECT line_id, value, f, {_REASON} AS reason FROM all_lines
"""


def clean_lines_sql(extra: str = "") -> str:
    """DuckDB SQL for the kept lines; ``extra`` adds ``movie_lines`` columns in front."""
    return f"""
SELECT {extra}CAST(f[1] AS INTEGER) AS movieId, replace(f[2], '"', '') AS title, coalesce(f[3], '') AS genres
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""


CATALOGUE_LINE_FIELDS_SQL = f"""
WITH {LINE_FIELDS_CTE}
SELECT line_id, f AS fields, CAST(len(f) AS INTEGER) AS nFields FROM line_fields
"""

REJECTED_CATALOGUE_LINES_SQL = f"""
SELECT line_id, value, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""

CLEAN_CATALOGUE_LINES_SQL = clean_lines_sql()

INPUT_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({CLEAN_CATALOGUE_LINES_SQL})) AS catalogueRows,
       (SELECT count(*) FROM rating_feed) AS ratingRows
"""


_TRIMMED = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _valid_int(column: str, type_name: str) -> str:
    t = _TRIMMED.format(c=column)
    return f"(regexp_full_match({t}, '[0-9]+') AND TRY_CAST({t} AS {type_name}) IS NOT NULL)"


_RATING = f"TRY_CAST({_TRIMMED.format(c='rating')} AS DOUBLE)"

INVALID_RATING_ROWS_SQL = f"""
SELECT userId, movieId, rating, timestamp, reason FROM (
    SELECT *, CASE
        WHEN NOT coalesce({_valid_int('userId', 'INTEGER')}, false) THEN 'userId'
        WHEN NOT coalesce({_valid_int('movieId', 'INTEGER')}, false) THEN 'movieId'
        WHEN NOT coalesce(NOT isnan({_RATING}) AND {_RATING} BETWEEN 0.5 AND 5.0
                          AND {_RATING} * 2 = floor({_RATING} * 2), false) THEN 'rating'
        WHEN NOT coalesce({_valid_int('timestamp', 'BIGINT')}, false) THEN 'timestamp'
    END AS reason
    FROM rating_feed)
WHERE reason IS NOT NULL
"""
