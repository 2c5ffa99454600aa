"""Fragments of the DuckDB reference SQL that the tests compare reports with.

The reference SQL is written join-first over raw rows, the plain reading of
each report, so it checks the totals-first plans that run on Spark. It uses
views named ``movies``, ``ratings``, ``movie_lines`` and ``rating_feed``.
"""

from __future__ import annotations


def round2(expr: str) -> str:
    """Half-up rounding to two places of a double's decimal form, as Spark rounds."""
    return (
        f"(CASE WHEN isnan({expr}) THEN {expr} "
        f"ELSE round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END)"
    )


def year(title: str = "title") -> str:
    """First '(' four ASCII digits ')' in the title, NULL when there is none."""
    return f"CAST(NULLIF(regexp_extract({title}, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER)"


def decade(title: str = "title") -> str:
    y = year(title)
    return f"({y} - {y} % 10)"


LISTED = "genres IS NOT NULL AND genres <> '(no genres listed)'"

# One row per (catalogue row, genre item), with year and decade.
GENRE_ITEMS = f"""
    SELECT movieId, title, {year()} AS year, {decade()} AS decade,
           unnest(string_split(genres, '|')) AS genre
    FROM movies WHERE {LISTED}
"""
