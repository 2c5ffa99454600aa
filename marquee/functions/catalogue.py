"""Catalogue columns: release year, decade and genre items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact genre list that marks a movie as having no genres.
NO_GENRES = "(no genres listed)"

# A release year is '(' followed by exactly four ASCII digits and ')'.
_YEAR_PATTERN = r"\(([0-9]{4})\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """First ``(dddd)`` in the title as an int, NULL when the title has none.

    ``(2006-2007)``, ``(85)`` and non-ASCII digits do not match, and
    ``(1985) (2004)`` gives 1985. The cast only ever sees four ASCII digits,
    so it cannot fail under ANSI mode.
    """
    digits = F.regexp_extract(_col(title), _YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def year_candidates(title: Column | str) -> Column:
    """How many ``(dddd)`` groups the title holds (0 for a NULL title)."""
    return F.coalesce(
        F.size(F.regexp_extract_all(_col(title), F.lit(_YEAR_PATTERN), 1)),
        F.lit(0),
    ).cast("int")


def decade_of(year: Column | str) -> Column:
    """Year minus year mod 10; NULL with the year."""
    y = _col(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")


def has_genre_list(genres: Column | str) -> Column:
    """True when the list is neither NULL nor exactly the no-genres sentinel.

    The comparison is with the whole list: a sentinel item inside a longer list
    is kept, and an empty list ``''`` is kept as one empty genre.
    """
    g = _col(genres)
    return g.isNotNull() & (g != F.lit(NO_GENRES))


def genre_items(genres: Column | str) -> Column:
    """The list split on ``|``; empty items, case, spaces and quotes are kept."""
    return F.split(_col(genres), r"\|", -1)


def tidy_genre_items(genres: Column | str) -> Column:
    """The items trimmed and lower-cased, each once, without empty ones and the no-genres sentinel."""
    trimmed = F.transform(genre_items(genres), lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+\z", "")))
    return F.array_distinct(F.filter(trimmed, lambda g: (g != "") & (g != NO_GENRES)))
