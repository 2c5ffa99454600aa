"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation and never calls into Python.
"""

from marquee.functions.catalogue import (
    NO_GENRES,
    decade_of,
    genre_items,
    has_genre_list,
    release_year,
    tidy_genre_items,
    year_candidates,
)
from marquee.functions.numbers import mean_rounded, round2
from marquee.functions.text import (
    is_blank,
    quote_aware_fields,
    strict_int32,
    strip_quotes,
)

__all__ = [
    "NO_GENRES",
    "decade_of",
    "genre_items",
    "has_genre_list",
    "is_blank",
    "mean_rounded",
    "quote_aware_fields",
    "release_year",
    "round2",
    "strict_int32",
    "strip_quotes",
    "tidy_genre_items",
    "year_candidates",
]
