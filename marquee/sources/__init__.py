"""Readers, cleaners and writers for the catalogue and the ratings log."""

from marquee.sources.catalogue import (
    catalogue_line_fields,
    classify_catalogue_lines,
    clean_catalogue_lines,
    load_catalogue_files,
    read_catalogue_text,
    rejected_catalogue_lines,
)
from marquee.sources.exports import (
    export_genre_summary,
    export_movie_summary,
    read_csv_report,
    write_csv_report,
)
from marquee.sources.ratings import (
    invalid_rating_rows,
    load_ratings_csv,
    read_ratings_csv,
    type_ratings,
    valid_ratings,
    validated_ratings,
)
from marquee.sources.tables import load_tables

__all__ = [
    "catalogue_line_fields",
    "classify_catalogue_lines",
    "clean_catalogue_lines",
    "export_genre_summary",
    "export_movie_summary",
    "invalid_rating_rows",
    "load_catalogue_files",
    "load_ratings_csv",
    "load_tables",
    "read_catalogue_text",
    "read_csv_report",
    "read_ratings_csv",
    "rejected_catalogue_lines",
    "type_ratings",
    "valid_ratings",
    "validated_ratings",
    "write_csv_report",
]
