"""Text columns for raw catalogue lines.

A catalogue line is ``movieId,title,genres``. Titles that hold a comma are
quoted, with inner quotes doubled. The splitting rule is positional and
quote-aware: a comma separates fields only when an even number of double
quotes follows it up to the end of the line, and trailing empty fields are
discarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field and the comma that ends it; commas between a pair of quotes belong to
# the field. Nothing is tried twice, so the time grows with the line's length.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'

# Optionally signed run of ASCII digits, nothing else.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Only characters at or below U+0020 (spaces and control characters).
_BLANK = r"^[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(value: Column | str) -> Column:
    """True for NULL, empty, or only characters at or below U+0020."""
    v = _col(value)
    return v.isNull() | v.rlike(_BLANK)


def quote_aware_fields(value: Column | str) -> Column:
    """Split a line into fields at commas outside double quotes.

    Quotes stay inside the fields and nothing is trimmed. Trailing empty
    fields are dropped, so ``2,T,`` has two fields, ``2,,`` one, and an empty
    line none. NULL stays NULL.
    """
    line = F.rtrim(_col(value), F.lit(","))
    # With an odd number of quotes, all commas before the first one have an odd
    # number after them, so the text up to that quote belongs to the first field.
    odd = (F.length(line) - F.length(strip_quotes(line))) % 2 == 1
    head = F.when(odd, F.substring_index(line, '"', 1)).otherwise("")
    rest = F.when(odd, F.substr(line, F.length(head) + 2)).otherwise(line)
    fields = F.regexp_extract_all(F.concat(rest, F.lit(",")), F.lit(_FIELD), F.lit(1))
    joined = F.transform(fields, lambda x, i: F.when(odd & (i == 0), F.concat(head, F.lit('"'), x)).otherwise(x))
    return F.when(line == "", F.array().cast("array<string>")).otherwise(joined)


def strict_int32(text: Column | str) -> Column:
    """An optionally signed ASCII-digit string as an int, else NULL.

    Spaces, decimals and values outside the signed 32-bit range give NULL.
    The pattern comes first because a plain cast would trim spaces.
    """
    t = _col(text)
    return F.when(t.rlike(_SIGNED_DIGITS), t.try_cast("int"))


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote, escaped ones included."""
    return F.translate(_col(text), '"', "")
