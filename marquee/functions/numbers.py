"""Numeric helpers for the reported means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(value: Column) -> Column:
    """Round half up to two places, as every reported mean is.

    ``F.round`` rounds the decimal form of the double half up, so 1.025
    becomes 1.03 and 3.125 becomes 3.13; ``bround`` would not.
    """
    return F.round(value, 2)


def mean_rounded(rating_sum: Column, rated_count: Column) -> Column:
    """Rounded mean from a sum and a count of non-NULL ratings.

    NULL when no rating was non-NULL. The division happens once, on summed
    totals, so totals can be rolled up from any grouping first.
    """
    return round2(F.try_divide(rating_sum, rated_count.cast("double")))
