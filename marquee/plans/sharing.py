"""A copy of the ratings log that can be shared: no rare movies or raters, and no rater ids."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import shuffle_partitions
from marquee.plans.analytics import latest_rating_per_user_movie
from marquee.plans.maintenance import utc_date
from marquee.plans.models import on_scale
from marquee.session import checkpointed

#: Rare values that are sent to every task; more are joined by a shuffle.
SENT_WHOLE = 1_000_000


def well_connected(pairs: DataFrame, least: dict[str, int]) -> DataFrame:
    """The largest set of ``pairs`` in which each value of a column of ``least`` has at least so many pairs.

    Values that are too rare are taken out in turn, which can make others rare,
    until no column has any. The pairs that stay are stored only when some were
    taken out, and move only if very many values are rare at once.
    """
    pairs, settled = checkpointed(pairs), 0
    for column, n in itertools.cycle(least.items()):
        rare = checkpointed(pairs.groupBy(column).count().where((F.col("count") < n) & F.col(column).isNotNull()).select(column))
        found = rare.count()
        if found:
            pairs = checkpointed(pairs.join(F.broadcast(rare) if found <= SENT_WHOLE else rare, column, "left_anti"))
            settled = 0
        settled += 1
        if settled == len(least):
            return pairs


def numbered_raters(pairs: DataFrame) -> DataFrame:
    """``userId, raterNo``: a number for each rater that tells nothing about the id.

    Raters are put in a random order and numbered by their place in it.
    """
    drawn = checkpointed(pairs.select("userId").distinct().withColumn("draw", F.rand()))
    mixed = drawn.repartitionByRange(shuffle_partitions(pairs), "draw").sortWithinPartitions("draw")
    return checkpointed(mixed.select("userId", F.monotonically_increasing_id().alias("raterNo")))


def shareable_ratings(ratings: DataFrame, path: str, movies_each: int = 20, raters_each: int = 10) -> DataFrame:
    """``userId, movieId, rating, timestamp`` of the ratings fit for sharing; writes the copy to share to ``path``.

    Only the latest rating of each rater and movie on the half-star scale
    counts. In the release every rater has at least ``movies_each`` movies and
    every movie ``raters_each`` raters. The copy holds ``raterNo`` instead of the
    rater's id and the UTC date ``ratedOn`` instead of the time.
    """
    latest = latest_rating_per_user_movie(on_scale(ratings))
    release = well_connected(latest, {"movieId": raters_each, "userId": movies_each})
    copy = release.join(numbered_raters(release), "userId")
    copy.select("raterNo", "movieId", "rating", utc_date("timestamp").alias("ratedOn")).write.mode("overwrite").parquet(path)
    return release.select("userId", "movieId", "rating", "timestamp")
