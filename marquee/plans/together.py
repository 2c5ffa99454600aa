"""Groups of movies that many of the same raters like."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import dealt
from marquee.plans.analytics import latest_rating_per_user_movie
from marquee.plans.models import on_scale
from marquee.session import checkpointed

GROUP_SCHEMA = "movieIds array<bigint>, raters bigint, lift double"


def films_liked_together(ratings: DataFrame, liked: float = 4.0, least: int = 20, share: float = 0.02) -> DataFrame:
    """``movieIds, raters, lift`` of every group of two or more movies that enough of the same raters like.

    A rater likes a movie if their latest rating of it is ``liked`` or more.
    Enough are ``least`` raters and ``share`` of all. ``lift`` compares their number
    with the one expected if likes were independent. The groups come from
    Spark's FP-growth, which deals the raters' lists to tasks by their rarest
    movies and grows the groups from a tree in each.
    """
    from pyspark.ml.fpm import FPGrowth

    latest = latest_rating_per_user_movie(on_scale(ratings))
    by_rater = dealt(latest, ratings.count(), "userId")
    lists = checkpointed(by_rater.groupBy("userId").agg(F.collect_list(F.when(F.col("rating") >= liked, F.col("movieId"))).alias("items")))
    everyone = lists.count()
    if not everyone:
        return ratings.sparkSession.createDataFrame([], GROUP_SCHEMA)
    enough = max(least, math.ceil(share * everyone - 1e-9))
    # Half a rater less keeps rounding from asking for one more.
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (enough - 0.5) / everyone)).fit(lists).freqItemsets
    found = checkpointed(found.where(F.col("freq") >= enough))
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("movieId"), (F.col("freq") / everyone).alias("share"))
    groups = found.where(F.size("items") > 1).select(F.array_sort("items").alias("movieIds"), F.col("freq").alias("raters"))
    members = groups.withColumn("movieId", F.explode("movieIds")).join(alone, "movieId")
    return members.groupBy("movieIds", "raters").agg((F.col("raters") / (everyone * F.product("share"))).alias("lift"))
