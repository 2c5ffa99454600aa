"""The nightly refresh: apply a day's deliveries and report which leaderboard winners changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.maintenance import write_catalogue_upsert
from marquee.plans.reports import decade_genre_winners
from marquee.sources.ratings import RATING_COLUMNS, validated_ratings


def extend_ratings(ratings: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the log with the feed's valid rows to ``out_dir/ratings``, the invalid ones to ``out_dir/quarantine``."""
    checked = validated_ratings(feed)
    invalid = checked.where(F.col("reason").isNotNull())
    invalid.select(*[F.col(f"raw_{c}").alias(c) for c in RATING_COLUMNS], "reason").write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    valid = checked.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    ratings.select(*RATING_COLUMNS).unionByName(valid).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    return ratings.sparkSession.read.parquet(f"{out_dir}/ratings")


def changed_winners(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per decade and genre whose winning movie is new, gone or replaced."""

    def side(winners: DataFrame, name: str) -> DataFrame:
        return winners.select(
            F.col("decade").alias("Decade"),
            F.col("genre").alias("Genre"),
            F.col("movieId").alias(f"movieId{name}"),
            F.col("title").alias(f"title{name}"),
            F.col("avgRating").alias(f"rating{name}"),
        )

    both = side(before, "Before").join(side(after, "After"), ["Decade", "Genre"], "full_outer")
    old, new = F.col("movieIdBefore"), F.col("movieIdAfter")
    change = F.when(old.isNull(), "new").when(new.isNull(), "gone").when(old != new, "replaced")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "Decade",
        "Genre",
        "change",
        "movieIdBefore",
        "titleBefore",
        "ratingBefore",
        "movieIdAfter",
        "titleAfter",
        "ratingAfter",
    )


def nightly_refresh(movies: DataFrame, ratings: DataFrame, lines: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Apply both deliveries and return the winners per decade and genre that changed.

    Writes the catalogue with its quarantine below ``out_dir/movies``, and the
    ratings log with its quarantine below ``out_dir/log``. The stored inputs
    are not touched, so a rerun writes the same tables again.
    """
    out_dir = out_dir.rstrip("/")
    new_movies = write_catalogue_upsert(movies, lines, f"{out_dir}/movies")
    new_ratings = extend_ratings(ratings, feed, f"{out_dir}/log")
    return changed_winners(decade_genre_winners(movies, ratings), decade_genre_winners(new_movies, new_ratings))
