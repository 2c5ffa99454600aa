"""Approximate and sampled views of the ratings log.

Distinct raters per genre merge per-movie HyperLogLog sketches instead of
shuffling (user, genre) pairs: a sketch per movie is built with partial
aggregation, the sketches (one per movie) meet the catalogue, and the
sketches of a genre's movies are unioned. Heavy hitters are counted exactly
in the same single aggregate that builds the per-movie totals, which is
cheaper than a streaming summary and has no error at all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import genre_items, has_genre_list
from marquee.operators.skew import heavy_keys, salted_join, shuffle_partitions
from marquee.operators.totals import movie_totals

# log2 of the HLL sketch size for movie raters: about 1.3% relative error. Up to
# some hundred raters a sketch holds each of them and is as good as exact.
MOVIE_SKETCH_LG_K = 12
# log2 of the HLL sketch size for genre raters: about 0.8% relative error.
GENRE_SKETCH_LG_K = 14


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_k: int = MOVIE_SKETCH_LG_K) -> DataFrame:
    """``movieId, raters``: HyperLogLog estimate of distinct users per movie."""
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)), F.lit(0)).alias("raters"))
    )


def approx_distinct_raters_per_genre(
    movies: DataFrame, ratings: DataFrame, lg_k: int = GENRE_SKETCH_LG_K
) -> DataFrame:
    """``genre, raters``: distinct users per genre item from merged per-movie sketches."""
    sketches = (
        ratings.where(F.col("movieId").isNotNull() & F.col("userId").isNotNull())
        .groupBy("movieId")
        .agg(F.hll_sketch_agg("userId", lg_k).alias("sketch"))
    )
    items = (
        movies.where(has_genre_list("genres"))
        .select("movieId", F.explode(genre_items("genres")).alias("genre"))
        .distinct()
    )
    merged = items.join(sketches, "movieId").groupBy("genre").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select("genre", F.hll_sketch_estimate("sketch").alias("raters"))


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """``movieId, estRows`` for every movie with at least ``share`` of all rated rows.

    The counts are exact; the threshold is a scalar subquery over the same
    per-movie totals, so the plan stays lazy and scans the log once.
    """
    totals = movie_totals(ratings).select("movieId", F.col("rowCount").alias("estRows"))
    total = totals.agg(F.sum("estRows")).scalar()
    return totals.where(F.col("estRows") >= F.lit(share) * total)


HEAVY_HITTER_MOVIES_SQL = """
SELECT movieId, count(*) AS estRows FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings WHERE movieId IS NOT NULL)
"""


def stratified_rating_sample(
    movies: DataFrame, ratings: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each (genre item, rating row) pair kept independently with probability ``fraction``.

    Equal rating rows are counted first. With ``n`` genre items in its movie, a
    row that occurs ``c`` times has ``c * n`` pairs in a fixed order. One number
    for each row says which of them is the first to be kept; only rows where
    that pair can exist meet the catalogue, and the pairs after it are drawn one
    by one there. Numbers come from a hash of the seed, the row and the pair, so
    the sample is the same however the input is split.
    """
    exploded = movies.where(has_genre_list("genres")).select("movieId", F.explode(genre_items("genres")).alias("genre"))
    movie = Window.partitionBy("movieId")
    items = exploded.withColumns({"_item": F.row_number().over(movie.orderBy("genre")), "_items": F.count("*").over(movie)})
    most = items.agg(F.max("_items")).first()[0] or 0

    def number(*of: Column) -> Column:
        """A number above 0 and up to 1."""
        return (F.pmod(F.xxhash64(*ratings.columns, *of, F.lit(seed)), F.lit(1 << 52)) + 1).cast("double") / float(1 << 52)

    first = F.ceil(F.ln(number(F.lit(0))) / math.log1p(-fraction)) if fraction < 1 else F.lit(1)
    rows = ratings.where(F.col("movieId").isNotNull()).groupBy(*ratings.columns).agg(F.count("*").alias("_copies"))
    hits = rows.withColumn("_first", F.greatest(first, F.lit(1))).where(F.col("_first") <= F.col("_copies") * most)

    def kept(copy: Column) -> Column:
        pair = (copy - 1) * F.col("_items") + F.col("_item")
        return (pair == F.col("_first")) | ((pair > F.col("_first")) & (number(pair) <= fraction))

    heavy = heavy_keys(movie_totals(ratings), "movieId", "rowCount")
    pairs = salted_join(hits, items, "movieId", heavy, shuffle_partitions(hits))
    copies = F.filter(F.sequence(F.lit(1).cast("long"), F.col("_copies")), kept)
    return pairs.select("genre", *ratings.columns, F.explode(copies)).select("genre", "userId", "movieId", "rating", "timestamp")


def genre_sample_sizes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, pairs``: how many (genre item, rating row) pairs each genre has."""
    totals = movie_totals(ratings)
    rows = movies.where(has_genre_list("genres")).select("movieId", "genres").join(totals, "movieId")
    return (
        rows.select(F.explode(genre_items("genres")).alias("genre"), "rowCount")
        .groupBy("genre")
        .agg(F.sum("rowCount").alias("pairs"))
    )
