"""How many different people rated movies of each release year, decade and genre, and of all combinations.

People cannot be added up, as one may rate movies of many genres. Sketches of
them can: each movie gets one, those of a year and genre are merged, and all
larger groups are merged from these few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_items
from marquee.plans.approximate import GENRE_SKETCH_LG_K
from marquee.plans.catalogue import dated_movies


def audience_reach(movies: DataFrame, ratings: DataFrame, lg_k: int = GENRE_SKETCH_LG_K) -> DataFrame:
    """``decade, year, genre, raters``; a NULL stands for all of them.

    Covers rated movies with a release year and a genre list. ``raters`` is an
    estimate, with a relative error of about 0.8% for large groups.
    """
    raters = ratings.where("movieId IS NOT NULL AND userId IS NOT NULL").groupBy("movieId").agg(F.hll_sketch_agg("userId", lg_k).alias("sketch"))
    items = dated_movies(movies, None, listed_genres_only=True).select("movieId", "decade", "year", F.explode(genre_items("genres")).alias("genre")).distinct()
    cells = items.join(raters, "movieId").groupBy("decade", "year", "genre").agg(F.hll_union_agg("sketch").alias("sketch"))
    decade, year, genre = (F.col(c) for c in ("decade", "year", "genre"))
    sets = [[decade, year, genre], [decade, year], [decade, genre], [decade], [genre], []]
    groups = cells.groupingSets(sets, decade, year, genre).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("raters"))
    # An empty catalogue has no groups, also not the one of all movies.
    return groups.where("raters > 0")
