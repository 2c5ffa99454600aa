"""Movies to show newcomers for their first ratings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpointed

#: Movies considered at first, the best known ones; more are added when one of the others might be next.
CANDIDATES = 512


def _count(known: DataFrame, picked: list[int], candidates: int, enough: int) -> tuple[np.ndarray, int]:
    """How many raters who aren't ready know each candidate, and how many are ready."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chosen = np.zeros(candidates + 1, np.int64), np.isin(np.arange(candidates), picked)
        for batch in batches:
            places = batch.column("places")
            row = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy(zero_copy_only=False))
            place = places.flatten().to_numpy(zero_copy_only=False)
            ready = np.bincount(row, chosen[place], len(batch)) >= enough
            total[:-1] += np.bincount(place[~ready[row]], minlength=candidates)
            total[-1] += ready.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(candidates + 1)), pa.array(total)], names=["place", "n"])

    rows = known.mapInArrow(count, "place long, n long").groupBy("place").sum("n").collect()
    found = np.zeros(candidates + 1, np.int64)
    for place, n in rows:
        found[place] = n
    return found[:-1], int(found[-1])


def newcomer_movie_list(movies: DataFrame, ratings: DataFrame, picks: int = 50, enough: int = 5, candidates: int = CANDIDATES) -> DataFrame:
    """``pick, movieId, title, newRaters, readyRaters``: movies picked so that many raters know ``enough`` of them.

    Each pick is the movie that most raters know of those who don't know
    ``enough`` of the picks before; ties go to the smaller id. As such a number
    only falls from pick to pick, a movie can't be next while another has more
    raters left than it ever had, so only the best-known movies are looked at.
    Each pick is one pass over the raters' lists of these.
    """
    spark = movies.sparkSession
    titles = movies.groupBy("movieId").agg(F.min("title").alias("title"))
    pairs = ratings.select("userId", "movieId").distinct().join(titles.select("movieId"), "movieId", "left_semi")
    raters = checkpointed(pairs.groupBy("movieId").agg(F.count(F.lit(1)).alias("raters")))
    chosen: list[tuple[int, int, int]] = []
    while True:
        top = raters.orderBy(F.desc("raters"), "movieId").limit(candidates + 1).collect()
        outside = top[candidates].raters if len(top) > candidates else 0
        ids = [r.movieId for r in top[:candidates]]
        place = {movie: i for i, movie in enumerate(ids)}
        numbered = F.broadcast(spark.createDataFrame(list(place.items()), "movieId long, place long"))
        known = checkpointed(pairs.join(numbered, "movieId").groupBy("userId").agg(F.collect_list("place").alias("places")).select("places"))
        while True:
            picked = [place[movie] for movie, *_ in chosen]
            left, ready = _count(known, picked, len(ids), enough)
            if chosen:
                chosen[-1] = (*chosen[-1][:2], ready)
            left[picked] = 0
            most = int(left.max(initial=0))
            if len(chosen) == picks or max(most, outside) == 0:
                found = [(i, *row) for i, row in enumerate(chosen, 1)]
                rows = spark.createDataFrame(found, "pick int, movieId long, newRaters long, readyRaters long")
                return F.broadcast(rows).join(titles, "movieId").select("pick", "movieId", "title", "newRaters", "readyRaters")
            if most <= outside:
                break
            chosen.append((min(ids[i] for i in np.flatnonzero(left == most)), most, 0))
        candidates *= 4
