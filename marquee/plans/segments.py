"""Taste segments: raters grouped by the genres they rate.

A rater's profile is the share of each genre among their ratings. Segments are
found by k-means: each round deals every profile to its nearest centre and
moves the centres to the means. Profiles stay in one stored table; a round
brings back one sum for each segment and genre. A segment that runs empty starts
again from the profile that fits its own segment worst.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import tidy_genre_items
from marquee.plans.users import user_genre_totals
from marquee.session import checkpointed

SEGMENTS = 8
#: Profiles from which the first centres are chosen.
SEED_PROFILES = 16_384
#: Rounds end when at most this share of raters would change segment.
MOVING = 0.001
_CELLS = 1 << 21


def rater_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``userId, genres, shares``: each rater's genres by name and their shares of the (rating, genre) pairs."""
    totals = user_genre_totals(movies, ratings, tidy_genre_items)
    one = totals.groupBy("userId").agg(
        F.array_sort(F.collect_list(F.struct("genre", "ratingCount"))).alias("items"), F.sum("ratingCount").alias("pairs")
    )
    return one.select("userId", F.col("items.genre").alias("genres"), F.transform("items.ratingCount", lambda n: n / F.col("pairs")).alias("shares"))


def _dense(batch: pa.RecordBatch, place: dict[str, int]) -> Iterator[tuple[int, np.ndarray]]:
    """Profiles as rows of a matrix with a column for each genre, a slice at a time."""
    step = max(1, _CELLS // (SEGMENTS * max(1, len(place))))
    for start in range(0, len(batch), step):
        part = batch.slice(start, step)
        genres, shares = part.column("genres"), part.column("shares")
        row = np.repeat(np.arange(len(part)), genres.value_lengths().to_numpy())
        matrix = np.zeros((len(part), len(place)))
        names = genres.flatten().dictionary_encode()
        column = np.array([place[g] for g in names.dictionary.to_pylist()], int)
        matrix[row, column[names.indices.to_numpy()]] = shares.flatten().to_numpy()
        yield start, matrix


def nearest(profiles: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each profile, the first of equally near ones, and the squared distances to all."""
    distance = ((profiles[:, None, :] - centres) ** 2).sum(2)
    return distance.argmin(1), distance


def first_centres(profiles: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """Up to ``k`` different profiles, drawn one after another by their squared distance to those drawn before."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(profiles)))]
    while len(chosen) < k:
        weight = nearest(profiles, profiles[chosen])[1].min(1)
        if not weight.any():
            break
        chosen.append(int(rng.choice(len(profiles), p=weight / weight.sum())))
    return profiles[chosen]


def settled(profiles: np.ndarray, centres: np.ndarray, rounds: int = 100) -> np.ndarray:
    """``centres`` moved to the means of their ``profiles`` until no profile changes segment.

    Rounds over all raters that start from there are few.
    """
    own = None
    for _ in range(rounds):
        before, own = own, nearest(profiles, centres)[0]
        if before is not None and (own == before).all():
            break
        centres = np.array([profiles[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def _round(profiles: DataFrame, place: dict[str, int], old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Raters and mean profile of each segment by the ``new`` centres, and how many raters had another by the ``old`` ones."""
    k, genres = len(new), len(place)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, moved = np.zeros((k, genres + 1)), 0
        for batch in batches:
            for _, matrix in _dense(batch, place):
                own = nearest(matrix, new)[0]
                moved += int((own != nearest(matrix, old)[0]).sum())
                np.add.at(total, own, np.column_stack([matrix, np.ones(len(matrix))]))
        cell, value = np.arange(total.size + 1), np.append(total.ravel(), moved)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(value)], names=["cell", "value"])

    found = np.zeros(k * (genres + 1) + 1)
    for cell, value in profiles.select("genres", "shares").mapInArrow(add, "cell long, value double").groupBy("cell").sum("value").collect():
        found[cell] = value
    table = found[:-1].reshape(k, genres + 1)
    raters = np.rint(table[:, -1]).astype(int)
    return raters, table[:, :-1] / np.maximum(raters, 1)[:, None], int(found[-1])


def _placed(profiles: DataFrame, place: dict[str, int], deal: np.ndarray, centres: np.ndarray) -> DataFrame:
    """``userId, segment, distance``: the segment by the centres in ``deal``, the distance to the same one in ``centres``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, matrix in _dense(batch, place):
                own = nearest(matrix, deal)[0]
                distance = np.sqrt(((matrix - centres[own]) ** 2).sum(1))
                ids = batch.column("userId").slice(start, len(matrix))
                yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.int32()), pa.array(distance)], names=["userId", "segment", "distance"])

    return profiles.mapInArrow(run, "userId long, segment int, distance double")


def _matrix(profiles: pa.Table, place: dict[str, int]) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(place))), *(m for batch in profiles.combine_chunks().to_batches() for _, m in _dense(batch, place))])


def _worst_placed(profiles: DataFrame, place: dict[str, int], deal: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different profiles that are farthest from the centre of their segment, if they aren't that centre."""
    far = _placed(profiles, place, deal, centres).where(F.col("distance") > 1e-9).join(profiles, "userId")
    ranked = far.groupBy("genres", "shares").agg(F.max("distance").alias("far")).orderBy(F.desc("far"), "genres", "shares")
    return _matrix(ranked.limit(n).select("genres", "shares").toArrow(), place)


def taste_segments(profiles: DataFrame, k: int = SEGMENTS) -> tuple[DataFrame, DataFrame]:
    """Segments of stored ``profiles``: a row for each rater, and a row for each segment with its centre and raters.

    Centres are the means of their raters. At most ``MOVING`` of all raters are
    nearer to another centre than to their own. No segment is empty if there are
    ``k`` different profiles. Genre names must fit the driver, as catalogues have
    a few dozen.
    """
    spark = profiles.sparkSession
    names = sorted(r[0] for r in profiles.select(F.explode("genres")).distinct().collect())
    place = {name: i for i, name in enumerate(names)}
    different = profiles.select("genres", "shares").distinct()
    seeds = different.orderBy(F.xxhash64("genres", "shares")).limit(SEED_PROFILES).toArrow()
    segment_type = "segment int, centre map<string, double>, raters long"
    if not len(seeds):
        return _placed(profiles, place, np.zeros((1, 0)), np.zeros((1, 0))), spark.createDataFrame([], segment_type)
    drawn = _matrix(seeds, place)
    deal = settled(drawn, first_centres(drawn, k))
    raters, centres, _ = _round(profiles, place, deal, deal)
    while True:
        if not raters.all():
            worst = _worst_placed(profiles, place, deal, centres, int((raters == 0).sum()))
            if not len(worst):  # fewer different profiles than segments, each its own centre
                deal, centres, raters = deal[raters > 0], centres[raters > 0], raters[raters > 0]
                continue
            deal = np.concatenate([centres[raters > 0], worst])
            raters, centres, _ = _round(profiles, place, deal, deal)
            continue
        next_raters, next_centres, moved = _round(profiles, place, deal, centres)
        if moved <= MOVING * raters.sum():
            break
        deal, raters, centres = centres, next_raters, next_centres
    summary = [(i, {g: float(c) for g, c in zip(names, centre) if c}, int(n)) for i, (centre, n) in enumerate(zip(centres, raters, strict=True))]
    return _placed(profiles, place, deal, centres), spark.createDataFrame(summary, segment_type)


def rater_taste_segments(movies: DataFrame, ratings: DataFrame, path: str) -> DataFrame:
    """``userId, segment, distance`` of every rater of a movie with genres; writes the segments to ``path``."""
    raters, summary = taste_segments(checkpointed(rater_profiles(movies, ratings)))
    summary.write.mode("overwrite").parquet(f"{path}/segments")
    return raters
