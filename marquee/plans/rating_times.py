"""When movies are rated: quartiles of rating times, kept current by stored sketches.

Each delivery leaves one small sketch for each movie. Quartiles over any set of
deliveries come from merging their sketches, without reading a rating again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUARTILES = {"firstQuartile": 0.25, "median": 0.5, "lastQuartile": 0.75}


def store_rating_times(arrivals: DataFrame, path: str) -> None:
    """Add the sketches of all deliveries in ``arrivals`` (``delivery, movieId, timestamp``) to ``path``.

    Nothing stored is changed. If a delivery is stored again, its newest
    sketches count, so a corrected delivery or a repeated run adds no rating
    twice. Ratings without a movie or a time are left out.
    """
    timed = arrivals.where("movieId IS NOT NULL AND timestamp IS NOT NULL AND delivery IS NOT NULL")
    sketches = timed.groupBy("delivery", "movieId").agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("timestamp").alias("sketch"))
    sketches.withColumn("stored", F.lit(time.time_ns())).write.mode("append").partitionBy("delivery", "stored").parquet(path)


def rating_time_quartiles(spark: SparkSession, path: str, last: int | None = None) -> DataFrame:
    """``movieId, ratingCount`` and the quartiles of its rating times, over deliveries up to ``last`` (default: all).

    Quartiles are times in the data, within 2% of the movie's ratings of the
    exact rank; movies with few ratings get exact ones.
    """
    stored = spark.read.schema("movieId long, n long, sketch binary, delivery long, stored long").parquet(path)
    if last is not None:
        stored = stored.where(F.col("delivery") <= last)
    newest = stored.groupBy("delivery").agg(F.max("stored").alias("stored"))
    merged = stored.join(newest, ["delivery", "stored"]).groupBy("movieId").agg(F.sum("n").alias("ratingCount"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quartiles = [F.timestamp_seconds(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).alias(name) for name, q in QUARTILES.items()]
    return merged.select("movieId", "ratingCount", *quartiles)
