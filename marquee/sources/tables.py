"""The four input tables of a deployment, read from one folder of Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.session import read_table


@dataclass(frozen=True)
class Tables:
    """Lazy readers for ``movies``, ``ratings``, ``movie_lines`` and ``rating_feed``.

    Each property starts a new scan, so Catalyst can prune columns and push
    filters into the Parquet reader for each use separately.
    """

    spark: SparkSession
    folder: str

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.folder, "movies")

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "ratings")

    @property
    def movie_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "movie_lines")

    @property
    def rating_feed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "rating_feed")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
