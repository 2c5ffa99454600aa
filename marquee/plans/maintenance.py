"""Keeping stored tables current: catalogue upserts and per-movie totals merges.

Both write each new state as a complete Parquet table and never modify
files in place, so a job that dies half way leaves the previous state intact
and a rerun starts again from it.
"""

from __future__ import annotations

from calendar import timegm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marquee.operators.totals import TOTAL_COLUMNS, movie_totals
from marquee.plans.ingest import clean_lines_sql
from marquee.sources.catalogue import classify_catalogue_lines

CATALOGUE_COLUMNS = ("movieId", "title", "genres")


def delivered_catalogue(lines: DataFrame) -> DataFrame:
    """Per id of a delivery, the kept line with the largest ``line_id``.

    ``max`` over a ``(line_id, title, genres)`` struct picks it in one
    partially aggregated ``groupBy``.
    """
    kept = classify_catalogue_lines(lines.select("line_id", "value")).where(F.col("reason").isNull())
    latest = kept.groupBy("movieId").agg(F.max(F.struct("line_id", "title", "genres")).alias("d"))
    return latest.select(F.col("movieId").cast("bigint").alias("movieId"), "d.title", "d.genres")


def catalogue_upsert(movies: DataFrame, lines: DataFrame) -> DataFrame:
    """The catalogue after a delivery: delivered rows replace their ids, the rest stay.

    ``source`` tells ``delivery`` rows from unchanged ``catalogue`` rows.
    """
    delivered = delivered_catalogue(lines)
    kept = movies.select(*CATALOGUE_COLUMNS).join(delivered.select("movieId"), "movieId", "left_anti")
    return delivered.withColumn("source", F.lit("delivery")).unionByName(
        kept.withColumn("source", F.lit("catalogue"))
    )


CATALOGUE_UPSERT_SQL = f"""
WITH delivered AS (
    SELECT CAST(movieId AS BIGINT) AS movieId, title, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY line_id DESC) AS n
        FROM ({clean_lines_sql("line_id, ")})) WHERE n = 1)
SELECT movieId, title, genres, 'delivery' AS source FROM delivered
UNION ALL
SELECT movieId, title, genres, 'catalogue' AS source FROM movies
WHERE movieId NOT IN (SELECT movieId FROM delivered)
"""


def write_catalogue_upsert(movies: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged catalogue and the quarantine of rejected delivery lines.

    Returns the merged catalogue as read back from ``out_dir/catalogue``.
    """
    spark = movies.sparkSession
    out_dir = out_dir.rstrip("/")
    rejected = classify_catalogue_lines(lines.select("line_id", "value")).where(F.col("reason").isNotNull())
    rejected.select("line_id", "value", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    catalogue_upsert(movies, lines).write.mode("overwrite").parquet(f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue")


class MovieTotalsTable:
    """A stored per-movie totals table that batches of ratings are merged into.

    Layout below ``path``: ``v=<n>/`` holds version ``n`` of the totals, and
    the ledger ``merged/`` has one row per merged batch with the version it
    produced. Merging adds a batch's totals to the current ones by movie id
    (new ids are inserted) in a full outer join of two per-movie tables,
    writes the result as the next version, and only then appends the batch
    to the ledger. A batch already in the ledger is skipped, so replaying it
    changes nothing; a merge that died before its ledger row is simply
    redone, overwriting its unfinished version.
    """

    LEDGER_SCHEMA = "batch STRING, version INT"
    TOTALS_SCHEMA = "movieId BIGINT, ratingSum DOUBLE, ratedCount BIGINT, rowCount BIGINT"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ledger(self) -> list[tuple[str, int]]:
        """``(batch, version)`` of every merged batch; one row per batch."""
        try:
            rows = self.spark.read.schema(self.LEDGER_SCHEMA).parquet(f"{self.path}/merged").collect()
        except AnalysisException:
            return []
        return [(r["batch"], r["version"]) for r in rows]

    def merged_batches(self) -> set[str]:
        return {batch for batch, _ in self.ledger()}

    def current_version(self) -> int:
        return max((version for _, version in self.ledger()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The totals of ``version`` (default: the current one)."""
        version = self.current_version() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], self.TOTALS_SCHEMA)
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def merge(self, batch_id: str, ratings: DataFrame) -> bool:
        """Merge one batch of ratings; return False when it was merged before."""
        ledger = self.ledger()
        if batch_id in {batch for batch, _ in ledger}:
            return False
        current = max((version for _, version in ledger), default=0)
        batch = movie_totals(ratings).select(
            F.col("movieId").cast("bigint").alias("movieId"), *TOTAL_COLUMNS
        )
        merged = self.read(current).alias("o").join(batch.alias("b"), "movieId", "full_outer").select(
            "movieId", _add("ratingSum"), _add_counts("ratedCount"), _add_counts("rowCount")
        )
        version = current + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.spark.createDataFrame([(batch_id, version)], self.LEDGER_SCHEMA).write.mode("append").parquet(
            f"{self.path}/merged"
        )
        return True


def _add_counts(name: str):
    o, b = F.col(f"o.{name}"), F.col(f"b.{name}")
    return (F.coalesce(o, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(name)


def _add(name: str):
    """Sum of two nullable totals: NULL only when both are NULL."""
    o, b = F.col(f"o.{name}"), F.col(f"b.{name}")
    return F.when(o.isNull(), b).when(b.isNull(), o).otherwise(o + b).alias(name)


def utc_date(seconds: str):
    """The UTC calendar date of an epoch-seconds column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def _year_start(year: int) -> int:
    return timegm((year, 1, 1, 0, 0, 0))


def rating_batches(ratings: DataFrame, first_year: int = 2020) -> list[tuple[str, DataFrame]]:
    """Split the log by time into an initial load and one batch per calendar year.

    Rows before ``first_year`` (UTC) form ``initial``; each later year is its
    own batch, and rows without a time come last as ``untimed``. The list of
    years is read from the data (one small aggregate). Batches are ranges of
    times, which Parquet readers use to skip row groups.
    """
    time = F.col("timestamp")
    year = F.year(utc_date("timestamp"))
    later = ratings.where((time >= _year_start(first_year)) | time.isNull())
    found = {r[0] for r in later.select(year).distinct().collect()}
    batches = [("initial", ratings.where(time < _year_start(first_year)))] + [
        (str(y), ratings.where((time >= _year_start(y)) & (time < _year_start(y + 1)))) for y in sorted(found - {None})
    ]
    return batches + [("untimed", ratings.where(time.isNull()))] * (None in found)


def movie_totals_merge(ratings: DataFrame, path: str, replay: bool = True) -> DataFrame:
    """Build the totals table at ``path`` batch by batch; return the final totals.

    With ``replay``, the last batch is merged a second time to show that a
    repeated batch is a no-op.
    """
    table = MovieTotalsTable(ratings.sparkSession, path)
    batches = rating_batches(ratings)
    for batch_id, batch in batches:
        table.merge(batch_id, batch)
    if replay and batches:
        table.merge(*batches[-1])
    return table.read()
