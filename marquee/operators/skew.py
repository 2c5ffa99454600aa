"""Joins that stay balanced when one key holds a large share of the rows.

Most reports join per-movie totals, which have one row per movie and cannot
be skewed. Reports that must keep individual ratings (per-user views,
samples) join the raw log to the catalogue instead, and there a single movie
may hold a third of all rows. Such keys are found from the per-movie totals
and salted: their rows on the large side spread over ``salts`` sub-keys by a
hash of the row, and their rows on the small side are repeated once per
sub-key. Every other key joins as usual.

The salt is a hash of the row's own values, not a random number, so a
retried task sends every row to the same place again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import run_dir

DEFAULT_SHARE = 0.01
SALT = "_salt"
CELL = "_cell"
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
#: Rows that one task sorts or adds up; larger tables are dealt to more tasks.
TASK_ROWS = 2_000_000


def heavy_keys(counts: DataFrame, key: str, count_col: str, share: float | None = None) -> list:
    """Keys holding at least ``share`` of the summed ``count_col``.

    By default that is 1%, or four average shuffle partitions where these are
    smaller. At most ``1 / share`` keys can qualify, so the list brought to the
    driver has a proven bound.
    """
    if share is None:
        share = min(DEFAULT_SHARE, 4 / shuffle_partitions(counts))
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = F.sum(count_col)
    heavy = counts.where(F.col(count_col) >= F.lit(share) * counts.agg(total).scalar())
    return [row[0] for row in heavy.select(key).collect()]


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with its about ``rows`` rows dealt by ``keys``, so that a task's share doesn't grow with the table.

    Up to ``TASK_ROWS`` for each shuffle partition, Spark may put small shares together.
    """
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > shuffle_partitions(df) else df.repartition(*keys)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    heavy: Sequence,
    salts: int,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``key`` with the ``heavy`` keys spread over ``salts`` tasks.

    ``how`` may be ``inner`` or ``left``; the large side is the left one.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if not heavy or salts <= 1:
        return big.join(small, key, how)
    big_salted = salt_large_side(big, key, heavy, salts)
    small_salted = salt_small_side(small, key, heavy, salts)
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)


def salt_large_side(big: DataFrame, key: str, heavy: Sequence, salts: int) -> DataFrame:
    """Add the salt column to the large side: a row hash for heavy keys, 0 otherwise."""
    if not heavy or salts <= 1:
        return big.withColumn(SALT, F.lit(0))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    return big.withColumn(
        SALT, F.when(F.col(key).isin(list(heavy)), F.pmod(row_hash, F.lit(salts)).cast("int")).otherwise(F.lit(0))
    )


def salt_small_side(small: DataFrame, key: str, heavy: Sequence, salts: int) -> DataFrame:
    """Repeat the small side's heavy-key rows once per salt; other rows get salt 0."""
    if not heavy or salts <= 1:
        return small.withColumn(SALT, F.lit(0))
    copies = F.when(F.col(key).isin(list(heavy)), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return small.withColumn(SALT, F.explode(copies))


@contextmanager
def stored_for_joins(big: DataFrame, key: str, heavy: Sequence, salts: int, partitions: int) -> Iterator[DataFrame]:
    """The large side salted and stored once as a table bucketed on ``(key, salt)``.

    Iterative jobs join the same large table with a new small table every
    round. Stored bucketed, the large side keeps its hash partitioning when
    read back, so each round's join on ``[key, "_salt"]`` with
    ``salt_small_side(...)`` shuffles only the small side. The table's files
    go to a new folder below the shared folder, which also cuts the lineage.
    The catalog forgets the table when the context ends, so checkpoint results first.
    """
    with _stored_bucketed(salt_large_side(big, key, heavy, salts), [key, SALT], partitions) as stored:
        yield stored


@contextmanager
def _stored_bucketed(df: DataFrame, keys: list[str], partitions: int) -> Iterator[DataFrame]:
    spark = df.sparkSession
    name = f"marquee_{keys[0].lower()}_{uuid.uuid4().hex}"
    (
        df.repartition(partitions, *keys)  # one task, and so one file, for each bucket
        .write.option("path", run_dir(spark, name))
        .bucketBy(partitions, *keys)
        .saveAsTable(name)
    )
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


class Cells:
    """Pairs of two kinds of ids, stored once in a square of cells for sums in both directions.

    Each kind is dealt to ``blocks`` blocks, and a cell holds the pairs of two
    blocks. A value for each id is sent to the cells of its block, and each cell
    returns at most one sum for an id. So a sum moves a few rows for each id, not
    one for each pair, and the pairs of a very frequent id are in many cells.
    """

    def __init__(self, stored: DataFrame, left: str, right: str, blocks: int, partitions: int):
        self.stored, self.left, self.right, self.blocks, self.partitions = stored, left, right, blocks, partitions

    def sums(self, values: DataFrame, key: str, value: str, name: str) -> DataFrame:
        """For each id of the other kind, the sum ``name`` of ``value`` over its pairs with the ids ``key``."""
        own, others = _block(key, self.blocks), F.sequence(F.lit(0), F.lit(self.blocks - 1))
        cells = F.transform(others, lambda x: own * self.blocks + x if key == self.left else x * self.blocks + own)
        sent = values.select(key, F.col(value).alias("_value"), F.explode(cells).alias(CELL)).repartition(self.partitions, CELL)
        other = self.right if key == self.left else self.left
        return self.stored.join(sent.hint("shuffle_hash"), [CELL, key]).groupBy(other).agg(F.sum("_value").alias(name))


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


@contextmanager
def stored_in_cells(pairs: DataFrame, left: str, right: str) -> Iterator[Cells]:
    """Store ``pairs`` of ``left`` and ``right`` ids as ``Cells``, about two for each core.

    The catalog forgets the table when the context ends, so checkpoint results first.
    """
    blocks = math.ceil(math.sqrt(2 * pairs.sparkSession.sparkContext.defaultParallelism))
    partitions = 4 * blocks * blocks  # few cells share a task
    cell = (_block(left, blocks) * blocks + _block(right, blocks)).alias(CELL)
    conf = pairs.sparkSession.conf
    before = conf.get(_ALL_KEYS)
    with _stored_bucketed(pairs.select(left, right, cell), [CELL], partitions) as stored:
        # Joins on the cell and an id then leave the pairs dealt by cell alone.
        conf.set(_ALL_KEYS, "false")
        try:
            yield Cells(stored, left, right, blocks, partitions)
        finally:
            conf.set(_ALL_KEYS, before)


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle width, the natural number of salts."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
