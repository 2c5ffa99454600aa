"""Ranking within groups.

``best_per_group`` and ``top_k_per_group`` filter ``row_number()`` on a
constant bound, which Spark plans as a ``WindowGroupLimit`` on both sides of
the shuffle: each map task forwards at most ``k`` rows per group, so a group
with millions of candidates never reaches one task whole.

``rank_within`` numbers every row of a group, which a plain window would do
in one task per group. Instead the rows are range-partitioned on the group
and the order keys, so a large group spans several tasks in order; each task
numbers its own rows by position, and a small table of row counts per
(task, group) supplies the offset of every task within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpointed


def rank_within(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``name``: 1 to n within each partition, without gaps or ties.

    ``order`` must end in keys that make rows unique, so that the sorted
    order, and with it every rank, is the same on every run. The rows are
    range-partitioned once, sorted inside each task and checkpointed; a
    row's position in its task, less the position of its group's first row
    there, plus the rows of its group in earlier tasks, is its rank. Only
    the range exchange moves every row. Tasks hold contiguous key ranges, so
    the per-(task, group) table has about one row per group plus one per
    task, small enough to broadcast.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in partition] + list(order)
    # Range bounds come from a sample, so each row's task and position are
    # fixed once by a checkpoint before the two branches below read them.
    ranged = checkpointed(
        df.repartitionByRange(tasks, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    earlier = Window.partitionBy(*partition).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_task", *partition)
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_task",
            *partition,
            "_first",
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        )
    )
    on = F.col("l._task") == F.col("o._task")
    for c in partition:
        on = on & F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}"))
    rank = F.col("l._pos") - F.col("o._first") + F.col("o._offset") + 1
    return ranged.alias("l").join(offsets.alias("o"), on).select(
        *[F.col(f"l.{c}") for c in df.columns], rank.cast("int").alias(name)
    )


def top_k_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each partition, with their rank."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def best_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each partition."""
    return top_k_per_group(df, partition, order, 1, "_rank").drop("_rank")
