"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.skew import shuffle_partitions
from marquee.session import checkpointed


def with_earlier_totals(df: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """``df`` with ``earlierSum`` and ``earlierRows``: over the rows of the same ``group`` with a smaller ``order``.

    Rows are dealt by ranges of (group, order), so a large group spans many
    tasks, and rows of equal order stay together. Each task adds up its own
    share; what earlier tasks found is carried over. Only the first group of a
    task can have begun before it, so the carried table has one row a task at most.
    """
    ranged = checkpointed(df.repartitionByRange(shuffle_partitions(df), group, order).withColumn("_task", F.spark_partition_id()))
    shares = ranged.groupBy("_task", group).agg(F.sum(value).alias("sum"), F.count(F.lit(1)).alias("rows"))
    tasks_before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = shares.select("_task", group, F.sum("sum").over(tasks_before).alias("_sum"), F.sum("rows").over(tasks_before).alias("_rows"))
    own = Window.partitionBy("_task", group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    rows = ranged.withColumns({"earlierSum": F.sum(value).over(own), "earlierRows": F.count(F.lit(1)).over(own)})
    both = rows.join(F.broadcast(carried.where("_rows > 0")), ["_task", group], "left")
    zero = F.lit(0)
    return both.select(
        *df.columns,
        (F.coalesce("earlierSum", zero) + F.coalesce("_sum", zero)).alias("earlierSum"),
        (F.col("earlierRows") + F.coalesce("_rows", zero)).alias("earlierRows"),
    )
