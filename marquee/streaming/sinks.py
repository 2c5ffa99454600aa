"""Exactly-once file sinks for ``foreachBatch``.

Every micro-batch is written to its own folder ``batch=<id>`` with
overwrite. After a failure Spark replays the unfinished batch with the same
id and the same rows (the offsets are in the checkpoint), so the replay
replaces the partial output instead of adding to it. Readers see the union
of all batches, the sums over all batches, or for aggregations emitted in
update mode, the newest row of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch"


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows to ``path/batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows written by ``write_batch``, without the batch column.

    An empty DataFrame when no batch has been written yet.
    """
    schema = _as_struct(spark, schema)
    try:
        df = spark.read.schema(_with_batch(schema)).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.drop(BATCH)


def _as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    return spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH, LongType())])


def read_latest(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key among batches written in update mode.

    ``max`` over a ``(batch, row)`` struct picks it per key in one
    partially aggregated ``groupBy``.
    """
    schema = _as_struct(spark, schema)
    try:
        rows = spark.read.schema(_with_batch(schema)).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def read_sums(spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str]) -> DataFrame:
    """Totals of every key over all batches, each of which holds its own totals."""
    schema = _as_struct(spark, schema)
    sums = [F.sum(f.name).alias(f.name) for f in schema.fields if f.name not in keys]
    return read_batches(spark, path, schema).groupBy(*keys).agg(*sums)


def run_to_end(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``handle``, then stop.

    Progress is kept in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
