"""How quality filters of a text collection interact, whatever order they run in.

Each document gets a mask of the filters it fails. Four of them look at one text
alone; the fifth asks whether a smaller id holds the same text. For that, texts
are dealt by ranges that adaptive prefixes cut, and each task inserts its texts
into a compressed trie with the smallest id at every end. Masks are then reduced
to counts, and all orders of the filters are worked out from these.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.text_tries import RadixTrie, range_starts
from marquee.llm.textarrays import Words, mix, pieces, sums_by, text_bytes
from marquee.session import read_table

#: Few words, few distinct words, many capitals, symbols, copy of a smaller id; filter i sets bit i of a mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))
_MASKED = "id long, part string, mask int, range int, text binary"


def text_masks(texts: pa.Array) -> np.ndarray:
    """Which of the first four filters each text fails."""
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    n, document = words.counts, words.document()
    _, first = np.unique(words.hash ^ mix(document.astype(np.uint64) + np.uint64(1))[: len(words)], return_index=True)
    distinct = np.bincount(document[first], minlength=len(n))
    chars = sums_by(offsets, (data & 0xC0) != 0x80)
    capitals = sums_by(offsets, (data >= 65) & (data <= 90))
    failed = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 2 * chars, sums_by(offsets, SYMBOLS[data]) > 0]
    return sum(x.astype(np.int32) << i for i, x in enumerate(failed))


def _first_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose text this batch holds under a smaller id too, and rows that need no further look."""
    known = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
    ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
    codes = batch.column("text").dictionary_encode().indices.to_numpy(zero_copy_only=False)
    least = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(least, codes[known], ids[known])
    copy = known & (ids > least[codes])
    return copy, copy | ~known


def failed_filters(docs: DataFrame, key: str, text: str, part: str) -> DataFrame:
    """``id``, ``part`` and ``mask`` of every document, the last with all five filters.

    Copies within an Arrow batch are settled there, and only the smallest id
    sends its text on, so a text that a third of all documents hold reaches its
    task once for each batch. That task keeps one copy of each text in memory.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    starts = range_starts(own, "text", ranges)

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            copies, settled = _first_ids(whole)
            at = 0
            for batch in pieces(whole, "text"):
                copy, done = copies[at : at + len(batch)], settled[at : at + len(batch)]
                at += len(batch)
                mask = text_masks(batch.column("text")) | np.where(copy, COPY, 0)
                texts = [None if d else x for x, d in zip(batch.column("text").cast(pa.binary()).to_pylist(), done, strict=True)]
                # Settled rows carry no text; they are spread by their place.
                dealt = [i % ranges if x is None else bisect_right(starts, x) for i, x in enumerate(texts)]
                columns = [batch.column("id"), batch.column("part"), pa.array(mask, pa.int32()), pa.array(dealt, pa.int32()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "mask", "range", "text"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, rows = RadixTrie(), []
        for batch in batches:
            pairs = zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            ends = np.array([-1 if x is None else trie.insert(x, i) for i, x in pairs], np.int64)
            rows.append((batch.select(["id", "part", "mask"]), ends))
        for batch, ends in rows:
            copy = [e >= 0 and i > trie.least[e] for i, e in zip(batch.column("id").to_pylist(), ends.tolist(), strict=True)]
            mask = batch.column("mask").to_numpy() | np.where(copy, COPY, 0).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("part"), pa.array(mask, pa.int32())], names=["id", "part", "mask"])

    return own.mapInArrow(masked, _MASKED).repartition("range").mapInArrow(compared, "id long, part string, mask int")


def _bits(letters: Column) -> Column:
    """The mask of the filters named in ``letters``."""
    return sum((F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))


def filter_interactions(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What every filter removes at every step of every order, for each part of the collection.

    Returns for each ``part``, ``filter_order`` and ``step`` how many documents
    are ``kept`` after the step, ``removed`` in it, ``redundant`` (they fail the
    filter too, but were removed before), fail this filter only
    (``unique_fails``), are removed here and labelled good or toxic (``good_lost``,
    ``toxic_lost``), and ``shapley``: what the filter removes, summed over all orders.

    A null text is empty and a null part is ``""``. A document without an id
    has no label and is no copy of another; rows that repeat an id are no copies
    of each other. No documents give no rows. Extra columns are ignored.
    """
    marks = labels.groupBy(F.col(key).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = failed_filters(docs, key, text, part).join(marks, "id", "left")
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = F.array(*(F.lit("".join(x)) for x in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("own", _bits(F.substr("filter_order", F.col("step"), F.lit(1))))
    steps = steps.withColumn("before", _bits(F.substr("filter_order", F.lit(1), F.col("step") - 1)))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) != 0, F.col("mask").bitwiseAND(F.col("before")) != 0
    # Of the filters that a document fails, each comes first in the same number of orders.
    turns = (F.lit(factorial(len(FILTERS))) / F.bit_count("mask")).cast("long")

    def total(rows: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(rows, value if isinstance(value, Column) else F.col(value)).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, F.col("n") * turns).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Filter interactions over all documents, by source."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
