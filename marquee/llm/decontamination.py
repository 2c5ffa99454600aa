"""Benchmark items inside long documents.

A short item shares few of a long document's shingles, so their MinHash values
rarely agree. Items are therefore divided by size. For each size class,
documents are cut into overlapping windows little longer than its items; an
item that a document holds then makes up much of one window, and few hashes
find it. Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from marquee.llm.textarrays import Words, mix, pieces, text_bytes
from marquee.session import read_table

SHINGLE = 5
#: An item contained to 0.75 makes up at least 0.23 of the best window, so 24 hashes miss it in 2 of 1,000 cases.
HASHES = 24
FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Most items that are looked up at once; more are taken in turns.
ITEMS_AT_ONCE = 50_000


class SizeClass:
    """MinHash values of the items that have between ``size`` / 2 and ``size`` shingles."""

    def __init__(self, size: int, items: list[int], sets: list[np.ndarray]):
        self.half, self.items = max(1, size // 2), np.array(items)
        self.values = [np.array([(sets[i] * a).min() for i in items]) for a in FACTORS]
        self.order = [np.argsort(v) for v in self.values]
        self.values = [v[o] for v, o in zip(self.values, self.order, strict=True)]

    def candidates(self, hashes: np.ndarray, document: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of document and item of which a window and the item share a MinHash value.

        A window is three neighbouring blocks of half the class size, so any
        run as long as an item lies whole in one window.
        """
        starts = np.flatnonzero(place % self.half == 0)
        owner = document[starts]
        alone = np.append(owner[1:] != owner[:-1], True)
        for a, values, order in zip(FACTORS, self.values, self.order, strict=True):
            least = np.minimum.reduceat(hashes * a, starts)
            for _ in range(2):
                least = np.where(alone, least, np.minimum(least, np.append(least[1:], least[-1:])))
            at = np.searchsorted(values, least)
            for window in np.flatnonzero(values[np.minimum(at, len(values) - 1)] == least):
                value = least[window]
                for i in range(at[window], len(values)):
                    if values[i] != value:
                        break
                    yield int(owner[window]), int(self.items[order[i]])


class ItemIndex:
    """Items by size class. Items under five words have no shingle and match nothing."""

    def __init__(self, ids: list[int], texts: list[str | None], least: float):
        words = Words(*text_bytes(pa.array(texts, pa.string())), lower=True)
        start, hashes = words.windows(SHINGLE)
        at = np.searchsorted(start, words.first)
        self.ids, self.least = ids, least
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
        classes: dict[int, list[int]] = {}
        for i, found in enumerate(self.sets):
            if len(found):
                classes.setdefault(1 << int(len(found) - 1).bit_length(), []).append(i)
        self.classes = [SizeClass(size, items, self.sets) for size, items in sorted(classes.items())]

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Document number, item id and containment of each item that a text holds."""
        words = Words(*text_bytes(texts), lower=True)
        start, hashes = words.windows(SHINGLE)
        if not len(start):
            return []
        document, at = words.document()[start], np.searchsorted(start, words.first)
        place = np.arange(len(start)) - at[document]
        pairs = {pair for c in self.classes for pair in c.candidates(hashes, document, place)}
        out = []
        for d, i in sorted(pairs):
            share = np.isin(self.sets[i], hashes[at[d] : at[d + 1]]).mean()
            if share >= self.least:
                out.append((d, self.ids[i], float(share)))
        return out


def item_indexes(items: DataFrame, key: str, text: str, least: float) -> Iterator[Broadcast]:
    """Indexes over all items, each over a share of bounded size, ready for the executors."""
    spark = items.sparkSession
    turns = items.count() // ITEMS_AT_ONCE * 2 + 1
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64(key, text), F.lit(turns)) == turn).select(key, text).collect()
        yield spark.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], least))


def contained_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", least: float = 0.75
) -> DataFrame:
    """Every pair of an item and a row of ``docs`` that holds at least ``least`` of its five-word shingles.

    Returns ``key``, ``item`` and ``containment``. Words are compared with A-Z
    in lower case. Null and empty texts on either side match nothing; repeated
    rows are reported once each.
    """
    schema = StructType([docs.schema[key], items.schema[item], StructField("containment", DoubleType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item, text, least):

        def run(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, text):
                    rows = index.value.matches(piece.column(text))
                    ids = piece.column(key).take(pa.array([r[0] for r in rows], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([r[1] for r in rows]).cast(pa.int64() if isinstance(schema[1].dataType, LongType) else pa.string()), pa.array([r[2] for r in rows], pa.float64())],
                        names=schema.names,
                    )

        found = found.union(docs.select(key, text).mapInArrow(run, schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", least: float = 0.75) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, with their own columns."""
    for index in item_indexes(items, item, text, least):

        def run(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch, text):
                    keep = np.ones(len(piece), bool)
                    keep[[d for d, *_ in index.value.matches(piece.column(text))]] = False
                    yield piece.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with its containment."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
