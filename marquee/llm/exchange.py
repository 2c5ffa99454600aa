"""Questions from blocks of documents about the whole collection, and their answers.

Documents are dealt into blocks by a hash of their id, or of their text if they have none. A block asks about
distinct 64-bit keys, such as hashes of windows. Ranges of keys form buckets; a
bucket sees what all blocks say about its keys and answers each block in the
order of its questions, so answers carry no keys. A key that a third of all
documents hold reaches its bucket once for each block, however often it occurs.

Keys and answers travel as packed arrays, one row for each block and bucket.
Larger blocks mean fewer rows; a block and its arrays must fit into a worker,
at about ten times the size of its text. So blocks are counted by documents and
by bytes, and a collection of long texts has more of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block holds at most about so many documents and bytes of text.
DOCUMENTS_PER_BLOCK, BYTES_PER_BLOCK = 2048, 1 << 24
_QUESTIONS = "bucket long, block long, round int, columns array<binary>"
_ANSWERS = "block long, round int, bucket long, answer binary"

#: Sorted distinct keys and further columns beside them.
Question = tuple[np.ndarray, ...]


def planes(values: np.ndarray) -> bytes:
    """The values as bytes, first the lowest byte of each, then the next; sorted or small values then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Blocks:
    """``docs`` (``key`` and ``text`` only) dealt into blocks, and the answers they have so far."""

    def __init__(self, docs: DataFrame, key: str, text: str, per_block: int = DOCUMENTS_PER_BLOCK):
        rows, size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
        self.count = max(rows // per_block, (size or 0) // BYTES_PER_BLOCK) + 1
        dealt = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
        self.docs = docs.select(F.pmod(dealt, F.lit(self.count)).alias("block"), F.col(key).alias("id"), F.col(text).alias("text"))
        self.buckets = max(self.count, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        self.rounds, self.replies, self.answers = 0, [], None

    def ask(
        self,
        question: Callable[..., Question],
        answer: Callable[..., np.ndarray],
        types: tuple[str | None, ...],
        reply: str = "u1",
    ) -> None:
        """Ask the next question; later questions and the result can use the answers.

        ``question(documents, *answers so far)`` returns keys with further
        columns; ``types`` are the numpy types in which they travel (a shorter
        key type keeps the low bits). A column of type None is a function that
        packs the rows from one number to another into bytes, and arrives as
        the list of what the blocks packed. ``answer(columns, block)`` gets those
        columns for one bucket, with the block of each row, and returns one
        number for each row, which travels as the numpy type ``reply``.
        """
        buckets, round_ = self.buckets, self.rounds

        def ask(block: int, documents: pa.Table, *answers: np.ndarray) -> pa.Table:
            columns = question(documents, *answers)
            edges = [0, *np.searchsorted(columns[0], [np.uint64(-(-(b << 64) // buckets)) for b in range(1, buckets)]), len(columns[0])]
            packed = [x if t is None else x.astype(t) for x, t in zip(columns, types, strict=True)]
            full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
            rows = [[x(edges[b], edges[b + 1]) if callable(x) else planes(x[edges[b] : edges[b + 1]]) for x in packed] for b in full]
            return pa.table(
                {
                    "bucket": pa.array(full, pa.int64()),
                    "block": pa.array([block] * len(full), pa.int64()),
                    "round": pa.array([round_] * len(full), pa.int32()),
                    "columns": pa.array(rows, pa.list_(pa.binary())),
                }
            )

        def settle(table: pa.Table) -> pa.Table:
            table = table.sort_by("block")
            parts = [[x if t is None else from_planes(x, t) for x, t in zip(row, types, strict=True)] for row in table["columns"].to_pylist()]
            sizes = [len(row[0]) for row in parts]
            block = np.repeat(np.arange(len(parts)), sizes)
            found = answer([list(x) if t is None else np.concatenate(x) for x, t in zip(zip(*parts, strict=True), types, strict=True)], block).astype(reply)
            answers = [planes(x) for x in np.split(found, np.cumsum(sizes)[:-1])]
            return pa.table([table["block"], table["round"], table["bucket"], pa.array(answers, pa.binary())], names=["block", "round", "bucket", "answer"])

        answers = self.map(ask, _QUESTIONS).groupBy("bucket").applyInArrow(settle, _ANSWERS)
        self.answers = answers if self.answers is None else self.answers.union(answers)
        self.rounds += 1
        self.replies.append(reply)

    def map(self, function: Callable[..., pa.Table], schema: object) -> DataFrame:
        """``function(block, documents, *answers)`` of each block; documents come in order of id, then text."""
        replies = tuple(self.replies)

        def ordered(table: pa.Table) -> pa.Table:
            return table.sort_by([("id", "ascending"), ("text", "ascending")]).select(["id", "text"])

        if self.answers is None:
            return self.docs.groupBy("block").applyInArrow(lambda key, docs: function(key[0].as_py(), ordered(docs)), schema)

        def both(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
            parts: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in replies]
            for row in answers.sort_by("bucket").select(["round", "answer"]).to_pylist():
                parts[row["round"]].append(from_planes(row["answer"], replies[row["round"]]))
            return function(key[0].as_py(), ordered(docs), *map(np.concatenate, parts))

        return self.docs.groupBy("block").cogroup(self.answers.groupBy("block")).applyInArrow(both, schema)
