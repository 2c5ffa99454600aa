"""Removal of passages that an earlier document holds word for word.

Difference-cover anchors find them: only windows of 8 words at places whose
remainder modulo 13 lies in {0, 1, 3, 9} are compared. Any two places have a
common shift below 13 to such remainders, so two equal passages of 20 words
always share an anchor. The 20-word windows around shared anchors are then
compared in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.exchange import Blocks
from marquee.llm.textarrays import Words, covered, repeated, sums_by, text_bytes
from marquee.session import read_table

#: A perfect difference set: every remainder modulo 13 is a difference of two members.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the short windows at cover positions of each document."""
    start, hashes = words.windows(window - PERIOD + 1)
    place = start - np.repeat(words.first[:-1], words.counts)[start]
    chosen = np.isin(place % PERIOD, COVER)
    return start[chosen], hashes[chosen]


def _candidates(words: Words, window: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the full windows that hold an anchor which occurs elsewhere."""
    start, hashes = _anchors(words, window)
    keys, which = np.unique(hashes, return_inverse=True)
    start = start[(shared[which] > 0) | repeated(hashes)]
    near = covered(np.maximum(start - PERIOD + 1, 0), np.minimum(start, PERIOD - 1) + 1, len(words))
    start, hashes = words.windows(window)
    return start[near[start]], hashes[near[start]]


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Each document without the words of any ``window``-word run that also starts earlier.

    Earlier means in a document of smaller ``key``, or before it in the same
    one; runs are judged on the input. ``key`` is a whole number. Returns
    ``key``, ``n_words``, ``n_removed``, ``kept`` (the remaining words joined by
    one space) and its ``kept_sha256``. Null and empty texts have no words. Rows
    that repeat a key count in order of their text.
    """
    blocks = Blocks(docs, key, text)

    def anchors(table: pa.Table) -> tuple[np.ndarray]:
        return (np.unique(_anchors(Words(*text_bytes(table["text"])), window)[1]),)

    blocks.ask(anchors, lambda columns, block: repeated(columns[0]), ("u4",))

    def windows(table: pa.Table, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = Words(*text_bytes(table["text"]))
        start, hashes = _candidates(words, window, shared)
        keys, first = np.unique(hashes, return_index=True)
        ids = table["id"].fill_null(-(2**63)).to_numpy()
        return keys, ids[words.document()[start[first]]]

    def is_first(columns: list[np.ndarray], block: np.ndarray) -> np.ndarray:
        hashes, ids = columns
        order = np.lexsort((ids, hashes))
        out = np.ones(len(order), bool)
        out[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
        return out

    blocks.ask(windows, is_first, ("u8", "i8"))

    schema = StructType(
        [
            StructField(key, docs.schema[key].dataType),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("kept", StringType()),
            StructField("kept_sha256", StringType()),
        ]
    )

    def keep(_: int, table: pa.Table, shared: np.ndarray, earliest: np.ndarray) -> pa.Table:
        words = Words(*text_bytes(table["text"]))
        start, hashes = _candidates(words, window, shared)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        again = earliest[which] == 0
        again |= first[which] != np.arange(len(which))
        removed = covered(start[again], window, len(words))
        counts, lost = words.counts, sums_by(words.first, removed)
        kept = []
        for i, x in enumerate(table["text"].to_pylist()):
            own = (x or "").encode().split()
            if lost[i]:
                own = [w for w, gone in zip(own, removed[words.first[i] : words.first[i + 1]].tolist(), strict=True) if not gone]
            kept.append(b" ".join(own))
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        return pa.table([table["id"], counts, lost, pa.array(kept, pa.binary()).cast(pa.string()), digests], names=schema.names)

    return blocks.map(keep, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document without its repeated passages."""
    return repeated_passages(read_table(spark, folder, "documents")).drop("kept")
