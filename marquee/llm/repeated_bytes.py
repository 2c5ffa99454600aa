"""Removal of long byte strings that the collection holds more than once.

Every string of ``window`` bytes has an anchor: the 64 bytes in it whose hash is
smallest. Equal strings have equal anchors, and neighbouring strings mostly
share one; the text that such neighbours cover is their context. Contexts that
recur as a whole are found by their hashes. Where only the anchor recurs, the
suffixes of the contexts that start at the anchor, and the reversed text before
it, are sorted: blocks of documents exchange front-coded sorted runs, and a
loser tree merges them. The common prefixes of both orders tell which strings
around the anchor are equal.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.exchange import Blocks
from marquee.llm.sorted_runs import merge, pack, unpack
from marquee.llm.textarrays import Hashed, byte_values, covered, mix, repeated, sums_by, text_bytes
from marquee.session import read_table

ANCHOR = 64
#: Low bits that hold a place, so that the first of equal anchors in a string counts.
_PLACE = np.uint64((1 << 28) - 1)
NONE, OPEN, COMPARED, WHOLE = range(4)
NOTHING = 2**32 - 1


class Contexts:
    """The strings of ``window`` bytes of many texts, grouped by their anchors.

    Strings that start from ``start`` to before ``end`` have the anchor at ``place``.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.data, self.offsets = text_bytes(texts)
        self.window = window
        hashed = Hashed(byte_values(self.data))
        starts, ends, places = ([np.zeros(0, np.int64)] for _ in range(3))
        for a, b in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            if b - a < window:
                continue
            least = hashed.rolling(a, b, ANCHOR) & ~_PLACE | np.arange(b - a - ANCHOR + 1, dtype=np.uint64) & _PLACE
            width, done = window - ANCHOR + 1, 1
            while done < width:
                step = min(done, width - done)
                least = np.minimum(least[:-step], least[step:])
                done += step
            first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            starts.append(first + a)
            ends.append(np.append(first[1:], len(least)) + a)
            place = (least[first] & _PLACE).astype(np.int64)
            places.append(a + place + (first - place + int(_PLACE)) // (int(_PLACE) + 1) * (int(_PLACE) + 1))
        self.start, self.end, self.place = map(np.concatenate, (starts, ends, places))
        self.anchor = mix(hashed.slices(self.place, self.place + ANCHOR))
        shift = mix((self.place - self.start).astype(np.uint64))
        self.context = hashed.slices(self.start, self.end + window - 1) ^ shift
        order = np.lexsort((self.context, self.anchor))
        new = np.append(True, (np.diff(self.anchor[order]) != 0) | (np.diff(self.context[order]) != 0))[: len(order)]
        #: One context of each kind, in order of anchor, and the kind of every context.
        self.kinds = order[new]
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.twice = np.bincount(self.kind, minlength=len(self.kinds)) > 1

    def runs(self, chosen: np.ndarray) -> tuple:
        """Columns to compare the ``chosen`` contexts: anchors, text before and after, and packed runs."""

        def packed(texts: list[bytes]) -> tuple:
            return lambda a, b: b"".join(x.tobytes() if isinstance(x, np.ndarray) else x for x in pack(texts[a:b]))

        data = self.data.tobytes()
        bounds = list(zip(self.start[chosen].tolist(), self.place[chosen].tolist(), (self.end[chosen] + self.window - 1).tolist(), strict=True))
        after = packed([data[p:e] for _, p, e in bounds])
        before = packed([data[s:p][::-1] for s, p, _ in bounds])
        most, least = self.place[chosen] - self.start[chosen], self.place[chosen] - self.end[chosen] + 1
        return self.anchor[chosen], most, least, after, before


def _recurring(columns: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    """What becomes of each context: its anchor is unique (NONE), its strings must be
    compared (OPEN), or it recurs as a whole (WHOLE); one of its copies is then COMPARED with others."""
    anchor, context, twice = columns
    order = np.lexsort((context, anchor))
    a, c = anchor[order], context[order]
    copy = np.append(False, (a[1:] == a[:-1]) & (c[1:] == c[:-1]))
    begin = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
    kinds = np.repeat(np.add.reduceat((~copy).astype(np.int64), begin), np.diff(np.append(begin, len(a))))
    again = copy | np.append(copy[1:], False) | (twice[order] > 0)
    state = np.where(again, np.where(copy | (kinds == 1), WHOLE, COMPARED), np.where(kinds > 1, OPEN, NONE))
    out = np.empty(len(a), np.int64)
    out[order] = state
    return out


def _merged(packed: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every row among all runs, and the prefix that each rank shares with the one before."""
    orders = [np.frombuffer(x, np.int64, n) for x, n in zip(packed, sizes.tolist(), strict=True)]
    order, prefix = merge([unpack(x[8 * n :], n) for x, n in zip(packed, sizes.tolist(), strict=True)])
    rows = np.concatenate([o + at for o, at in zip(orders, np.cumsum(sizes) - sizes, strict=True)])[order]
    rank = np.empty(len(rows), np.int64)
    rank[rows] = np.arange(len(rows))
    return rank, prefix


def _equal_strings(window: int, columns: list, block: np.ndarray) -> np.ndarray:
    """For each context, how far before its anchor the first and the last string start that others hold too.

    A string that starts ``d`` bytes before the anchor is equal to another if
    they share ``d`` bytes before and ``window - d`` bytes after it. All these
    strings hold the anchor, so together they cover one run of bytes.
    """
    _, most, least, after, before = columns
    sizes = np.bincount(block)
    (rank, prefix), (back, suffix) = _merged(after, sizes), _merged(before, sizes)
    first, last = np.full(len(most), -1, np.int64), np.full(len(most), -1, np.int64)
    for d in range(int(most.max(initial=-1)), -1, -1):
        own = np.flatnonzero((least <= d) & (d <= most))
        same_after = np.cumsum(prefix < window - d)[rank[own]]
        same_before = np.cumsum(suffix < d)[back[own]]
        found = own[repeated((same_after * (len(most) + 1) + same_before).astype(np.uint64))]
        first[found] = np.maximum(first[found], d)
        last[found] = d
    return np.where(first < 0, NOTHING, first << 16 | np.maximum(last, 0))


def without_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 200) -> DataFrame:
    """Each document without the bytes of any ``window``-byte string that also starts elsewhere.

    Elsewhere means in any document, or at another place of the same one;
    overlapping strings count, and all are judged on the input. Returns ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept`` (the remaining
    UTF-8 bytes, which may cut a character) and its ``kept_sha256``. A null text
    is empty. Rows that repeat a key are documents of their own.
    """
    blocks = Blocks(docs, key, text)

    def contexts(table: pa.Table) -> tuple:
        found = Contexts(table["text"], window)
        return found.anchor[found.kinds], found.context[found.kinds], found.twice

    blocks.ask(contexts, _recurring, ("u8", "u8", "u1"))

    def runs(table: pa.Table, state: np.ndarray) -> tuple:
        found = Contexts(table["text"], window)
        return found.runs(found.kinds[(state == OPEN) | (state == COMPARED)])

    blocks.ask(runs, lambda columns, block: _equal_strings(window, columns, block), ("u8", "i4", "i4", None, None), "u4")

    schema = StructType([StructField(key, docs.schema[key].dataType), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    schema = schema.add("kept", "binary").add(StructField("kept_sha256", StringType()))

    def keep(_: int, table: pa.Table, state: np.ndarray, spans: np.ndarray) -> pa.Table:
        found = Contexts(table["text"], window)
        span = np.full(len(state), NOTHING, np.int64)
        span[(state == OPEN) | (state == COMPARED)] = spans
        state, span = state[found.kind], span[found.kind]
        whole, part = state >= COMPARED, (state == OPEN) & (span != NOTHING)
        begin = np.concatenate([found.start[whole], found.place[part] - (span[part] >> 16)])
        end = np.concatenate([found.end[whole] - 1, found.place[part] - (span[part] & 0xFFFF)]) + window
        gone = covered(begin, end - begin, len(found.data))
        opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
        edges = found.offsets[:-1][found.offsets[:-1] < len(gone)]
        opens[edges] = gone[edges]
        kept, left = [], found.data[~gone].tobytes()
        places = np.append(0, np.cumsum(~gone))[found.offsets].tolist()
        kept = [left[a:b] for a, b in zip(places, places[1:])]
        digests = [hashlib.sha256(x).hexdigest() for x in kept]
        counts = [np.diff(found.offsets), sums_by(found.offsets, gone), sums_by(found.offsets, opens)]
        return pa.table([table["id"], *counts, pa.array(kept, pa.binary()), digests], names=schema.names)

    return blocks.map(keep, schema)


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and digest of every document without its repeated strings."""
    return without_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")
