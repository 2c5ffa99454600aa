"""Words, lines and windows of whole Arrow text columns as numpy arrays.

Every function works on the bytes of many documents at once. Words and windows
are known by 64-bit polynomial hashes, which depend on their bytes alone, so
equal ones agree on every executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Byte values with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 1 << 12


def _run(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN, _DOWN_FAR = _run(_BASE, _STEP), _run(pow(_BASE, -1, 2**64), _STEP), _run(pow(_BASE, -_STEP, 2**64), 1 << 20)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Hashed:
    """Prefix sums over a sequence that give the hash of any of its slices."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.zeros(n + 1, np.uint64)
        terms = np.multiply.outer(_run(pow(_BASE, _STEP, 2**64), n // _STEP + 1), _UP).ravel()[:n]
        terms *= values
        np.cumsum(terms, out=self.sums[1:])

    def rolling(self, start: int, end: int, size: int) -> np.ndarray:
        """Order-free numbers of all slices of ``size`` values between two places, cheaper than ``slices``."""
        n = end - start - size + 1
        down = np.multiply.outer(_DOWN_FAR[start // _STEP : (start + n) // _STEP + 1], _DOWN).ravel()[start % _STEP :][:n]
        found = (self.sums[start + size : end + 1] - self.sums[start : end - size + 1]) * down
        return (found ^ (found >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * (_DOWN[start % _STEP] * _DOWN_FAR[start // _STEP]))


def byte_values(data: np.ndarray) -> np.ndarray:
    """Bytes as the random numbers that hashes are made of."""
    return _BYTE[data]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text starts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch | pa.Table, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split a batch between documents into slices of about ``limit`` bytes of text; a longer text stays whole."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)) if len(batch) else []
    start = 0
    while start < len(batch):
        done = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, done + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(docs: DataFrame, text: str, columns: str, measure: Callable[[pa.Array], Sequence]) -> DataFrame:
    """``docs`` with new ``columns`` (as DDL) that ``measure`` finds for an array of texts.

    Input columns named like a new one are replaced.
    """
    new = StructType.fromDDL(columns)
    own = docs.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in measure(piece.column(text))]
                yield pa.RecordBatch.from_arrays([*piece.columns, *found], names=[*piece.schema.names, *new.names])

    return own.mapInArrow(run, StructType(own.schema.fields + new.fields))


class Words:
    """The words of many documents: byte positions, hashes and the document of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = (LOWER[data] if lower else data), offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SPACE[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        starts[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        #: Number of the first word of each document, and the number of all words.
        self.first = np.searchsorted(self.start, offsets)
        self.bytes = Hashed(_BYTE[self.data])
        self.hash = self.bytes.slices(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all runs of ``size`` words that lie in one document."""
        last = np.repeat(self.first[1:], self.counts) - size
        start = np.flatnonzero(np.arange(len(self)) <= last)
        return start, Hashed(self.hash).slices(start, start + size)


def sums_by(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``places``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[places[1:]] - total[places[:-1]]


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the runs."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    change -= np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out
