"""Fingerprints of texts made of their least probable byte windows.

The entropy of a byte window says how varied its bytes are. Windows whose
entropy is rare in the collection tell texts apart, so they rank first. In every
neighbourhood of windows the first in rank gets a vote; windows with enough
votes are features. A fingerprint is a chain of Bloom filters, each filled with
the next features of the text, and two fingerprints are as alike as the bits
that their filters share beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marquee.llm.textarrays import Hashed, byte_values, pieces, text_bytes

#: Bytes in a window, windows in a neighbourhood and votes that make a feature.
WINDOW, NEIGHBOURS, VOTES = 16, 32, 8
#: Texts with fewer bytes have too few windows to choose from; every window of the smaller size is a feature of theirs.
SHORT, SMALL = 48, 6
#: Entropy levels; windows below the first quarter are too plain to tell texts apart.
LEVELS = 256
PLAIN = LEVELS // 4
#: Bits of a filter, bits that a feature sets and features in a full filter.
BITS, HASHES, FULL = 2048, 5, 128

_COUNTS = np.arange(1, WINDOW + 1)
#: What one more equal byte adds to the sum of c * log2(c) over the counts of a window, in units of 2**-20.
_GAIN = np.diff(np.append(0, np.rint(_COUNTS * np.log2(_COUNTS) * 2**20))).astype(np.int64)
#: Turns entropy in these units into a level, in units of 2**-32.
_SCALE = (LEVELS << 32) // (int(_GAIN.sum()) + 1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of every window of ``WINDOW`` bytes, from 0 for equal bytes to the last for distinct ones."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for back in range(1, WINDOW):
        same = (data[back:] == data[:-back]).view(np.uint8)
        before[back:] += same
        after[:-back] += same
    entered = np.cumsum(_GAIN[before])
    entered[WINDOW:] -= np.cumsum(_GAIN[after])[:-WINDOW]
    return (int(_GAIN.sum()) - entered[WINDOW - 1 :]) * _SCALE >> 32


def _windows(offsets: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Where windows of ``size`` bytes start that lie in one text."""
    inside = np.ones(int(offsets[-1]), bool)
    for back in range(1, size):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[np.diff(offsets) > 0]] = False
    return np.flatnonzero(inside)


def level_ranks(docs: DataFrame, text: str = "text") -> list[int]:
    """Rank of each entropy level by how few windows of all texts have it, the rarest first; plain levels come last.

    Each task sends one count for each level.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                data, offsets = text_bytes(piece.column(text))
                found += np.bincount(entropy_levels(data)[_windows(offsets)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(found)], names=["level", "n"])

    rows = docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").sum("n").collect()
    counts = dict(map(tuple, rows))
    order = sorted(range(LEVELS), key=lambda x: (x < PLAIN, counts.get(x, 0), x))
    return np.argsort(order).tolist()


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that are features, and the text of each."""
    start = _windows(offsets)
    if not len(start):
        return start, start
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[start]
    # Texts stand apart by a neighbourhood, so that those at an edge are smaller and none holds two texts.
    place = start + owner * NEIGHBOURS + NEIGHBOURS
    size = int(place[-1]) + NEIGHBOURS + 1
    kind = np.uint32 if size * (LEVELS + 1) < 2**32 else np.uint64
    nothing = np.iinfo(kind).max
    least = np.full(size, nothing)
    least[place] = (ranks.astype(kind) * kind(size))[entropy_levels(data)[start]] + place.astype(kind)
    width = 1
    while width < NEIGHBOURS:
        step = min(width, NEIGHBOURS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # A window is first in rank in neighbourhoods that follow each other.
    edge = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    votes = np.diff(np.append(edge, len(least)))
    won = np.zeros(size, bool)
    won[least[edge[(votes >= VOTES) & (least[edge] < nothing)]] % kind(size)] = True
    chosen = won[place]
    return start[chosen], owner[chosen]


def fingerprints(texts: pa.Array, ranks: Sequence[int]) -> list[str]:
    """Fingerprint of each text: its filters as base64, joined by commas; empty for an empty or null text."""
    data, offsets = text_bytes(texts)
    n, sizes = len(offsets) - 1, np.diff(offsets)
    start, owner = _features(data, offsets, np.asarray(ranks))
    long = sizes[owner] >= SHORT
    start, owner = start[long], owner[long]
    hashed = Hashed(byte_values(data))
    few = np.flatnonzero((sizes > 0) & (sizes < SHORT))
    each = np.maximum(1, sizes[few] - SMALL + 1)
    begin = np.repeat(offsets[few] - (np.cumsum(each) - each), each) + np.arange(each.sum())
    owner = np.concatenate([owner, np.repeat(few, each)])
    end = np.minimum(begin + SMALL, offsets[owner[len(start) :] + 1])
    feature = np.concatenate([hashed.slices(start, start + WINDOW), hashed.slices(begin, end)])
    # Of equal features in a text only the first counts.
    first = np.lexsort((feature, owner))
    new = np.append(True, (np.diff(owner[first]) != 0) | (np.diff(feature[first]) != 0))[: len(first)]
    chosen = np.sort(first[new])
    chosen = chosen[np.argsort(owner[chosen], kind="stable")]
    owner, feature = owner[chosen], feature[chosen]

    count = np.bincount(owner, minlength=n)
    filters = -(-count // FULL)
    begin = np.cumsum(filters) - filters
    link = begin[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) // FULL
    bits = np.zeros((int(filters.sum()), BITS), bool)
    for i in range(HASHES):
        bits[link, feature >> np.uint64(11 * i) & np.uint64(BITS - 1)] = True
    packed = [base64.b64encode(x).decode() for x in np.packbits(bits, axis=1)]
    return [",".join(packed[b : b + f]) for b, f in zip(begin.tolist(), filters.tolist(), strict=True)]


def _bits(fingerprint: str) -> np.ndarray:
    data = b"".join(map(base64.b64decode, fingerprint.split(",")))
    return np.unpackbits(np.frombuffer(data, np.uint8)).reshape(-1, BITS).astype(np.float32)


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 (no more shared bits than by chance) to 1.

    Each filter of the shorter chain counts with the filter of the other that it
    is most alike. Equal fingerprints are fully alike, an empty one is alike to no other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((_bits(a), _bits(b)), key=len)
    best = np.zeros(len(few), np.float32)
    own, other = few.sum(1)[:, None], many.sum(1)
    for at in range(0, len(many), 1024):
        set_ = other[at : at + 1024]
        chance, most = own * set_ / BITS, np.minimum(own, set_)
        found = (few @ many[at : at + 1024].T - chance) / (most - chance)
        best = np.maximum(best, found.max(1))
    return float(np.average(best, weights=own[:, 0]))


def compare_fingerprints(rows: DataFrame, ranks: Sequence[int], text: str = "text", others: Sequence[str] = ("other",)) -> DataFrame:
    """``rows`` with the fingerprint of ``text`` and of each text in ``others``, and how alike the first is to the others.

    New columns are ``fingerprint``, and ``<name>_fingerprint`` and ``near_<name>``
    for each other text; they replace input columns of that name, and the texts
    themselves are left out. Rows are independent, and no data is shuffled.
    """
    new = [StructField("fingerprint", StringType())]
    for name in others:
        new += [StructField(f"{name}_fingerprint", StringType()), StructField(f"near_{name}", DoubleType())]
    texts = [text, *others]
    own = rows.drop(*({x.name for x in new} - set(texts)))
    kept = [x for x in own.schema.fields if x.name not in texts]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                # Texts that several rows or columns hold are looked at once.
                every = pa.concat_arrays([piece.column(x).cast(pa.large_string()) for x in texts]).dictionary_encode("encode")
                known = fingerprints(every.dictionary, ranks)
                each = [known[i] for i in every.indices.to_pylist()]
                first, *more = (each[i : i + len(piece)] for i in range(0, len(each), len(piece)))
                found = [first]
                for second in more:
                    found += [second, [likeness(a, b) for a, b in zip(first, second, strict=True)]]
                columns = [piece.column(x.name) for x in kept] + [pa.array(x, t) for x, t in zip(found, [pa.string(), *[pa.string(), pa.float64()] * len(others)], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[x.name for x in kept + new])

    return own.mapInArrow(compare, StructType(kept + new))
