"""Quality rules on repeated text inside a document.

A suffix array over the words of each document and its longest common prefixes
give the maximal repeated substrings. Their spans are joined, and a document is
dropped if they cover too much of it or if one repeat is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.textarrays import Hashed, Words, add_columns, covered, mix, repeated, sums_by, text_bytes
from marquee.session import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered long, longest_repeat long, base_failed boolean, kept boolean"
)


def _suffixes(symbols: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Suffix array of many documents at once: start places in order of document, then text."""
    _, rank = np.unique(symbols, return_inverse=True)
    _, rank = np.unique(document * (len(symbols) + 1) + rank, return_inverse=True)
    last, width, n = np.searchsorted(document, document, "right"), 1, len(symbols)
    place = np.arange(n)
    while rank.max(initial=0) < n - 1:
        after = place + width
        follow = np.where(after < last, rank[np.minimum(after, n - 1)] + 1, 0)
        _, rank = np.unique(rank * (n + 1) + follow, return_inverse=True)
        width *= 2
    return np.argsort(rank)


def longest_repeats(symbols: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run from there that its document holds twice.

    ``document`` is sorted. Neighbours in the suffix array share the longest
    prefixes; their common length is found by bisection over slice hashes.
    """
    out = np.zeros(len(symbols), np.int64)
    if len(symbols) < 2:
        return out
    order = _suffixes(symbols, document)
    a, b = order[:-1], order[1:]
    last = np.searchsorted(document, document, "right")
    hashed = Hashed(symbols)
    low = np.zeros(len(a), np.int64)
    high = np.where(document[a] == document[b], np.minimum(last[a] - a, last[b] - b), 0)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashed.slices(a, a + middle) == hashed.slices(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    np.maximum.at(out, a, low)
    np.maximum.at(out, b, low)
    return out


def _measure(texts: pa.Array, shortest: int, max_covered: float, max_repeat: float) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    words = Words(data, offsets)
    n, document = words.counts, words.document()
    salt = mix(document.astype(np.uint64) + np.uint64(1))

    in_word = covered(words.start, words.end - words.start, len(data))
    chars = sums_by(offsets, in_word & ((data & 0xC0) != 0x80))
    symbols = sums_by(offsets, SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    end = np.append(begin, len(data))[1:]
    end = end - (data[end - 1] == 10)
    first = np.searchsorted(words.start, begin)
    full = np.searchsorted(words.start, end) > first
    begin, end, first = begin[full], end[full], first[full]
    lines = words.bytes.slices(begin, end) ^ salt[first]
    _, where = np.unique(lines, return_index=True)
    owner = document[first]
    dup_lines = np.bincount(owner, minlength=len(n)) - np.bincount(owner[where], minlength=len(n))

    start, hashes = words.windows(3)
    twice = repeated(hashes ^ salt[start])
    repeats = sums_by(words.first, covered(start[twice], 3, len(words)))

    start, hashes = words.windows(shortest)
    again = np.zeros(len(n), bool)
    again[document[start[repeated(hashes ^ salt[start])]]] = True
    chosen = np.flatnonzero(again[document])
    length = np.zeros(len(words), np.int64)
    length[chosen] = longest_repeats(words.hash[chosen], document[chosen])
    length[length < shortest] = 0
    starts = np.flatnonzero(length)
    inside = sums_by(words.first, covered(starts, length[starts], len(words)))
    longest = np.zeros(len(n), np.int64)
    np.maximum.at(longest, document[starts], length[starts])

    failed = (n < 50) | (100 * repeats > 50 * n)
    kept = ~failed & (inside <= max_covered * n) & (longest <= max_repeat * n)
    return [n, chars, symbols, dup_lines, repeats, inside, longest, failed, kept]


def repetition_measures(
    docs: DataFrame, text: str = "text", shortest: int = 10, max_covered: float = 0.5, max_repeat: float = 0.3
) -> DataFrame:
    """``docs`` with word, symbol, line and repetition measures and the verdict ``kept``.

    ``n_covered`` counts the words inside any run of at least ``shortest``
    words that the document holds more than once, ``longest_repeat`` is the
    longest such run. A document is kept if it has 50 words or more, at most
    half of them in repeated three-word windows, at most ``max_covered`` of
    them in repeated runs, and no run longer than ``max_repeat`` of it.

    A null text counts as empty and is not kept. Input columns named like a
    measure are replaced. Documents are independent, so repeated rows get
    equal results, and no data is shuffled.
    """
    return add_columns(docs, text, MEASURES, lambda texts: _measure(texts, shortest, max_covered, max_repeat))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return repetition_measures(docs).drop("text")


def without_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the repetition rules, with their own columns."""
    whole = docs.select(F.struct("*").alias("_document"), F.col(text).alias("_text"))
    return repetition_measures(whole, "_text").where("kept").select("_document.*")
