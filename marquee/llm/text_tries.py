"""Compressed tries of whole texts, and the ranges of texts that tasks build them for."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.sorted_runs import shared


class RadixTrie:
    """Texts in a compressed trie. A node holds the bytes that lead to it and the smallest id that ends there."""

    def __init__(self) -> None:
        self.labels: list[bytes] = [b""]
        self.children: list[dict[int, int]] = [{}]
        self.least: list[int | None] = [None]

    def _add(self, label: bytes, children: dict[int, int]) -> int:
        self.labels.append(label)
        self.children.append(children)
        self.least.append(None)
        return len(self.labels) - 1

    def insert(self, text: bytes, number: int) -> int:
        """Add a text and return the node where it ends; later texts leave that number as it is."""
        node, at = 0, 0
        while at < len(text):
            child = self.children[node].get(text[at])
            if child is None:
                child = self.children[node][text[at]] = self._add(text[at:], {})
                at = len(text)
            elif text.startswith(label := self.labels[child], at):
                at += len(label)
            else:
                same = shared(label, text[at : at + len(label)])
                self.labels[child] = label[same:]
                child = self.children[node][text[at]] = self._add(label[:same], {label[same]: child})
                at += same
            node = child
        least = self.least[node]
        self.least[node] = number if least is None else min(least, number)
        return node


def range_starts(texts: DataFrame, text: str, ranges: int, per_range: int = 4) -> list[bytes]:
    """Prefixes that cut all texts into at most ``ranges`` ranges of similar size.

    A prefix is as long as it takes to part a text from its neighbour, so a
    beginning that many texts share is cut behind it. About ``per_range`` texts
    for each range are drawn; they decide how even the ranges are, never what is
    in them. What one task and the driver see grows with ``ranges`` only.
    """
    share = min(1.0, per_range * ranges / max(1, texts.count()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = sorted({x.encode() for batch in batches for x in batch.column(0).to_pylist()})
        places = sorted({i * len(drawn) // ranges for i in range(1, ranges)} - {0})
        starts = [drawn[i][: shared(drawn[i - 1], drawn[i]) + 1] for i in places]
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.binary())], names=["start"])

    drawn = texts.select(F.col(text)).dropna().sample(share, seed=0).repartition(1)
    return [bytes(row.start) for row in drawn.mapInArrow(cut, "start binary").collect()]
