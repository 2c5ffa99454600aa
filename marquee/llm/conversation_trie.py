"""Prefix tree of conversations: which of them begin with the same turns, and what sharing these saves.

The tree is a burst trie. Prefixes that too many conversations share form its
head; each of them bursts into one container for every next turn. Containers are
dealt to tasks, which sort the conversations in them and sweep over the sorted
list to build their nodes. What the containers report about their tops is then
rolled up through the head.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.textarrays import Hashed, byte_values, text_bytes
from marquee.session import checkpointed

#: Characters that stand for one turn in a path.
STEP = 32
#: Conversations that begin alike stay together up to this number.
CONTAINER = 256
NO_ENDS = hashlib.sha256().hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SWEPT = f"{_NODE}, head string, parent string, chars long"
_NAMES = [x.split()[0] for x in _SWEPT.split(", ")]


def conversation_paths(turns: DataFrame, conversation: str, order: str, role: str, text: str) -> DataFrame:
    """``id``, ``path`` (a fixed-length hash of each turn in order) and ``chars`` (length of each turn) of every conversation."""
    role_, text_ = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    turn = F.md5(F.concat(F.md5(role_), text_))
    place = (F.col(order).isNotNull().alias("placed"), F.col(order).alias("place"), role_.alias("role"))
    item = F.struct(*place, turn.alias("hash"), F.char_length(text_).cast("long").alias("chars"))
    sorted_ = turns.groupBy(F.col(conversation).alias("id")).agg(F.array_sort(F.collect_list(item)).alias("turns"))
    return sorted_.select("id", F.array_join("turns.hash", "").alias("path"), F.col("turns.chars").alias("chars"))


def _prefixes(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all prefixes of each path, the empty one first, and how many each path has."""
    data, offsets = text_bytes(paths)
    count = np.diff(offsets) // STEP + 1
    begin = np.repeat(offsets[:-1], count)
    length = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return Hashed(byte_values(data)).slices(begin, begin + STEP * length).view(np.int64), count


def burst_prefixes(paths: DataFrame, container: int) -> np.ndarray:
    """Hashes of the prefixes that over ``container`` rows of ``path`` share; the empty one is always among them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(_prefixes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["prefix", "n"])

    shared = paths.select("path").mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    root, _ = _prefixes(pa.array([""]))
    return np.unique(np.append(root, [r.prefix for r in shared.where(F.col("n") > container).collect()]).astype(np.int64))


class _Node:
    """A node whose conversations still come in; ``below`` holds finished children that wait for its smallest id."""

    __slots__ = ("chars", "children", "ends", "least", "leaves", "n", "saved", "below")

    def __init__(self, chars: int) -> None:
        self.chars, self.n, self.least, self.children, self.leaves, self.saved = chars, 0, None, 0, 0, 0
        self.ends, self.below = None, []

    def add(self, n: int, least: int, children: int = 0, leaves: int = 0, saved: int = 0) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of conversations that come sorted by path.

    Nodes of the trie's head (less deep than ``top``) are reported in part, as
    far as this task sees them; other nodes are complete.
    """
    open_, last, heads, out = [_Node(0)], None, 1, []

    def key(depth: int) -> str:
        return hashlib.md5(last[: STEP * depth].encode()).hexdigest()

    def close(depth: int) -> None:
        """Finish the open nodes deeper than ``depth``."""
        while len(open_) - 1 > depth:
            node, own = open_.pop(), len(open_)
            ends = node.ends and node.ends.hexdigest()
            if own < heads:
                out.append((node.least, own, None, node.n, node.children, node.leaves, node.saved, ends, key(own), key(own - 1) if own else None, node.chars))
                continue
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.chars
            out.extend((*row[:2], node.least, *row[3:]) for row in node.below)
            row = (node.least, own, None, node.n, node.children, leaves, saved, ends or NO_ENDS, None, None, None)
            if own == heads:
                out.append((*row[:9], key(own - 1), None))
            else:
                open_[-1].below.append(row)
            open_[-1].add(node.n, node.least, 1, leaves, saved)

    def rows() -> Iterator[pa.RecordBatch]:
        columns = list(zip(*out, strict=True))
        out.clear()
        kinds = [pa.string() if x.endswith("string") else pa.int64() for x in _SWEPT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], names=_NAMES)

    for batch in batches:
        for path, top, n, least, ids, chars in zip(*(batch.column(x).to_pylist() for x in ("path", "top", "n", "least", "ids", "chars")), strict=True):
            if path != last:
                same = 0
                if last is not None:
                    while path[STEP * same : STEP * (same + 1)] == last[STEP * same : STEP * (same + 1)] != "":
                        same += 1
                    close(same)
                last, heads = path, top
                open_.extend(_Node(chars[d]) for d in range(len(open_) - 1, len(path) // STEP))
            node = open_[-1]
            node.add(n, least)
            if node.ends is None:
                node.ends = hashlib.sha256()
            else:
                node.ends.update(b",")
            node.ends.update(ids.encode())
        if len(out) > 10_000:
            yield from rows()
    if last is not None:
        close(-1)
        yield from rows()


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete nodes of the trie's head, from the deepest up."""
    table = [row for batch in batches for row in batch.to_pylist()]
    table.sort(key=lambda row: -row["depth"])
    found = {row["head"]: row for row in table}
    for row in table:
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        if above := found.get(row["parent"]):
            above["conv_id"] = min(above["conv_id"], row["conv_id"]) if above["conv_id"] is not None else row["conv_id"]
            above["n_children"] += 1
            for x in ("n_convs", "n_leaves", "saved_tokens"):
                above[x] += row[x]
    for row in table:
        row["parent_conv_id"] = found[row["parent"]]["conv_id"] if row["parent"] else None
        row["ends_sha256"] = row["ends_sha256"] or NO_ENDS
    if table:
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[x] for row in table], pa.string() if x in ("ends_sha256", "head", "parent") else pa.int64()) for x in _NAMES], names=_NAMES
        )


def conversation_trie(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    everyone: DataFrame | None = None,
    container: int = CONTAINER,
) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, from the empty one on.

    A node is named by its smallest conversation and its ``depth`` in turns.
    ``n_convs`` conversations begin with it, ``n_leaves`` of the beginnings below
    it (itself included) go no further, and ``saved_tokens`` counts the characters
    that need not be stored again if its subtree is kept once. ``ends_sha256`` is
    the digest of the ascending ids, joined by commas, that end there.

    Turns go by ``order``, nulls first, then by role and a hash of the text. A
    null role or text is empty. Rows without a conversation are left out.
    ``everyone`` may name conversations without turns, which end at the root. No
    conversations give no rows. Extra columns are ignored.

    Equal conversations travel as one row for each 4,096 ids, and their texts as
    hashes. The trie's head has at most ``4 * partitions`` prefixes of each
    length. The hashes of one conversation must fit into a task.
    """
    paths = conversation_paths(turns.where(F.col(conversation).isNotNull()), conversation, order, role, text)
    if everyone is not None:
        ids = everyone.select(F.col(conversation).alias("id")).dropna().distinct()
        paths = ids.join(paths, "id", "left").select("id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("chars", F.array().cast("array<long>")).alias("chars"))
    alike = paths.groupBy("path", F.shiftright("id", 12).alias("range")).agg(
        F.count("*").alias("n"), F.min("id").alias("least"), F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"), F.first("chars").alias("chars")
    )
    alike = checkpointed(alike)
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = burst_prefixes(alike, max(container, alike.count() // (4 * partitions)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, count = _prefixes(batch.column("path"))
            begin = np.cumsum(count) - count
            top = np.add.reduceat(np.isin(prefix, heads).astype(np.int64), begin) if len(count) else count
            dealt = prefix[begin + np.minimum(top, count - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(top), pa.array(dealt)], names=[*batch.schema.names, "top", "container"])

    schema = "path string, range long, n long, least long, ids string, chars array<long>, top long, container long"
    dealt = alike.mapInArrow(deal, schema).repartition("container").sortWithinPartitions("path", "range")
    swept = checkpointed(dealt.mapInArrow(_sweep, _SWEPT))

    part = swept.where(F.col("head").isNotNull()).groupBy("head").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"), F.first("parent").alias("parent"), F.first("chars").alias("chars"),
    )
    head = checkpointed(part.select(_NAMES).repartition(1).mapInArrow(_roll_up, _SWEPT))
    tops = F.broadcast(head.select(F.col("head").alias("parent"), F.col("conv_id").alias("above")))
    rest = swept.where(F.col("head").isNull()).join(tops, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return rest.select(_NAMES[:8]).union(head.select(_NAMES[:8]))
