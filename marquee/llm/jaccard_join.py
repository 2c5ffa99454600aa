"""Exact join of texts by the Jaccard similarity of their word shingles.

A document can only have a partner if other documents hold most of its
shingles. Those that do are grouped by shared rare shingles, and each group is
joined with an inverted index over its sets in order of size. Two relations
between sets save work there: an index list is entered at the block of places
whose sets are large enough, and the overlaps of a set are derived from those
of a similar set before it, by visiting only the lists in which the two differ.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exchange import Blocks
from marquee.llm.graph import components
from marquee.llm.textarrays import Words, mix, pieces, text_bytes
from marquee.session import checkpointed, read_table, run_dir

SHINGLE = 5
#: Two documents link when their shingle sets share at least this many hundredths of their union.
PERCENT = 75
#: Groups of more sets are joined in parts, and then in cells of up to twice as many sets where these leave some apart.
CELL = 1500
#: So many sets of a large group are in each of its parts.
SHARED = 16


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and where each text starts.

    A text of fewer than five words is one shingle; one without words has none.
    Texts are taken a slice at a time, as word positions need many times their size.
    """
    found = [_sets(piece["text"]) for piece in pieces(pa.table({"text": texts}), "text")]
    hashes = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in found)])
    return hashes, np.cumsum(np.concatenate([[0], *(np.diff(at) for _, at in found)]), dtype=np.int64)


def _sets(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words = Words(*text_bytes(texts), lower=True)
    start, hashes = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    document = np.concatenate([words.document()[start], short])
    if len(short):
        from_, to = words.first[short], words.first[short + 1]
        whole = np.zeros(len(short), np.uint64)
        for n in range(1, SHINGLE):
            chosen = to - from_ == n
            start_n, hashes_n = words.windows(n)
            whole[chosen] = hashes_n[np.searchsorted(start_n, from_[chosen])]
        hashes = np.concatenate([hashes, whole])
    _, first = np.unique(hashes ^ mix(document.astype(np.uint64)), return_index=True)
    document, hashes = document[first], hashes[first]
    order = np.lexsort((hashes, document))
    return hashes[order], np.searchsorted(document[order], np.arange(len(texts) + 1))


def linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of enough similarity do."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    by_token = np.argsort(tokens, kind="stable")
    places = owner[by_token]
    begin = np.searchsorted(tokens[by_token], np.arange(tokens.max(initial=-1) + 2))
    cuts = np.cumsum(sizes)[:-1]

    def visit(own: np.ndarray, low: int) -> np.ndarray:
        """How many of the index lists hold each place, from the first place that is large enough."""
        start, end = begin[own], begin[own + 1]
        counts = end - start
        flat = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found = places[flat]
        return np.bincount(found[found >= low], minlength=len(order))

    group, out = np.arange(len(order)), []
    before, overlap = np.zeros(0, np.int64), np.zeros(len(order), np.int64)
    for x, own in enumerate(np.split(tokens, cuts)):
        low = int(np.searchsorted(sizes, -(-PERCENT * sizes[x] // 100)))
        new, gone = np.setdiff1d(own, before, True), np.setdiff1d(before, own, True)
        if len(new) + len(gone) < len(own):
            overlap = overlap + visit(new, low) - visit(gone, low)
        else:
            overlap = visit(own, low)
        before = own
        shared = overlap[low:x]
        near = low + np.flatnonzero(100 * shared >= PERCENT * (sizes[x] + sizes[low:x] - shared))
        for g in np.unique(group[near]):
            if g != group[x]:
                out.append((order[x], order[near[group[near] == g][0]]))
                group[group == g] = group[x]
    return out


def _rare_shingles(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Set size of each document; for those that can have partners also their set and its rarest shingles.

    A partner shares at least ``PERCENT`` hundredths of the set, so it holds one
    of the rarest shingles that remain when that many are left out.
    """
    blocks = Blocks(docs, key, text)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(shingle_sets(table["text"])[0], return_counts=True)
        return keys, np.minimum(counts, 2**16 - 1)

    def frequency(columns: list[np.ndarray], _: np.ndarray) -> np.ndarray:
        _, which = np.unique(columns[0], return_inverse=True)
        return np.minimum(np.bincount(which, columns[1])[which], 2**32 - 1)

    blocks.ask(ask, frequency, ("u4", "u2"), "u4")

    def choose(_: int, table: pa.Table, totals: np.ndarray) -> pa.Table:
        hashes, at = shingle_sets(table["text"])
        held = totals[np.unique(hashes, return_inverse=True)[1]]
        sizes, sets, rare = np.diff(at), [], []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            own, n = held[a:b], b - a
            least = -(-PERCENT * n // 100)
            if not n or np.count_nonzero(own > 1) < least:
                sets.append(None)
                rare.append(None)
                continue
            sets.append(hashes[a:b].tobytes())
            first = np.lexsort((hashes[a:b], own))[: n - least + 1]
            rare.append(hashes[a:b][first[own[first] > 1]].view(np.int64))
        texts = pa.array([sha256((x or "").encode()).digest() for x in table["text"].to_pylist()], pa.binary())
        columns = [table["id"], texts, sizes, pa.array(sets, pa.binary()), pa.array(rare, pa.list_(pa.int64()))]
        return pa.table(columns, names=["id", "text", "n_shingles", "shingles", "rare"])

    return blocks.map(choose, "id long, text binary, n_shingles long, shingles binary, rare array<long>")


def _joined(sets: DataFrame, cells: DataFrame) -> DataFrame:
    """Links between the ``sets`` that share a cell; ``cells`` deals ids to a ``task`` and a ``cell`` in it."""

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
        ids, where = table["id"].to_numpy(), table["cell"].to_numpy()
        found = []
        edges = [0, *(np.flatnonzero(np.diff(where)) + 1), len(where)]
        for a, b in zip(edges, edges[1:]):
            own = [np.frombuffer(x, np.uint64) for x in table["shingles"].slice(a, b - a).to_pylist()]
            found += [(ids[a + i], ids[a + j]) for i, j in linked(own)]
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return sets.select("id", "shingles").join(cells, "id").groupBy("task").applyInArrow(join, "a long, b long")


def _parts(large: DataFrame) -> DataFrame:
    """Cells of about a third of ``CELL`` sets for the groups in ``large``, each with the same few sets of its group.

    Near copies of one text mostly hang together through these shared sets.
    """
    count = F.ceil(F.col("n") * 3 / CELL).cast("int")
    own = large.select("id", "group", F.pmod(F.xxhash64("id"), count).cast("int").alias("part"))
    few = large.groupBy("group", "n", F.pmod("id", F.lit(SHARED))).agg(F.min("id").alias("id"))
    few = few.select("id", "group", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"))
    cell = F.xxhash64("group", "part")
    return own.union(few).distinct().select("id", cell.alias("task"), cell.alias("cell"))


def _apart(large: DataFrame, links: DataFrame) -> DataFrame:
    """Cells for all pairs of sets in one group that ``links`` leave apart.

    The largest connected piece of each group is not compared with itself, so
    the work grows with the group times the sets outside that piece.
    """
    pieces = large.join(components(links).withColumnRenamed("node", "id"), "id", "left")
    pieces = checkpointed(pieces.select("id", "group", F.coalesce("component", "id").alias("piece")))
    sizes = pieces.groupBy("group", "piece").agg(F.count("*").alias("size"))
    sizes = sizes.groupBy("group").agg(F.max(F.struct("size", "piece")).alias("main"), F.sum("size").alias("n")).where("main.size < n")
    rest, main = F.ceil((F.col("n") - F.col("main.size")) / CELL).cast("int"), F.ceil(F.col("main.size") / CELL).cast("int")
    sizes = sizes.select("group", F.col("main.piece").alias("main"), rest.alias("rest"), main.alias("parts"))
    inside = F.col("piece") == F.col("main")
    own = F.when(inside, F.col("rest") + F.pmod(F.xxhash64("id"), "parts")).otherwise(F.pmod(F.xxhash64("id"), "rest")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("rest") - 1 + F.when(inside, 0).otherwise(F.col("parts"))))
    placed = pieces.join(sizes, "group").select("id", "group", own.alias("own"), other.alias("other"))
    cell = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    return placed.select("id", cell.alias("task"), cell.alias("cell"))


def _links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct ``sets`` (``id``, ``shingles``, ``rare``) as all links do."""
    shared = sets.select("id", F.explode("rare").alias("shingle"))
    least = shared.groupBy("shingle").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = components(shared.join(least, "shingle").select(F.col("id").alias("a"), "b"))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("id", "group")
    groups = checkpointed(groups.join(groups.groupBy("group").agg(F.count("*").alias("n")), "group"))
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    task = F.pmod(F.xxhash64("group"), F.lit(tasks))
    cells = groups.where(F.col("n") <= CELL).select("id", task.alias("task"), F.xxhash64("group").alias("cell"))
    large = groups.where(F.col("n") > CELL)
    if large.isEmpty():
        return _joined(sets, cells)
    links = checkpointed(_joined(sets, cells.union(_parts(large))))
    apart = checkpointed(_apart(large, links))
    return links if apart.isEmpty() else links.union(_joined(sets, apart))


def _firsts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, hash of the ``text`` and ``n_shingles`` of each row, its ``own`` place in order of id, and the ``first`` place of its group.

    Sets are joined by their own hash, so rows may repeat an id or have none;
    rows without an id come last.
    """
    path = run_dir(docs.sparkSession, "shingle-sets")
    sets = F.when(F.col("shingles").isNotNull(), F.xxhash64("shingles")).alias("set")
    _rare_shingles(docs, key, text).select("*", sets).write.option("compression", "zstd").parquet(path)
    found = docs.sparkSession.read.parquet(path)
    own = F.struct(F.col("id").isNull().alias("without"), "id", "text").alias("own")
    rows = found.select("id", "text", "n_shingles", "set", own)
    possible = rows.where("set IS NOT NULL")
    distinct = found.where("set IS NOT NULL").select(F.col("set").alias("id"), "shingles", "rare").dropDuplicates(["id"])
    groups = components(_links(distinct)).toDF("set", "group")
    firsts = possible.groupBy("set").agg(F.min("own").alias("first")).join(groups, "set", "left")
    firsts = checkpointed(firsts.select("set", F.coalesce("group", "set").alias("group"), "first"))
    least = firsts.groupBy("group").agg(F.min("first").alias("first"))
    labels = firsts.select("set", "group").join(least, "group").select("set", "first")
    alone = rows.where("set IS NULL").withColumn("first", F.col("own"))
    return possible.join(labels, "set").unionByName(alone).drop("set")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by links of similar shingle sets.

    Returns ``key`` (a whole number), ``n_shingles`` and ``component_id``, the
    smallest key reachable by links. Words are compared with A-Z in lower case.
    Texts without words link with nothing, also not with each other. Equal
    sets are one set in the join. Rows that repeat a key or have none are
    documents of their own.
    """
    return _firsts(docs, key, text).select(F.col("id").alias(key), "n_shingles", F.col("first.id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(read_table(spark, folder, "documents"))


def first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest ``key`` of each group, with its own columns.

    Of rows that repeat both key and text, one stays. Rows without a key come
    after all others of their group.
    """
    rows = checkpointed(_firsts(docs, key, text).groupBy("id", "text").agg(F.bool_or(F.col("own") != F.col("first")).alias("later"), F.count("*").alias("n")))
    others = rows.where("later OR n > 1").select("id", F.col("text").alias("_hash"))
    repeated = rows.where("NOT later AND n > 1").select("id", F.col("text").alias("_hash"))
    hashed = docs.withColumn("_text", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)))

    def same(few: DataFrame) -> Column:
        return hashed[key].eqNullSafe(few["id"]) & (hashed["_text"] == few["_hash"])

    once = hashed.join(others, same(others), "left_anti")
    if not repeated.isEmpty():
        once = once.union(hashed.join(repeated, same(repeated), "left_semi").dropDuplicates([key, "_text"]))
    return once.select(docs.columns)
