"""Scores of texts under an n-gram model with deleted interpolation.

Maximum-likelihood estimates of word pairs and single words are mixed with a
uniform one. The weights depend on how often the context occurs. They are
learned by expectation-maximisation on held-out counts: each training token in
turn is taken out of the counts that predict it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.exchange import Blocks, from_planes, planes
from marquee.llm.textarrays import Words, mix, text_bytes
from marquee.session import read_table, run_dir

END = np.uint64(0x5DEECE66D)
FOLDS, HELD_OUT = 5, 1
#: Probability ratios are told apart to a quarter of a power of two when weights are learned.
STEPS = 4


def held_out(ids: pa.Array) -> np.ndarray:
    """Documents kept from training: those whose id, as text, has a CRC-32 of 1 modulo 5."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS == HELD_OUT for i in ids.to_pylist()], bool)


class Tokens:
    """Words in lower case and one end for each text, with the pair that each token ends."""

    def __init__(self, texts: pa.Array):
        words = Words(*text_bytes(texts), lower=True)
        self.single = np.insert(words.hash, words.first[1:], END)
        self.first = words.first + np.arange(len(words.first))
        before = np.append(END, self.single[:-1])
        self.pair = mix(before * np.uint64(0xD6E8FEB86659FD93) + self.single)
        self.keys, which = np.unique(np.concatenate([self.single, self.pair]), return_inverse=True)
        self.which_single, self.which_pair = np.split(which, 2)

    def counts(self, training: np.ndarray) -> np.ndarray:
        weight = np.repeat(training, np.diff(self.first)).astype(np.int64)
        return np.bincount(np.concatenate([self.which_single, self.which_pair]), np.tile(weight, 2), len(self.keys))


def _total(columns: list[np.ndarray], _: np.ndarray) -> np.ndarray:
    keys, counts = columns
    _, which = np.unique(keys, return_inverse=True)
    return np.bincount(which, counts)[which]


def count_tokens(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each document, how often each of its tokens and pairs occurs in all training documents.

    The counts are packed in order of the tokens (``single``, ``pair``).
    """
    blocks = Blocks(docs, key, text)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens(table["text"])
        return tokens.keys, tokens.counts(~held_out(table["id"]))

    # A block's own counts fit into 32 bits, the totals of the collection may not.
    blocks.ask(ask, _total, ("u8", "u4"), "u8")

    def counted(_: int, table: pa.Table, totals: np.ndarray) -> pa.Table:
        tokens = Tokens(table["text"])
        edges = tokens.first[1:-1]
        columns = [[planes(x) for x in np.split(totals[which], edges)] for which in (tokens.which_single, tokens.which_pair)]
        return pa.table([table["id"], held_out(table["id"]), *(pa.array(x, pa.binary()) for x in columns)], names=["id", "held_out", "single", "pair"])

    kind = docs.schema[key].dataType.simpleString()
    return blocks.map(counted, f"id {kind}, held_out boolean, single binary, pair binary")


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Smaller batches, as each token takes many times its packed size while it is scored."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token, its pair and its context, and where each document starts."""
    single, pair = (
        np.concatenate([np.zeros(0, "u8"), *(from_planes(x, "u8") for x in batch.column(c).to_pylist())]).astype(np.int64)
        for c in ("single", "pair")
    )
    first = np.cumsum([0, *(len(x) // 8 for x in batch.column("single").to_pylist())])
    context = np.append(0, single[:-1])
    context[first[:-1]] = single[first[1:] - 1]
    return single, pair, context, first


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts of similar frequency, by powers of two."""
    return np.log2(context + 1).astype(np.int64)


def learn_weights(counted: DataFrame, tokens: int, vocabulary: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, single-word and uniform estimates for each frequency bucket of contexts.

    The tokens are summed up by bucket and by the ratios of their three
    estimates, so what reaches the driver has a bounded size.
    """

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            single, pair, context, _ = (x - 1 for x in _unpacked(batch))
            uniform = 1 / (vocabulary + 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                found = [np.where(pair > 0, pair / context, 0) / uniform, single / max(1, tokens - 1) / uniform]
                steps = [np.where(x > 0, np.rint(np.log2(x) * STEPS), -999).astype(np.int64) for x in found]
            cell = np.ravel_multi_index([_bucket(np.maximum(context, 0)), *(x + 999 for x in steps)], (64, 2048, 2048))
            cell, n = np.unique(cell, return_counts=True)
            bucket, *steps = np.unravel_index(cell, (64, 2048, 2048))
            cells = [bucket, *(x - 999 for x in steps)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(n)], names=["bucket", "pair", "single", "n"])

    rows = counted.where("NOT held_out").mapInArrow(ratios, "bucket long, pair long, single long, n long")
    cells = rows.groupBy("bucket", "pair", "single").agg(F.sum("n").alias("n")).toPandas()
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    for bucket, own in cells.groupby("bucket"):
        ratio = np.stack([*(np.where(own[c] > -999, 2.0 ** (own[c] / STEPS), 0) for c in ("pair", "single")), np.ones(len(own))])
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = w[:, None] * ratio
            w = (part / part.sum(0) * own["n"].to_numpy()).sum(1) / own["n"].sum()
        weights[int(bucket)] = np.maximum(w, [0, 0, 1e-9])
    return weights / weights.sum(1, keepdims=True)


def model_scores(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the training documents.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (of them seen in training), ``train_tokens``, ``base_score``
    (single words, half a count added to each) and ``score``. Null and empty
    texts are one end. The counts are written to the shared folder once and
    read for learning the weights and for scoring. An empty table gives an
    empty result; without training documents all estimates are uniform.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token-counts")
    count_tokens(docs, key, text).write.option("compression", "zstd").parquet(path)
    counted = spark.read.parquet(path)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            single = _unpacked(batch)[0]
            yield pa.RecordBatch.from_arrays([pa.array([len(single)]), pa.array([(1 / single).sum()])], names=["tokens", "words"])

    # The shares 1 / c of a word's c training tokens add up to one for each word.
    tokens, words = counted.where("NOT held_out").mapInArrow(sizes, "tokens long, words double").agg(F.sum("tokens"), F.sum("words")).first()
    tokens, vocabulary = tokens or 0, round(words or 0)
    weights = learn_weights(counted, tokens, vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            single, pair, context, first = _unpacked(batch)
            pairs = np.where(context > 0, pair / np.maximum(context, 1), 0)
            mixed = (weights[_bucket(context)] * np.stack([pairs, single / max(1, tokens), np.full(len(single), 1 / (vocabulary + 1))], 1)).sum(1)
            base = np.log10((single + 0.5) / (tokens + 0.5 * (vocabulary + 1)))
            at = first[:-1]
            columns = [np.diff(first), np.add.reduceat((single > 0).astype(np.int64), at), np.full(len(at), tokens), np.add.reduceat(base, at), np.add.reduceat(np.log10(mixed), at)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), *map(pa.array, columns)], names=names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[key].dataType.simpleString()
    return counted.mapInArrow(score, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document."""
    return model_scores(read_table(spark, folder, "documents"))
