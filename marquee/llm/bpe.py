"""Byte-level BPE encoding and decoding with the tokenizers library.

A byte-level vocabulary writes each of the 256 bytes as one printable
character. Texts are encoded batch by batch; decoding turns the characters of
the tokens back into bytes, so that characters split between tokens come back
whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from marquee.llm.textarrays import add_columns
from marquee.session import read_table

#: The pattern that splits a text before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def byte_characters() -> list[str]:
    """The printable character of each byte: itself where Latin-1 prints it, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: A space between white space, or between white space and the end: parts of the text there depend on each other.
LINKED_SPACES = re.compile(r"\s (?:\s|\Z)")


class Strings:
    """A table of byte strings that joins many of them at once."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.array([len(x) for x in strings], np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, chosen: np.ndarray) -> bytes:
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.places[chosen] - ends + sizes, sizes)
        return self.data[shift + np.arange(len(shift))].tobytes()


class Coder:
    """Encodes and decodes texts with the ranks at ``path``.

    Any two neighbours whose joined bytes are a token may merge, lower ranks
    first, so every split of a token into two tokens becomes a merge rule.

    No token crosses the place before a single space, so a text is cut there.
    The same words come again and again, and each worker remembers the tokens
    of up to ``remembered`` of them. Texts with runs of white space around
    spaces are encoded in one piece.
    """

    def __init__(self, path: str, remembered: int = 340_000):
        ranks, character = read_ranks(path), byte_characters()
        name = {token: "".join(character[b] for b in token) for token in ranks}
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.tokenizer = Tokenizer(BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = Sequence(
            [Split(Regex(PATTERN), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        byte = {c: b for b, c in enumerate(character)}
        tokens = {i: bytes(byte[c] for c in text) for text, i in self.tokenizer.get_vocab().items()}
        self.tokens = Strings([tokens[i] for i in range(len(tokens))])
        self.numbers = Strings([b",%d" % i for i in range(len(tokens))])
        self.remembered, self.known = remembered, {}

    def _learn(self, parts: set[str]) -> None:
        new = parts.difference(self.known)
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, parts
        new = list(new)
        found = self.tokenizer.encode_batch_fast([" " + x for x in new], add_special_tokens=False)
        self.known.update(zip(new, (array("i", x.ids).tobytes() for x in found), strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        cut = [None if LINKED_SPACES.search(text) else text.split(" ") for text in texts]
        self._learn(set(chain.from_iterable(parts[1:] for parts in cut if parts)))
        for text, parts in zip(texts, cut, strict=True):
            ids = np.array(self.tokenizer.encode(parts[0] if parts else text, add_special_tokens=False).ids, np.int32)
            rest = b"".join(map(self.known.__getitem__, parts[1:])) if parts else b""
            yield np.append(ids, np.frombuffer(rest, np.int32))

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character of ``text`` at which each of its tokens starts; tokens that split a character share its place."""
        first = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        sizes = self.tokens.sizes[ids]
        return np.cumsum(first)[np.cumsum(sizes) - sizes] - 1

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row, so that split characters are whole again."""
        return self.tokens.joined(ids)


@lru_cache(maxsize=2)
def load_coder(ranks: str) -> Coder:
    return Coder(ranks)


def encode_texts(texts: pa.Array, ranks: str) -> tuple[pa.Array, pa.Array]:
    """Token ids and the character position at which each token starts; a null text has no tokens."""
    coder, texts = load_coder(ranks), [x or "" for x in texts.to_pylist()]
    ids, kind = list(coder.encode(texts)), pa.list_(pa.int32())
    return pa.array(ids, kind), pa.array(list(map(coder.starts, texts, ids)), kind)


def encode_documents(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts`` (in characters) of the whole text.

    ``ranks`` is the path of a rank file that every executor can open. A null
    text gets empty lists, and input columns with these names are replaced.
    """
    return add_columns(docs, text, "token_ids array<int>, token_starts array<int>", lambda x: encode_texts(x, ranks))


def decode_documents(docs: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of the token ids; broken UTF-8 becomes U+FFFD."""

    def decoded(column: pd.Series) -> pd.Series:
        coder = load_coder(ranks)
        return pd.Series([coder.decode(np.array([] if x is None else x, np.int64)).decode(errors="replace") for x in column], dtype=object)

    return docs.withColumn("decoded", F.pandas_udf(decoded, "string")(F.col(ids)))


def _round_trip(texts: pa.Array, ranks: str, with_ids: bool) -> list:
    coder, texts = load_coder(ranks), [x or "" for x in texts.to_pylist()]
    ids = list(coder.encode(texts))
    digests = [hashlib.sha256(coder.numbers.joined(x)[1:]).hexdigest() for x in ids]
    decoded = [hashlib.sha256(coder.decode(x)).hexdigest() for x in ids]
    kept = [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
    return [np.array([len(x) for x in ids], np.int64), digests, decoded, *kept]


def token_round_trip(docs: DataFrame, ranks: str, text: str = "text", with_ids: bool = False) -> DataFrame:
    """``docs`` with the token count and digests of the ids and of the text decoded from them.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256``
    the decoded bytes; ``with_ids`` adds the ids as ``token_ids``. A null text
    counts as empty. Input columns named like a new one are replaced.
    """
    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return add_columns(docs, text, columns, lambda x: _round_trip(x, ranks, with_ids))


def ranks_path(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_round_trip(docs, ranks_path()).drop("text")
