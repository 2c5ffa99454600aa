"""Byte-level BPE against tiktoken and exact round trips."""

import hashlib
import random

import pytest
import tiktoken

from marquee.llm.bpe import PATTERN, Coder, decode_documents, encode_documents, ranks_path, read_ranks, token_round_trip

TEXTS = [
    None, "", " ", "  ", "a  b", "a   b", "a \n b", "a\n \nb", "a\n ", " a", "日本語 ß é", "😀😀 x'll", "\x00\x1c\x85 \xa0", "a " * 5000,
]


@pytest.fixture(scope="module")
def public():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path()), special_tokens={})


def test_ids_equal_tiktoken_on_random_texts(public):
    random.seed(7)
    letters = "aaabbé ß日 \n\t  \x85\xa0\x1c😀0٣'s’.,\x00thering"
    texts = ["".join(random.choices(letters, k=random.randint(0, 30))) for _ in range(20_000)]
    texts += ["".join(chr(random.choice([*range(0x20, 0xD7FF), *range(0x10000, 0x1FFFF)])) for _ in range(9)) for _ in range(300)]
    for coder in (Coder(ranks_path()), Coder(ranks_path(), remembered=10)):
        for text, ids in zip(texts, coder.encode(texts), strict=True):
            assert ids.tolist() == public.encode_ordinary(text), repr(text)
            assert coder.decode(ids) == text.encode()


def test_documents_round_trip(spark, public):
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)] * 2, "doc_id long, text string, n_tokens string")
    for row in token_round_trip(docs, ranks_path()).collect():
        text = TEXTS[row.doc_id] or ""
        ids = public.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for row in decode_documents(encode_documents(docs, ranks_path()), ranks_path()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.decoded == text
        assert list(row.token_starts) == public.decode_with_offsets(public.encode_ordinary(text))[1]
    assert token_round_trip(docs.limit(0), ranks_path()).count() == 0
