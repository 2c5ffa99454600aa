"""Repetition measures against a brute-force version on small texts."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.repetition import longest_repeats, repetition_measures, without_repetition

SCHEMA = "doc_id long, text string, kept string"


def plain(text, shortest=10):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, lines = len(words), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    threes = [tuple(words[i : i + 3]) for i in range(n - 2)]
    in_threes = {i + j for i, x in enumerate(threes) if threes.count(x) > 1 for j in range(3)}
    inside, longest = set(), 0
    for i in range(n):
        for k in range(n - i, shortest - 1, -1):
            if any(words[j : j + k] == words[i : i + k] for j in range(n - k + 1) if j != i):
                inside |= set(range(i, i + k))
                longest = max(longest, k)
                break
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(in_threes),
        len(inside),
        longest,
        n < 50 or 100 * len(in_threes) > 50 * n,
    )


def test_measures_match_brute_force(spark):
    rng = np.random.default_rng(1)
    block = " ".join(f"w{i}" for i in range(14))
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "a b\na b\n\na b \nñé# ü*",
        "x y z " * 40,
        block + " " + " ".join(map(str, range(60))) + "\n" + block,
        " ".join(map(str, range(80))),
        "\x1c\x85  a\x0bb\x0cc",
    ] + [" ".join(rng.choice(list("abcé"), 70)) for _ in range(6)]
    rows = [(i, x, "clash") for i, x in enumerate(texts)] * 2
    got = repetition_measures(spark.createDataFrame(rows, SCHEMA)).drop("text").collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row)[1:9] == plain(texts[row.doc_id]), texts[row.doc_id]
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {6, 7}


def test_filter_keeps_clean_documents_and_their_columns(spark):
    clean, looped = " ".join(map(str, range(80))), " ".join(str(i % 40) for i in range(80))
    docs = spark.createDataFrame([(1, clean, "a"), (2, looped, "b"), (3, None, "c")], SCHEMA)
    assert [tuple(r) for r in without_repetition(docs).collect()] == [(1, clean, "a")]
    assert without_repetition(docs.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=4))
def test_longest_repeats_match_brute_force(documents):
    symbols = np.array([x for d in documents for x in d], np.uint64)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents]).astype(np.int64)
    want = [
        max((k for j in range(len(d)) if j != i for k in range(len(d) - max(i, j) + 1) if d[i : i + k] == d[j : j + k]), default=0)
        for d in documents
        for i in range(len(d))
    ]
    assert longest_repeats(symbols, owner).tolist() == want
