"""Entropy levels and features against plain versions, and what fingerprints find."""

import random
from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa

from marquee.llm import rare_features
from marquee.llm.rare_features import LEVELS, NEIGHBOURS, VOTES, WINDOW, compare_fingerprints, entropy_levels, fingerprints, level_ranks, likeness


def texts_of(n, words=120):
    return [" ".join("".join(random.choices("abcdefghijklmnopqrstuvwxyzéà", k=random.randrange(2, 9))) for _ in range(words)) for _ in range(n)]


def test_levels_follow_the_entropy_of_each_window():
    random.seed(1)
    data = ("a" * 40 + "".join(random.choices("abcdefgh é", k=300)) + "0123456789abcdefghijkl").encode()
    got = entropy_levels(np.frombuffer(data, np.uint8))
    want = [-sum(c / WINDOW * log2(c / WINDOW) for c in Counter(data[i : i + WINDOW]).values()) / log2(WINDOW) for i in range(len(data) - WINDOW + 1)]
    assert len(got) == len(want)
    assert max(abs(g - w * LEVELS) for g, w in zip(got, want)) <= 1.01
    assert got.min() == 0 and got.max() == LEVELS - 1


def test_features_are_the_windows_with_most_votes():
    random.seed(2)
    texts = [*texts_of(5, 30), "", "x" * 60, "é" * 9]
    ranks = np.array(random.sample(range(LEVELS), LEVELS))
    data, offsets = rare_features.text_bytes(pa.array(texts))
    start, owner = rare_features._features(data, offsets, ranks)
    want = []
    for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
        level = ranks[entropy_levels(data[a:b])]
        votes = Counter()
        for last in range(len(level) + NEIGHBOURS - 1 if len(level) else 0):
            inside = range(max(0, last - NEIGHBOURS + 1), min(last + 1, len(level)))
            votes[min(inside, key=lambda i: (level[i], i))] += 1
        want += [(k, a + i) for i in sorted(votes) if votes[i] >= VOTES]
    assert list(zip(owner.tolist(), start.tolist())) == want


def test_fingerprints_tell_edits_from_other_texts(spark):
    random.seed(3)
    texts = texts_of(60) + texts_of(3, 3000)
    edited = [x[: len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts, texts[1:] + texts[:1])]
    odd = [None, "", "a", "short text", "short tent", "z" * 3000]
    rows = [(i, x, y, z) for i, (x, y, z) in enumerate(zip(texts, edited, texts[1:] + texts[:1]))]
    rows += [(None, x, x, "another text") for x in odd]
    frame = spark.createDataFrame(rows, "id long, text string, edited string, fingerprint string")
    ranks = level_ranks(frame)
    assert sorted(ranks) == list(range(LEVELS))
    other = frame.withColumnRenamed("fingerprint", "next")
    got = compare_fingerprints(other, ranks, "text", ("edited", "next")).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"id", "fingerprint", "edited_fingerprint", "near_edited", "next_fingerprint", "near_next"}
    found = {r.id: r for r in got if r.id is not None}
    assert min(r.near_edited for r in found.values()) > 0.3 > 0.25 > max(r.near_next for r in found.values())
    assert all(r.near_edited == 1 for r in got if r.id is None)
    assert compare_fingerprints(other.limit(0), ranks, "text", ("edited", "next")).count() == 0


def test_equal_texts_have_equal_fingerprints_in_any_batch():
    random.seed(4)
    texts, ranks = [*texts_of(9), "short", ""], list(range(LEVELS))
    together = fingerprints(pa.array(texts), ranks)
    assert together == [fingerprints(pa.array([x]), ranks)[0] for x in texts]
    assert likeness(together[0], together[0]) == 1 and likeness(together[-1], together[0]) == 0
