"""Counts against a brute-force version, and the model's accuracy on held-out texts."""

import collections
import math
import random
import zlib

import numpy as np
import pytest

from marquee.llm.language_model import _total, model_scores


def plain_weights(pairs, seen, follow, total, vocabulary):
    """Weights for each context bucket by expectation-maximisation over all training tokens, each taken out of its own counts."""
    cases = collections.defaultdict(list)
    for before, word in pairs:
        context = seen[before] - 1
        pair = (follow[before, word] - 1) / context if context else 0
        cases[int(math.log2(context + 1))].append((pair, (seen[word] - 1) / (total - 1), 1 / (vocabulary + 1)))
    weights = {}
    for bucket, own in cases.items():
        w = [1 / 3] * 3
        for _ in range(60):
            parts = [[a * b for a, b in zip(w, x)] for x in own]
            w = [sum(x[k] / sum(x) for x in parts) / len(parts) for k in range(3)]
        w[2] = max(w[2], 1e-9)  # so that no text is impossible
        weights[bucket] = [x / sum(w) for x in w]
    return weights


def test_totals_may_exceed_32_bits():
    keys, counts = np.array([7, 7, 8], "u8"), np.array([2**32 - 1, 2**32 - 1, 5], "u4")
    assert _total([keys, counts], None).astype("u8").tolist() == [2**33 - 2, 2**33 - 2, 5]


def test_base_scores_and_held_out_accuracy(spark):
    random.seed(2)
    follow = {w: random.choices(range(60), k=3) for w in range(60)}
    docs = [(0, None), (1, ""), (2, "Only ONCE")]
    for i in range(3, 400):
        word, words = random.randrange(60), []
        for _ in range(random.randrange(1, 80)):
            words.append(random.choice(["W", "w"]) + str(word))
            word = random.choice(follow[word])
        docs.append((i, " ".join(words)))
    tokens = {i: [*(t or "").lower().split(), None] for i, t in docs}
    out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in docs}
    seen = collections.Counter(w for i, t in tokens.items() if not out[i] for w in t)
    total = sum(seen.values())
    training = [(a, b) for i, t in tokens.items() if not out[i] for a, b in zip([None, *t], t)]
    pairs = collections.Counter(training)
    weights = plain_weights(training, seen, pairs, total, len(seen))

    def mixed(before, word):
        w = weights.get(int(math.log2(seen[before] + 1)), [0, 0.9, 0.1])
        return w[0] * pairs[before, word] / max(1, seen[before]) + w[1] * seen[word] / total + w[2] / (len(seen) + 1)

    got = model_scores(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")).collect()
    assert len(got) == len(docs)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(own), sum(w in seen for w in own), total)
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert r.base_score == pytest.approx(want, rel=1e-9)
        # Weights are learned from estimates rounded to a quarter of a power of two.
        assert r.score == pytest.approx(sum(math.log10(mixed(a, b)) for a, b in zip([None, *own], own)), rel=0.03)
    base, model = (sum(getattr(r, c) for r in got if r.held_out) for c in ("base_score", "score"))
    assert model > 0.5 * base


def test_empty_table(spark):
    assert model_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
