"""Groups of similar texts against a brute-force version."""

import random

import numpy as np

from marquee.llm import jaccard_join
from marquee.llm.graph import components
from marquee.llm.jaccard_join import first_of_groups, linked, similar_groups


def plain(docs):
    sets = {}
    for i, text in docs:
        words = [w.decode() for w in (text or "").lower().encode().split()]
        sets[i] = {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in ids}


def sample(n):
    random.seed(11)
    docs = [(0, None), (1, ""), (2, " "), (3, "One two"), (4, "one TWO"), (5, "one two three"), (6, "a " * 50), (7, "a " * 9)]
    base = [[f"w{random.randrange(900)}" for _ in range(random.randrange(5, 90))] for _ in range(6)]
    for i in range(10, n):
        words = list(random.choice(base)) if i % 4 else [f"x{random.randrange(900)}" for _ in range(30)] + base[0][:20]
        for _ in range(random.randrange(4)):
            words[random.randrange(len(words))] = f"v{random.randrange(9)}"
        docs.append((i, " ".join(words)))
    random.shuffle(docs)
    return docs


def test_groups_match_brute_force(spark, monkeypatch):
    docs = sample(260)
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, component_id string")
    want = plain(docs)
    for cell in (1500, 20):
        monkeypatch.setattr(jaccard_join, "CELL", cell)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame).collect()} == want
    kept = first_of_groups(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, c in want.values()}
    assert similar_groups(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = list(range(300))
    random.Random(4).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (1000, 1001)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, 1001: 1000}


def test_links_join_equal_sets():
    assert linked([np.arange(9, dtype=np.uint64)] * 2) in ([(0, 1)], [(1, 0)])


def test_rows_that_share_a_key_or_have_none(spark):
    text = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    rows = [(1, text[0]), (1, text[1]), (2, text[0] + " end"), (3, text[1] + " end"), (4, text[2]), (4, text[2]), (None, text[2] + " end")]
    rows += [(None, text[3]), (None, text[3]), (None, text[3] + " end"), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in similar_groups(docs).collect())
    assert groups == [(0, 0)] * 3 + [(0, 4), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5), (5, 5), (6, 6)]
    kept = [tuple(r) for r in first_of_groups(docs).collect()]
    assert len(kept) == 6 and set(kept) - {(None, text[3]), (None, text[3] + " end")} == {(1, text[0]), (1, text[1]), (4, text[2]), (5, None), (6, "")}
