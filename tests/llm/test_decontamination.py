"""Containment search against a brute-force version."""

import numpy as np

from marquee.llm.decontamination import contained_items, without_items


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 5000, n))
    items = [(i, draw(int(n))) for i, n in enumerate(rng.integers(5, 70, 60))] + [(90, None), (91, ""), (92, "w1 w2"), (93, None)]
    items.append((94, items[0][1].upper()))
    docs = [(100, None, "x"), (101, "", "x"), (102, items[3][1], "x")]
    for i in range(200):
        parts = [draw(int(n)) for n in rng.integers(0, 900, 3)]
        words = items[int(rng.integers(0, 60))][1].split()
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
        parts.insert(int(rng.integers(0, 3)), " ".join(words))
        docs.append((i + 200, " ".join(parts), "x"))
    docs.append(docs[-1])
    frames = spark.createDataFrame(docs, "doc_id long, text string, containment string"), spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in contained_items(*frames).collect())
    sets = [(i, shingles(t)) for i, t in items]
    want = []
    for d, text, _ in docs:
        own = shingles(text)
        want += [(d, i, round(len(s & own) / len(s), 9)) for i, s in sets if s and len(s & own) >= 0.75 * len(s)]
    assert got == sorted(want)
    kept = without_items(*frames)
    assert kept.columns == ["doc_id", "text", "containment"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, *_ in docs if d not in {x[0] for x in want})
    assert contained_items(frames[0].limit(0), frames[1]).count() == contained_items(frames[0], frames[1].limit(0)).count() == 0
