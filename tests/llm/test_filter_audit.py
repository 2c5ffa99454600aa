"""Filter interactions against a plain version that runs the filters one after another."""

import random
from itertools import permutations

from marquee.llm.filter_audit import filter_interactions
from marquee.llm.text_tries import RadixTrie, range_starts

NAMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def fails(doc, docs):
    i, text, _ = doc
    text = text or ""
    words = text.encode().split()
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs),
    }


def plain(docs, labels):
    marks, out = {i: (q, t) for i, q, t in labels}, {}
    failed = [(d[2] or "", marks.get(d[0], (0, 0)), fails(d, docs)) for d in docs]
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _, _ in failed}:
            left = [(m, f) for p, m, f in failed if p == part]
            gone = []
            for step, x in enumerate(order, 1):
                removed = [(m, f) for m, f in left if f[x]]
                left = [(m, f) for m, f in left if not f[x]]
                alone = sum(f[x] and sum(f.values()) == 1 for p, _, f in failed if p == part)
                counts = [len(left), len(removed), sum(f[x] for _, f in gone), alone, sum(m[0] == 1 for m, _ in removed), sum(m[1] == 1 for m, _ in removed)]
                out[part, order, step] = counts
                gone += removed
    total = {}
    for (part, order, step), counts in out.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + counts[1]
    return {(p, o, s): (*c, total[p, o[s - 1]]) for (p, o, s), c in out.items()}


def test_counts_match_filters_run_in_turn(spark):
    random.seed(3)
    texts = [None, "", " ", "a b", "é" * 300, "W " * 250, " ".join(f"w{i}" for i in range(220)), " ".join(f"w{i}" for i in range(220)) + " #"]
    texts += [" ".join(random.choice(["Aa", "b", "ccc", "é|", f"x{i}"]) for i in range(random.randrange(150, 260))) for _ in range(12)]
    docs = [(i, random.choice(texts), random.choice([None, "", "s", "t"])) for i in random.sample(range(-500, 500), 180)]
    docs += [(None, texts[6], "s"), (None, texts[6], "s"), (docs[0][0], docs[0][1], "t"), (700, "copy" * 9, "s"), (701, "copy" * 9, "s")]
    labels = [(d[0], random.choice([0, 1, None]), random.choice([0, 1])) for d in docs[:120]] + [(9999, 1, 1)]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, mask int, part int").repartition(7)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_interactions(frame, marks).collect()
    want = plain(docs, labels)
    assert len(rows) == len(want)
    assert {(r.part, r.filter_order, r.step): tuple(r[n] for n in NAMES) for r in rows} == want
    assert filter_interactions(frame.limit(0), marks).count() == 0


def test_trie_keeps_the_smallest_id_of_each_text():
    random.seed(4)
    texts = ["".join(random.choices("ab", k=random.randrange(9))).encode() for _ in range(600)] + [b"x" * 5000, b"x" * 4999 + b"y"]
    trie, least = RadixTrie(), {}
    ends = [trie.insert(x, 1000 - i) for i, x in enumerate(texts)]
    for i, x in enumerate(texts):
        least[x] = min(least.get(x, 1000), 1000 - i)
    assert [trie.least[e] for e in ends] == [least[x] for x in texts]
    assert len(set(ends)) == len(least)


def test_ranges_are_cut_behind_a_common_beginning(spark):
    texts = [("shared beginning " * 20 + f"{i:04d}",) for i in range(400)] + [(None,), ("",)]
    starts = range_starts(spark.createDataFrame(texts, "text string"), "text", 8, per_range=50)
    assert len(starts) == 7 and starts == sorted(set(starts))
    assert sum(len(x) > 340 for x in starts) >= 6
