"""Removal of repeated byte strings, and the merge of sorted runs, against brute-force versions."""

import collections
import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.repeated_bytes import without_repeated_bytes
from marquee.llm.sorted_runs import merge, pack, unpack


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.text("ab", max_size=6), max_size=5), min_size=1, max_size=6))
def test_merge_sorts_and_knows_prefixes(runs):
    runs = [[x.encode() for x in run] for run in runs]
    order, prefix = merge([unpack(pack(run)[1], len(run)) for run in runs])
    joined = [x for run in runs for x in sorted(run)]
    got = [joined[i] for i in order]
    assert got == sorted(joined)
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert prefix.tolist() == [0, *map(common, got, got[1:])][: len(got)]


def plain(docs, window=200):
    seen = collections.Counter(t[p : p + window] for _, t in docs for p in range(len(t) - window + 1))
    out = []
    for i, t in docs:
        gone = bytearray(len(t))
        for p in range(len(t) - window + 1):
            if seen[t[p : p + window]] > 1:
                gone[p : p + window] = b"\1" * window
        spans = sum(1 for p, x in enumerate(gone) if x and not (p and gone[p - 1]))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, x in zip(t, gone) if not x)).hexdigest()))
    return sorted(out)


def test_removal_matches_brute_force(spark):
    random.seed(9)
    draw = lambda n: "".join(random.choices("abcdefgé 日", k=n))
    pool = [draw(random.randrange(150, 420)) for _ in range(8)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "a" * 700, "ab" * 300, pool[0] * 3]
    for _ in range(130):
        part = random.choice(pool)
        a = random.randrange(0, 60)
        part = part[a : len(part) - random.randrange(0, 60)]
        if random.random() < 0.4:
            k = random.randrange(len(part))
            part = part[:k] + "X" + part[k + 1 :]
        texts.append(draw(random.randrange(0, 200)) + part + draw(random.randrange(0, 200)))
    texts += [texts[40]] * 3
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string")
    got = without_repeated_bytes(frame).drop("kept").collect()
    assert sorted(map(tuple, got)) == plain([(i, (t or "").encode()) for i, t in docs])
    assert without_repeated_bytes(frame.limit(0)).count() == 0
