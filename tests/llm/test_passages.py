"""Removal of repeated passages against a brute-force version."""

import hashlib
import random

from marquee.llm.passages import repeated_passages


def plain(docs, window=20):
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        words = (text or "").encode().split()
        gone = set()
        for p in range(len(words) - window + 1):
            run = tuple(words[p : p + window])
            if run in seen:
                gone |= set(range(p, p + window))
            seen.add(run)
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_removal_matches_brute_force(spark):
    random.seed(5)
    pool = [[f"é{random.randrange(400)}" for _ in range(random.randrange(15, 40))] for _ in range(12)]
    docs = [(0, None), (1, ""), (2, " \n"), (3, "a " * 60), (4, "a " * 19), (-5, "a " * 20), (900, " ".join(pool[0] * 3))]
    for i in range(10, 200):
        words = [f"w{random.randrange(3000)}" for _ in range(random.randrange(0, 50))]
        words += random.choice(pool) + [f"w{random.randrange(3000)}" for _ in range(random.randrange(0, 30))]
        docs.append((i, (" " if i % 2 else "\n\t").join(words)))
    docs += [(300, docs[50][1]), (301, docs[50][1])]
    random.shuffle(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(frame).collect()}
    assert got == plain(docs)
    assert repeated_passages(frame.limit(0)).count() == 0
