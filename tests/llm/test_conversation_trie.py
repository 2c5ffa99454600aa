"""The prefix tree against a plain version. All conversations here are made up for the test."""

import hashlib
import random

import pytest

from marquee.llm.conversation_trie import conversation_trie

NAMES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain(talks):
    """``talks``: the turns (role, text) of each conversation."""
    members, out = {}, set()
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(all(y[: len(x)] != x or y == x for y in below) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(ids), len(node), parent, len(ids), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def talks_of(n):
    random.seed(n)
    talks = {}
    for i in random.sample(range(-5000, 20000), n):
        begin = talks[random.choice(list(talks))][: random.randrange(7)] if talks and random.random() < 0.7 else []
        talks[i] = begin + [(random.choice(["user", "assistant", ""]), random.choice(["", "hi", "é😀", "why?", "no " * 9])) for _ in range(random.randrange(4))]
    return talks


@pytest.mark.parametrize("container", [1, 12, 256])
def test_nodes_match_a_plain_tree(spark, container):
    talks = talks_of(220)
    talks |= {30_000 + i: [("user", "hello")] * 3 for i in range(0, 20_000, 500)}  # copies over several ranges of ids
    talks |= {60_000 + i: [("user", "hello")] * (3 + i) for i in range(12)}
    rows = [(i, d, role or None, text or None, 5) for i, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", 5)]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = conversation_trie(frame, everyone=everyone, container=container).collect()
    want = plain(talks)
    assert len(found) == len(want)
    assert {tuple(r[x] for x in NAMES) for r in found} == want


def test_turns_without_a_number_come_first_and_an_empty_table_has_no_nodes(spark):
    frame = spark.createDataFrame([(1, 0, "user", "b"), (1, None, "user", "a"), (2, 7, "user", "a")], "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie(frame).collect()}
    assert found == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert conversation_trie(frame.limit(0)).count() == 0
