"""Front-coded sorted runs of byte strings, and their merge by a loser tree.

A run stores each string as the length of the prefix it shares with the one
before it, and the rest. The merge keeps, for the next string of each run, how
much of it is known to equal the last string that came out. Of two strings the
one that shares more is smaller; only if both share the same are they compared,
and then from that place on. No known prefix is compared again.
"""

from __future__ import annotations

import numpy as np


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    high = min(len(a), len(b))
    if a[known:high] == b[known:high]:
        return high
    while known < high - 1:
        middle = (known + high) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle
    return known


def pack(strings: list[bytes]) -> tuple[np.ndarray, bytes]:
    """The order of ``strings`` when sorted, and the front-coded run of them."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    ranked = [strings[i] for i in order]
    same = [0, *map(shared, ranked, ranked[1:])][: len(ranked)]
    sizes = [len(x) for x in ranked]
    tails = b"".join(x[k:] for x, k in zip(ranked, same, strict=True))
    return np.array(order, np.int64), np.array([same, sizes], np.uint32).tobytes() + tails


def unpack(run: bytes, n: int) -> tuple[list[bytes], list[int]]:
    """The ``n`` strings of a run and the prefix each shares with the one before it."""
    same, sizes = np.frombuffer(run, np.uint32, 2 * n).reshape(2, n).tolist()
    at, last, out = 8 * n, b"", []
    for k, size in zip(same, sizes, strict=True):
        last = last[:k] + run[at : at + size - k]
        at += size - k
        out.append(last)
    return out, same


def merge(runs: list[tuple[list[bytes], list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs: places in the joined runs in order, and the prefix each shares with the one before."""
    width = 1 << max(0, len(runs) - 1).bit_length()
    offsets = np.cumsum([0, *(len(strings) for strings, _ in runs)]).tolist()
    strings = [x for x, _ in runs] + [[]] * (width - len(runs))
    shares = [x for _, x in runs] + [[]] * (width - len(runs))
    at, known = [0] * width, [0] * width
    losers = [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser's known prefix is then the one it shares with the winner."""
        if at[a] == len(strings[a]):
            return b, a
        if at[b] == len(strings[b]):
            return a, b
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = strings[a][at[a]], strings[b][at[b]]
        same = shared(x, y, known[a])
        if same == len(x) or (same < len(y) and x[same] < y[same]):
            known[b] = same
            return a, b
        known[a] = same
        return b, a

    def build(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner, order, prefix = build(1), [], []
    for _ in range(offsets[-1]):
        order.append(offsets[winner] + at[winner])
        prefix.append(known[winner])
        at[winner] += 1
        if at[winner] < len(strings[winner]):
            known[winner] = shares[winner][at[winner]]
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return np.array(order, np.int64), np.array(prefix, np.int64)
