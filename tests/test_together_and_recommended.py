"""Groups of movies liked together and recommendations, against plain versions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from marquee.plans.together import films_liked_together

SCHEMA = "userId long, movieId long, rating double, timestamp long"


def test_groups_match_a_count_of_all_subsets(spark):
    random.seed(9)
    likes = {u: set(random.sample(range(9), random.randrange(7))) | ({20, 21, 22} if u % 3 else set()) for u in range(240)}
    rows = [(u, m, 4.0 if m in liked else 3.5, 5) for u, liked in likes.items() for m in [*range(9), 20, 21, 22]]
    rows += [(u, 0, 5.0, 4) for u in range(240)] + rows[:50] + [(1, None, 5.0, 9), (999, 3, 5.5, 1)]  # earlier, repeated and unusable rows
    found = films_liked_together(spark.createDataFrame(rows, SCHEMA)).collect()
    counts = Counter(c for liked in likes.values() for n in range(1, 13) for c in combinations(sorted(liked), n))
    want = {g: n for g, n in counts.items() if len(g) > 1 and n >= 20}
    assert {tuple(r.movieIds): r.raters for r in found} == want and len(found) == len(want)
    for r in found:
        expected = 240 * np.prod([counts[(m,)] / 240 for m in r.movieIds])
        assert r.lift == pytest.approx(r.raters / expected)
    assert films_liked_together(spark.createDataFrame([], SCHEMA)).count() == 0
