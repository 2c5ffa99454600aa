"""Models on the ratings log, checked against exact answers computed without Spark."""

import math
import re

import numpy as np
import pytest

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


def union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, movie in edges:
        a, b = find(("u", user)), find(("m", movie))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for nodes in groups.values():
        movies = [n[1] for n in nodes if n[0] == "m"]
        users = [n for n in nodes if n[0] == "u"]
        for m in movies:
            out[m] = (min(movies), len(users), len(movies))
    return out


def exact_biases(rows, lam=10.0):
    """Solve the regularised least-squares normal equations densely."""
    users = sorted({u for u, _, _ in rows})
    movies = sorted({m for _, m, _ in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    mu = sum(r for _, _, r in rows) / len(rows)
    n = len(users) + len(movies)
    a = np.eye(n) * lam
    b = np.zeros(n)
    for u, m, r in rows:
        i, j = ui[u], mi[m]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r - mu
        b[j] += r - mu
    x = np.linalg.solve(a, b)
    return mu, {("user", u): x[ui[u]] for u in users} | {("movie", m): x[mi[m]] for m in movies}


def test_only_films_with_several_ids_are_linked(spark, monkeypatch):
    from marquee.operators import components
    from marquee.plans.films import film_ids

    stored, linked = [], components._linked
    monkeypatch.setattr(components, "_linked", lambda links, *names: stored.append(links.count()) or linked(links, *names))
    titles = [(i, f"Film {max(i, 1)} (1999)") for i in range(40)]
    films = {r.movieId: r.filmId for r in film_ids(spark.createDataFrame(titles, "movieId long, title string")).collect()}
    assert films == {i: i if i != 1 else 0 for i in range(40)}
    assert stored == [2]


def test_labels_of_a_catalogue_are_not_sent_through_the_driver(spark, monkeypatch):
    from marquee.operators import components
    from marquee.plans.films import film_ids

    plans, store = [], components.checkpointed

    def run_plan(df):
        return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    monkeypatch.setattr(components, "checkpointed", lambda df: (store(df), plans.append(run_plan(df)))[0])
    # Ids 2i and 2i + 1 are one film, and a second title of id 2 links films 0 and 2.
    titles = [(i, f"Film {i // 2} (1999)") for i in range(40)] + [(2, "Film 0 (1999)")]
    films = film_ids(spark.createDataFrame(titles, "movieId long, title string"))
    assert {r.movieId: r.filmId for r in films.collect()} == {i: 0 if i < 4 else i - i % 2 for i in range(40)}
    sent = re.findall(r"BroadcastHashJoin \[(\w+)#", "\n".join([*plans, run_plan(films)]))
    assert len(plans) > 3 and set(sent) <= {"label"}  # only labels that lead on to another one
