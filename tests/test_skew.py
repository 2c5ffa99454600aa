"""Salted joins give the plain join's rows while spreading hot keys."""

from pyspark.sql import functions as F

from marquee.operators.skew import heavy_keys, salted_join


def test_salted_join_equals_the_plain_join(spark):
    # One key holds most of the rows, as a very popular movie would.
    big = spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 50).alias("movieId"),
        F.col("id").alias("userId"),
    )
    small = spark.createDataFrame([(1, "Drama"), (1, "War"), (2, "Comedy"), (3, None), (99, "Horror")], "movieId long, genre string")
    counts = big.groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    hot = heavy_keys(counts, "movieId", "n", share=0.1)
    assert hot == [1]
    for how in ("inner", "left"):
        salted = salted_join(big, small, "movieId", hot, 8, how)
        plain = big.join(small, "movieId", how)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_heavy_keys_are_bounded_by_the_share(spark):
    counts = spark.createDataFrame([(i, 1) for i in range(1000)], "k long, n long")
    assert heavy_keys(counts, "k", "n", share=0.01) == []
    assert len(heavy_keys(counts, "k", "n", share=0.001)) == 1000


def test_ranks_of_a_group_spread_over_many_tasks(spark):
    from marquee.operators.ranking import rank_within

    # One group holds most rows, so the range partitioning splits it over tasks.
    df = spark.range(6000).select(
        F.when(F.col("id") < 5000, F.lit("big")).when(F.col("id") < 5990, F.lit("small")).otherwise(F.lit(None)).alias("g"),
        ((F.col("id") * 7919) % 6007).alias("v"),
    )
    ranked = rank_within(df, ["g"], [F.col("v").desc()]).collect()
    groups = {}
    for r in ranked:
        groups.setdefault(r["g"], []).append((r["v"], r["rank"]))
    for rows in groups.values():
        rows.sort(key=lambda t: -t[0])
        assert [rank for _, rank in rows] == list(range(1, len(rows) + 1))
    assert {g: len(rows) for g, rows in groups.items()} == {"big": 5000, "small": 990, None: 10}


def sessions_by_hand(rows, gap=1800):
    out = {}
    for user in {u for u, _, _ in rows}:
        times = sorted(((t, m) for u, m, t in rows if u == user and t is not None), key=lambda tm: tm[0])
        sessions, current = [], None
        for t, m in times:
            if current is None or t - current["last"] > gap:
                current = {"first": t, "last": t, "rows": 0, "movies": set()}
                sessions.append(current)
            current["last"] = t
            current["rows"] += 1
            if m is not None:
                current["movies"].add(m)
        for s in sessions:
            out[(user, s["first"])] = (s["last"] + gap, s["rows"], len(s["movies"]))
    return out


def test_sessions_of_one_very_active_rater(spark):
    from marquee.plans.users import user_rating_sessions

    # Invented activity: user 1 rates all day in bursts, users 2 and 3 rarely.
    rows = [(1, i % 97, 1_600_000_000 + (i // 40) * 4000 + (i % 40) * 30) for i in range(4000)]
    rows += [(1, None, 1_600_000_000), (1, 5, None), (2, 1, 1_600_000_100), (2, 1, 1_600_000_100), (3, 2, 1_600_999_999)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, timestamp bigint").withColumn("rating", F.lit(4.0))
    got = {
        (r["userId"], int(r["sessionStart"].timestamp())): (int(r["sessionEnd"].timestamp()), r["ratingRows"], r["movies"])
        for r in user_rating_sessions(df).collect()
    }
    assert got == sessions_by_hand(rows)


def test_sessions_count_movies_without_joining_the_ratings_again(spark):
    from marquee.plans.users import user_rating_sessions

    rows = [(1, 5, 4.0, 0), (1, 5, 3.0, 0), (1, 6, 4.0, 1800), (1, None, 4.0, 1900), (1, 5, 4.0, 3701), (2, None, 1.0, 7), (2, 5, 1.0, None)]
    sessions = user_rating_sessions(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    got = sorted((r.userId, int(r.sessionStart.timestamp()), r.ratingRows, r.movies) for r in sessions.collect())
    assert got == [(1, 0, 4, 2), (1, 3701, 1, 1), (2, 7, 1, 0)]
    plan = spark._jvm.PythonSQLUtils.explainString(sessions._jdf.queryExecution(), "simple")
    assert plan.split("Initial Plan")[-1].count("Join [") == 1


def test_only_raters_with_many_ratings_are_stored_for_their_sessions(spark, monkeypatch):
    from marquee.plans import users

    stored, store = [], users.checkpointed
    monkeypatch.setattr(users, "checkpointed", lambda df: stored.append(df.count()) or store(df))
    rows = [(u, None if i == 3 else i % 2, 1_600_000_000 + i // 2 * 1801) for u in range(40) for i in range(u % 7)] + [(1, 1, None), (None, 1, 5)]
    for busy in ([], [(50, i % 9, 1_600_000_000 + i * i) for i in range(2000)]):
        df = spark.createDataFrame(rows + busy, "userId bigint, movieId bigint, timestamp bigint")
        sessions = users.user_rating_sessions(df)
        got = {(r[0], int(r[1].timestamp())): (int(r[2].timestamp()), r[3], r[4]) for r in sessions.collect()}
        assert got == sessions_by_hand([r for r in rows + busy if r[0] is not None])
    assert stored == [0, 2000]
    plan = spark._jvm.PythonSQLUtils.explainString(sessions._jdf.queryExecution(), "simple").split("Initial Plan")[-1]
    assert plan.split("Scan ")[0].count("Exchange ") == 1  # ratings of all others move once


def test_sums_in_cells_leave_the_pairs_where_they_are(spark):
    from marquee.operators.skew import stored_in_cells

    rows = [(u, m) for u in range(30) for m in range(u % 5, 40, 3)] + [(1, 1)] * 50
    values = spark.createDataFrame([(m, float(m)) for m in range(40)], "movieId long, p double")
    with stored_in_cells(spark.createDataFrame(rows, "userId long, movieId long"), "userId", "movieId") as pairs:
        sums = pairs.sums(values, "movieId", "p", "c")
        plan = spark._jvm.PythonSQLUtils.explainString(sums._jdf.queryExecution(), "simple")
        got = {r.userId: r.c for r in sums.collect()}
    assert "Bucketed: true" in plan
    assert got == {u: sum(m for v, m in rows if v == u) for u in range(30)}


def test_latest_ratings_of_large_logs_are_dealt_to_more_tasks(spark, monkeypatch):
    from marquee.operators import skew
    from marquee.plans.analytics import latest_rating_per_user_movie

    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    ratings = spark.createDataFrame([(i, i % 7, 3.0, i) for i in range(1000)], "userId long, movieId long, rating double, timestamp long")
    found = latest_rating_per_user_movie(ratings)
    assert found.rdd.getNumPartitions() == 20 and found.count() == 1000


def test_genres_of_large_logs_are_added_up_in_more_tasks(spark, monkeypatch):
    from marquee.operators import skew
    from marquee.plans.users import user_top_genre

    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    ratings = spark.createDataFrame([(i, i % 7, 3.0, i) for i in range(1000)], "userId long, movieId long, rating double, timestamp long")
    movies = spark.createDataFrame([(i, "t", "a|b") for i in range(7)], "movieId long, title string, genres string")
    found = user_top_genre(movies, ratings)
    assert found.rdd.getNumPartitions() == 20 and found.count() == 1000


def test_liked_movies_of_large_logs_are_listed_in_more_tasks(spark, monkeypatch):
    from marquee.operators import skew
    from marquee.plans import together

    parts, store = [], together.checkpointed
    monkeypatch.setattr(skew, "TASK_ROWS", 50)
    monkeypatch.setattr(together, "checkpointed", lambda df: parts.append(df.rdd.getNumPartitions()) or store(df))
    ratings = spark.createDataFrame([(i // 2, i % 2, 4.0, i) for i in range(600)], "userId long, movieId long, rating double, timestamp long")
    assert [(r.movieIds, r.raters) for r in together.films_liked_together(ratings).collect()] == [([0, 1], 300)]
    assert parts[0] == 12
