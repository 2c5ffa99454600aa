"""Quartiles of rating times from stored sketches, against exact ranks."""

import bisect
import random

from marquee.plans.rating_times import QUARTILES, rating_time_quartiles, store_rating_times

SCHEMA = "delivery long, movieId long, timestamp long"


def check(found, rows):
    times = {}
    for _, movie, time in rows:
        if movie is not None and time is not None:
            times.setdefault(movie, []).append(time)
    assert {r.movieId: r.ratingCount for r in found} == {m: len(t) for m, t in times.items()}
    for r in found:
        own = sorted(times[r.movieId])
        for name, q in QUARTILES.items():
            value = round(r[name].timestamp())
            low, high = bisect.bisect_left(own, value), bisect.bisect_right(own, value)
            slack = 0.02 * len(own) + 1
            assert high > low and low - slack <= q * len(own) <= high + slack


def test_deliveries_add_up_and_may_be_stored_again(spark, scratch):
    random.seed(3)
    rows = [(d, random.choice([1, 1, 1, 1, 2, random.randrange(3, 60), None]), random.randrange(10**9)) for d in (1, 2, 3) for _ in range(8000)]
    rows += [(2, 5, None)] * 3 + [(3, 99, 7)]
    first = [r for r in rows if r[0] == 1]
    store_rating_times(spark.createDataFrame(first, SCHEMA), scratch)
    check(rating_time_quartiles(spark, scratch).collect(), first)
    # The second delivery comes again, corrected.
    store_rating_times(spark.createDataFrame([(2, 1000, 5)], SCHEMA), scratch)
    store_rating_times(spark.createDataFrame([r for r in rows if r[0] > 1], SCHEMA), scratch)
    check(rating_time_quartiles(spark, scratch).collect(), rows)
    check(rating_time_quartiles(spark, scratch, last=2).collect(), [r for r in rows if r[0] < 3])


def test_the_stored_deliveries_of_a_log(spark, data_root, scratch):
    arrivals = spark.read.parquet(f"{data_root}/sf0.001/rating_arrivals.parquet").select("delivery", "movieId", "timestamp")
    store_rating_times(arrivals, scratch)
    check(rating_time_quartiles(spark, scratch).collect(), [tuple(r) for r in arrivals.collect()])
