"""Further reports: decades, genres, leaderboards with support, histograms.

All of them roll up the per-movie totals, or per-(movie, rating) counts for
histograms, so the catalogue side of every join has one row per movie and
catalogue row, and hot movies collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import genre_items, has_genre_list, tidy_genre_items
from marquee.operators.ranking import best_per_group, top_k_per_group
from marquee.operators.skew import dealt
from marquee.operators.totals import TOTAL_COLUMNS, movie_totals, roll_up, with_mean
from marquee.plans import sqlparts
from marquee.plans.catalogue import dated_movies


def _by_mean(count: str, *ties: str) -> list:
    return [F.col("avgRating").desc_nulls_last(), F.col(count).desc(), *[F.col(t).asc() for t in ties]]


def _titles(movies: DataFrame) -> DataFrame:
    """``movieId, title``: the smallest title of each catalogue id."""
    return movies.groupBy("movieId").agg(F.min("title").alias("title"))


# -- decades ---------------------------------------------------------------------------


def genre_summary_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``decade, genre, avgRating, ratingCount`` over movies with a release year."""
    rows = dated_movies(movies, None, True).join(movie_totals(ratings), "movieId")
    items = rows.select("decade", F.explode(genre_items("genres")).alias("genre"), *TOTAL_COLUMNS)
    return with_mean(roll_up(items, ["decade", "genre"])).select(
        "decade", "genre", "avgRating", F.col("rowCount").alias("ratingCount")
    )


GENRE_SUMMARY_BY_DECADE_SQL = f"""
SELECT g.decade, g.genre, {sqlparts.round2('avg(r.rating)')} AS avgRating, count(*) AS ratingCount
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
WHERE g.year IS NOT NULL GROUP BY g.decade, g.genre
"""


def top_genre_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per decade the genre with most ratings, then best mean, then name; by decade."""
    stats = genre_summary_by_decade(movies, ratings)
    order = [F.col("ratingCount").desc(), F.col("avgRating").desc_nulls_last(), F.col("genre").asc()]
    return best_per_group(stats, ["decade"], order).orderBy("decade")


TOP_GENRE_BY_DECADE_SQL = f"""
SELECT decade, genre, avgRating, ratingCount FROM (
    SELECT *, row_number() OVER (PARTITION BY decade
        ORDER BY ratingCount DESC, avgRating DESC NULLS LAST, genre) AS n
    FROM ({GENRE_SUMMARY_BY_DECADE_SQL})) WHERE n = 1 ORDER BY decade
"""


def genre_share_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each genre's share of the genre-tagged ratings of its decade.

    The window sums the small per-(decade, genre) table, one partition per
    decade.
    """
    stats = genre_summary_by_decade(movies, ratings)
    total = F.sum("ratingCount").over(Window.partitionBy("decade"))
    return stats.select("decade", "genre", "ratingCount", (F.col("ratingCount") / total).alias("share"))


GENRE_SHARE_BY_DECADE_SQL = f"""
SELECT decade, genre, ratingCount, ratingCount / sum(ratingCount) OVER (PARTITION BY decade) AS share
FROM ({GENRE_SUMMARY_BY_DECADE_SQL})
"""


def most_rated_movie_per_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release year, the catalogue movie with the most ratings; by year."""
    rows = dated_movies(movies, None, False).join(movie_totals(ratings), "movieId")
    stats = with_mean(roll_up(rows, ["year", "movieId", "title"])).withColumnRenamed("rowCount", "ratingCount")
    order = [
        F.col("ratingCount").desc(),
        F.col("avgRating").desc_nulls_last(),
        F.col("movieId").asc(),
        F.col("title").asc(),
    ]
    best = best_per_group(stats, ["year"], order)
    return best.select("year", "movieId", "title", "ratingCount", "avgRating").orderBy("year")


MOST_RATED_MOVIE_PER_YEAR_SQL = f"""
SELECT year, movieId, title, ratingCount, avgRating FROM (
    SELECT *, row_number() OVER (PARTITION BY year
        ORDER BY ratingCount DESC, avgRating DESC NULLS LAST, movieId, title) AS n
    FROM (SELECT m.year, m.movieId, m.title, count(*) AS ratingCount,
                 {sqlparts.round2('avg(r.rating)')} AS avgRating
          FROM (SELECT movieId, title, {sqlparts.year()} AS year FROM movies) m
          JOIN ratings r ON m.movieId = r.movieId
          WHERE m.year IS NOT NULL GROUP BY m.year, m.movieId, m.title))
WHERE n = 1 ORDER BY year
"""


# -- leaderboards with support ---------------------------------------------------------


def top_movies_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The ``k`` best-rated movies of each genre among those with ``min_ratings`` ratings."""
    rows = (
        movies.where(has_genre_list("genres"))
        .select("movieId", "title", "genres")
        .join(movie_totals(ratings), "movieId")
    )
    items = rows.select(F.explode(genre_items("genres")).alias("genre"), "movieId", "title", *TOTAL_COLUMNS)
    stats = with_mean(roll_up(items, ["genre", "movieId", "title"])).withColumnRenamed("rowCount", "ratingCount")
    qualified = stats.where(F.col("ratingCount") >= min_ratings)
    ranked = top_k_per_group(qualified, ["genre"], _by_mean("ratingCount", "movieId", "title"), k)
    return ranked.select("genre", "rank", "movieId", "title", "avgRating", "ratingCount")


TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, rank, movieId, title, avgRating, ratingCount FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre
        ORDER BY avgRating DESC NULLS LAST, ratingCount DESC, movieId, title) AS INTEGER) AS rank
    FROM (SELECT g.genre, g.movieId, g.title, {sqlparts.round2('avg(r.rating)')} AS avgRating,
                 count(*) AS ratingCount
          FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
          GROUP BY g.genre, g.movieId, g.title HAVING count(*) >= 50))
WHERE rank <= 10
"""


def _global_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows overall, ranked 1 to ``k``.

    The sort and limit run as one top-k per task before a single merge, and
    the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_rated_movies_with_support(
    movies: DataFrame, ratings: DataFrame, k: int = 20, min_ratings: int = 50
) -> DataFrame:
    """The ``k`` best-rated catalogue movies among those with ``min_ratings`` ratings."""
    stats = with_mean(movie_totals(ratings).join(_titles(movies), "movieId"))
    qualified = stats.where(F.col("rowCount") >= min_ratings).withColumnRenamed("rowCount", "ratingCount")
    ranked = _global_top(qualified, _by_mean("ratingCount", "movieId"), k)
    return ranked.select("rank", "movieId", "title", "avgRating", "ratingCount").orderBy("rank")


TOP_RATED_MOVIES_WITH_SUPPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avgRating DESC NULLS LAST, ratingCount DESC, movieId) AS INTEGER) AS rank,
       movieId, title, avgRating, ratingCount
FROM (SELECT r.movieId, m.title, {sqlparts.round2('avg(r.rating)')} AS avgRating, count(*) AS ratingCount
      FROM ratings r JOIN (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId) m
        ON r.movieId = m.movieId
      GROUP BY r.movieId, m.title HAVING count(*) >= 50)
ORDER BY rank LIMIT 20
"""


def most_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` catalogue movies with the most ratings, with their distinct raters.

    Distinct raters are counted only for the ``k`` winners: the winner ids, at
    most ``k`` rows, are broadcast to filter the log before the count.
    """
    counts = movie_totals(ratings).select("movieId", F.col("rowCount").alias("ratingCount"))
    top = _global_top(counts.join(_titles(movies), "movieId"), [F.col("ratingCount").desc(), F.col("movieId")], k)
    raters = (
        ratings.join(F.broadcast(top.select("movieId")), "movieId", "left_semi")
        .groupBy("movieId")
        .agg(F.count_distinct("userId").alias("raters"))
    )
    return top.join(raters, "movieId").select("rank", "movieId", "title", "ratingCount", "raters").orderBy("rank")


MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ratingCount DESC, movieId) AS INTEGER) AS rank,
       movieId, title, ratingCount, raters
FROM (SELECT r.movieId, m.title, count(*) AS ratingCount, count(DISTINCT r.userId) AS raters
      FROM ratings r JOIN (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId) m
        ON r.movieId = m.movieId GROUP BY r.movieId, m.title)
ORDER BY rank LIMIT 100
"""


# -- genres and histograms -------------------------------------------------------------


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """``genreA, genreB, movies, rows`` for every pair of items listed together.

    Pairs are formed inside one catalogue row's own list, taken as a set, so
    the work per row is bounded by that list's length and no shuffle is
    needed before the final aggregate.
    """
    items = F.array_distinct(genre_items("genres"))
    pairs = F.flatten(
        F.transform(items, lambda a: F.transform(F.filter(items, lambda b: a < b), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    exploded = movies.where(has_genre_list("genres")).select("movieId", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.a").alias("genreA"), F.col("p.b").alias("genreB")).agg(
        F.count_distinct("movieId").alias("movies"), F.count(F.lit(1)).alias("rows")
    )


GENRE_COOCCURRENCE_SQL = f"""
WITH items AS (
    SELECT row_number() OVER () AS rid, movieId, list_distinct(string_split(genres, '|')) AS g
    FROM movies WHERE {sqlparts.LISTED}),
one AS (SELECT rid, movieId, unnest(g) AS genre FROM items)
SELECT a.genre AS genreA, b.genre AS genreB, count(DISTINCT a.movieId) AS movies, count(*) AS rows
FROM one a JOIN one b ON a.rid = b.rid AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """``rating, ratingRows, share`` per distinct value, NULL and NaN included."""
    hist = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("ratingRows"))
    total = hist.agg(F.sum("ratingRows")).scalar()
    return hist.select("rating", "ratingRows", (F.col("ratingRows") / total).alias("share"))


RATING_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS ratingRows, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def _movie_rating_counts(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_rating_distribution(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, rating, ratingRows``: a histogram of rating values per genre item."""
    rows = (
        movies.where(has_genre_list("genres"))
        .select("movieId", "genres")
        .join(_movie_rating_counts(ratings), "movieId")
    )
    items = rows.select(F.explode(genre_items("genres")).alias("genre"), "rating", "n")
    return items.groupBy("genre", "rating").agg(F.sum("n").alias("ratingRows"))


GENRE_RATING_DISTRIBUTION_SQL = f"""
SELECT g.genre, r.rating, count(*) AS ratingRows
FROM ({sqlparts.GENRE_ITEMS}) g JOIN ratings r ON g.movieId = r.movieId
GROUP BY g.genre, r.rating
"""


def approx_rating_quantiles_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre, q25, q50, q75`` of the non-NULL ratings of each genre item.

    Each quantile is the smallest value whose cumulative count reaches the
    exact rank, read off the per-genre histogram of rating values, so it is
    always a value present in the data. The histogram has one row per
    distinct rating value and genre, which stays small however many ratings
    there are.
    """
    hist = genre_rating_distribution(movies, ratings)
    genres = hist.select("genre").distinct()
    rated = hist.where(F.col("rating").isNotNull())
    w = Window.partitionBy("genre").orderBy("rating")
    cum = rated.select(
        "genre",
        "rating",
        F.sum("ratingRows").over(w).alias("upTo"),
        F.sum("ratingRows").over(Window.partitionBy("genre")).alias("n"),
    )
    picks = cum.groupBy("genre").agg(
        *[
            F.min(F.when(F.col("upTo") >= F.col("n") * q, F.col("rating"))).alias(name)
            for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
        ]
    )
    return genres.join(picks, "genre", "left")


def rating_spread_per_movie(ratings: DataFrame, min_rated: int = 20) -> DataFrame:
    """Mean, population deviation, minimum and maximum per movie with ``min_rated`` ratings."""
    stats = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(
            F.count("rating").alias("rated"),
            F.avg("rating").alias("mean"),
            F.stddev_pop("rating").alias("stddev"),
            F.min("rating").alias("minRating"),
            F.max("rating").alias("maxRating"),
        )
    )
    return stats.where(F.col("rated") >= min_rated)


RATING_SPREAD_PER_MOVIE_SQL = """
SELECT movieId, count(rating) AS rated, avg(rating) AS mean, stddev_pop(rating) AS stddev,
       min(rating) AS minRating, max(rating) AS maxRating
FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(rating) >= 20
"""


def genre_summary_normalised(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Genre summary over tidied names: trimmed, lower-cased, non-empty, once per row."""
    rows = (
        movies.where(F.col("genres").isNotNull())
        .select("movieId", tidy_genre_items("genres").alias("items"))
        .join(movie_totals(ratings), "movieId")
    )
    items = rows.select(F.explode("items").alias("genre"), *TOTAL_COLUMNS)
    return with_mean(roll_up(items, ["genre"])).select(
        "genre", "avgRating", F.col("rowCount").alias("ratingCount")
    )


GENRE_SUMMARY_NORMALISED_SQL = f"""
SELECT g.genre, {sqlparts.round2('avg(r.rating)')} AS avgRating, count(*) AS ratingCount
FROM (SELECT movieId, unnest(list_distinct(list_filter(
          list_transform(string_split(genres, '|'), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))),
          lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre
      FROM movies WHERE genres IS NOT NULL) g
JOIN ratings r ON g.movieId = r.movieId GROUP BY g.genre
"""


# -- current opinions --------------------------------------------------------------------


def latest_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """The latest row of every (userId, movieId) pair.

    Latest is the largest timestamp with NULL earliest, then the largest
    rating with NULL lowest (and NaN highest, as Spark orders doubles), which is
    how Spark orders a struct of both. Its ``max`` runs over sorted rows, so a
    task needs memory for a sort that can spill, not for hash tables of all its
    pairs. Dealt by pair first, the rows are shuffled once, to more tasks the more there are.
    """
    rows = dealt(ratings.where(F.col("movieId").isNotNull()), ratings.count(), "userId", "movieId")
    latest = rows.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("latest"))
    return latest.select("userId", "movieId", "latest.rating", "latest.timestamp")


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, movieId
        ORDER BY timestamp DESC NULLS LAST, rating DESC NULLS LAST) AS n
    FROM ratings WHERE movieId IS NOT NULL) WHERE n = 1
"""


def movie_summary_latest_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalogue id: mean and count over each user's latest rating only."""
    totals = movie_totals(latest_rating_per_user_movie(ratings))
    return with_mean(totals.join(_titles(movies), "movieId")).select(
        "movieId", "title", "avgRating", F.col("rowCount").alias("ratingCount")
    )


MOVIE_SUMMARY_LATEST_RATINGS_SQL = f"""
SELECT l.movieId, m.title, {sqlparts.round2('avg(l.rating)')} AS avgRating, count(*) AS ratingCount
FROM ({LATEST_RATING_PER_USER_MOVIE_SQL}) l
JOIN (SELECT movieId, min(title) AS title FROM movies GROUP BY movieId) m ON l.movieId = m.movieId
GROUP BY l.movieId, m.title
"""
