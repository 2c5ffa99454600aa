"""Data-quality and coverage reports over the catalogue and the ratings log.

One-row profiles are built as several narrow aggregates combined by a union
and one more aggregate, never by a cross join. Anything that needs ratings
per movie reads the per-movie totals, so hot movies collapse before a
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import genre_items, has_genre_list, release_year, year_candidates
from marquee.functions.catalogue import NO_GENRES
from marquee.operators.skew import heavy_keys, shuffle_partitions
from marquee.operators.totals import movie_totals
from marquee.plans import sqlparts
from marquee.plans.catalogue import catalogue_years


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row.

    Each part is padded with NULLs for the others' columns, the parts are
    stacked, and ``max`` keeps each column's one value.
    """
    columns = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])
        for p in parts
    ]
    stacked = reduce(DataFrame.unionByName, padded)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def _movie_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()


def orphan_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movieId, ratingRows, raters`` per rated id the catalogue does not know."""
    per_movie = (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("ratingRows"), F.count_distinct("userId").alias("raters"))
    )
    return per_movie.join(_movie_ids(movies), "movieId", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS ratingRows, count(DISTINCT userId) AS raters
FROM ratings WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies)
GROUP BY movieId
"""


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movieId, title, copies`` per catalogue id without any ratings row."""
    per_id = movies.groupBy("movieId").agg(F.min("title").alias("title"), F.count(F.lit(1)).alias("copies"))
    rated = movie_totals(ratings).select("movieId")
    return per_id.join(rated, "movieId", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT movieId, min(title) AS title, count(*) AS copies FROM movies
WHERE movieId NOT IN (SELECT movieId FROM ratings WHERE movieId IS NOT NULL)
GROUP BY movieId
"""


def duplicate_catalogue_ids(movies: DataFrame) -> DataFrame:
    """``movieId, copies, variants`` per id on two or more catalogue rows."""
    return (
        movies.groupBy("movieId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("title", "genres")).alias("variants"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_CATALOGUE_IDS_SQL = """
SELECT movieId, count(*) AS copies, count(DISTINCT (title, coalesce(genres, chr(0) || 'null'))) AS variants
FROM movies GROUP BY movieId HAVING count(*) >= 2
"""


def repeated_user_ratings(ratings: DataFrame) -> DataFrame:
    """User and movie pairs rated on two or more rows.

    Ratings are dealt by pair once, to small tasks that find both the distinct
    values and the pairs. Only users with more rows than such a task can have a
    pair that is too large for it; their rows are added up before they are dealt.
    """
    paired = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    tasks = 4 * shuffle_partitions(ratings)
    counts = paired.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busy = F.col("userId").isin(heavy_keys(counts, "userId", "n", share=1 / tasks))
    dealt_once = paired.where(~busy).repartition(tasks, "userId", "movieId")
    return _repeated_pairs(dealt_once).union(_repeated_pairs(paired.where(busy)))


def _repeated_pairs(paired: DataFrame) -> DataFrame:
    return (
        paired.groupBy("userId", "movieId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rating").alias("values"),
            F.min("timestamp").alias("firstTime"),
            F.max("timestamp").alias("lastTime"),
        )
        .where(F.col("rows") >= 2)
    )


REPEATED_USER_RATINGS_SQL = """
SELECT userId, movieId, count(*) AS rows, count(DISTINCT rating) AS "values",
       min(timestamp) AS firstTime, max(timestamp) AS lastTime
FROM ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
GROUP BY userId, movieId HAVING count(*) >= 2
"""


def off_scale(rating) -> F.Column:
    """True for a non-NULL rating that is NaN, outside 0.5-5.0 or off the half-star grid."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return r.isNotNull() & (F.isnan(r) | (r < 0.5) | (r > 5.0) | ((r * 2) != F.floor(r * 2)))


def rating_range_violations(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is missing, out of the 0.5-5.0 range, or off the half-star grid."""
    r = F.col("rating")
    problem = (
        F.when(r.isNull(), F.lit("missing"))
        .when(F.isnan(r) | (r < 0.5) | (r > 5.0), F.lit("range"))
        .when((r * 2) != F.floor(r * 2), F.lit("step"))
    )
    return ratings.select("userId", "movieId", "rating", "timestamp", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


RATING_RANGE_VIOLATIONS_SQL = """
SELECT userId, movieId, rating, timestamp,
       CASE WHEN rating IS NULL THEN 'missing'
            WHEN isnan(rating) OR rating < 0.5 OR rating > 5.0 THEN 'range'
            ELSE 'step' END AS problem
FROM ratings
WHERE rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2)
"""


def title_year_anomalies(movies: DataFrame) -> DataFrame:
    """Catalogue rows whose title gives no release year or more than one candidate."""
    return movies.select(
        "movieId",
        "title",
        year_candidates("title").alias("candidates"),
        release_year("title").alias("year"),
    ).where(F.col("candidates") != 1)


TITLE_YEAR_ANOMALIES_SQL = f"""
SELECT movieId, title, CAST(len(regexp_extract_all(title, '\\(([0-9]{{4}})\\)', 1)) AS INTEGER) AS candidates,
       {sqlparts.year()} AS year
FROM movies WHERE len(regexp_extract_all(title, '\\(([0-9]{{4}})\\)', 1)) <> 1
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def catalogue_quality_report(movies: DataFrame) -> DataFrame:
    """One-row profile of the catalogue."""
    g = F.col("genres")
    flags = movies.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(release_year("title").isNull()).alias("noYear"),
        _count_if(g == NO_GENRES).alias("sentinel"),
        _count_if(g == "").alias("emptyGenres"),
        _count_if(g.isNull()).alias("nullGenres"),
        _count_if(F.col("title") == "").alias("emptyTitle"),
    )
    ids = movies.select("movieId").distinct().agg(F.count("movieId").alias("ids"))
    repeats = (
        movies.groupBy("movieId", "title", "genres")
        .count()
        .agg(F.sum(F.col("count") - 1).alias("repeatedRows"))
    )
    row = one_row([flags, ids, repeats])
    return row.select(
        "rows",
        "ids",
        F.coalesce("repeatedRows", F.lit(0)).cast("bigint").alias("repeatedRows"),
        "noYear",
        "sentinel",
        "emptyGenres",
        "nullGenres",
        "emptyTitle",
    )


CATALOGUE_QUALITY_REPORT_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT movieId) AS ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT movieId, title, genres FROM movies)) AS repeatedRows,
       count(*) FILTER (WHERE {sqlparts.year()} IS NULL) AS noYear,
       count(*) FILTER (WHERE genres = '(no genres listed)') AS sentinel,
       count(*) FILTER (WHERE genres = '') AS emptyGenres,
       count(*) FILTER (WHERE genres IS NULL) AS nullGenres,
       count(*) FILTER (WHERE title = '') AS emptyTitle
FROM movies
"""


def ratings_quality_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One-row profile of the ratings log.

    Two passes: counts per movie, which meet the catalogue, and counts per
    whole row, which give the repeats and are then rolled up per rater.
    """
    known = _movie_ids(movies).withColumn("known", F.lit(True))
    flags = ["nullRating", "nullTime", "offScale"]
    per_movie = ratings.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("rating").isNull()).alias("nullRating"),
        _count_if(F.col("timestamp").isNull()).alias("nullTime"),
        _count_if(off_scale("rating")).alias("offScale"),
    )
    no_movie = F.col("movieId").isNull()
    counts = per_movie.join(known, "movieId", "left").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(no_movie, F.col("n"))).alias("nullMovie"),
        F.sum(F.when(~no_movie & F.col("known").isNull(), F.col("n"))).alias("orphanRows"),
        *[F.sum(c).alias(c) for c in flags],
    )
    whole_rows = ratings.groupBy("userId", "movieId", "rating", "timestamp").agg((F.count(F.lit(1)) - 1).alias("again"))
    raters = (
        whole_rows.groupBy("userId")
        .agg(F.sum("again").alias("again"))
        .agg(F.sum("again").alias("repeatedRows"), F.count("userId").alias("users"))
    )
    columns = ["rows", "repeatedRows", "nullRating", "nullMovie", "nullTime", "offScale", "orphanRows", "users"]
    return one_row([counts, raters]).select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])


RATINGS_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, movieId, rating, timestamp FROM ratings))
           AS repeatedRows,
       count(*) FILTER (WHERE rating IS NULL) AS nullRating,
       count(*) FILTER (WHERE movieId IS NULL) AS nullMovie,
       count(*) FILTER (WHERE timestamp IS NULL) AS nullTime,
       count(*) FILTER (WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5.0
                                                       OR rating * 2 <> floor(rating * 2))) AS offScale,
       count(*) FILTER (WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies))
           AS orphanRows,
       count(DISTINCT userId) AS users
FROM ratings
"""


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """``genre, rowsWith, idsWith`` per genre item used in the catalogue."""
    items = movies.where(has_genre_list("genres")).select(
        "movieId", F.explode(F.array_distinct(genre_items("genres"))).alias("genre")
    )
    return items.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rowsWith"), F.count_distinct("movieId").alias("idsWith")
    )


GENRE_VOCABULARY_SQL = f"""
SELECT genre, count(*) AS rowsWith, count(DISTINCT movieId) AS idsWith
FROM (SELECT movieId, unnest(list_distinct(string_split(genres, '|'))) AS genre
      FROM movies WHERE {sqlparts.LISTED})
GROUP BY genre
"""


def _coverage(movies: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    per_row = catalogue_years(movies).join(movie_totals(ratings).select("movieId", "rowCount"), "movieId", "left")
    return per_row.groupBy(key).agg(
        F.count(F.lit(1)).alias("catalogueRows"),
        F.count("rowCount").alias("ratedRows"),
        F.coalesce(F.sum("rowCount"), F.lit(0)).cast("bigint").alias("ratingRows"),
    )


def movies_per_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows, rated rows and paired ratings per release decade (NULL included)."""
    return _coverage(movies, ratings, "decade")


def year_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows, rated rows and paired ratings per release year, ascending."""
    return _coverage(movies, ratings, "year").where(F.col("year").isNotNull()).orderBy("year")


_COVERAGE_SQL = """
SELECT {key}, count(*) AS catalogueRows, count(t.n) AS ratedRows, coalesce(sum(t.n), 0) AS ratingRows
FROM (SELECT movieId, {year} AS year, {decade} AS decade FROM movies) m
LEFT JOIN (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId) t ON m.movieId = t.movieId
{where} GROUP BY {key} {order}
"""

MOVIES_PER_DECADE_SQL = _COVERAGE_SQL.format(
    key="decade", year=sqlparts.year(), decade=sqlparts.decade(), where="", order=""
)
YEAR_COVERAGE_SQL = _COVERAGE_SQL.format(
    key="year", year=sqlparts.year(), decade=sqlparts.decade(), where="WHERE year IS NOT NULL", order="ORDER BY year"
)
