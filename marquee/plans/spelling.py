"""Catalogue names that differ by typing errors.

Two names that are few edits apart become the same text when at most as many
characters are taken out of each. So names meet in a join on year and what is
left of them: the rows grow with the names, and names meet only if they are
nearly alike, however many words they share.

A long name leaves too many such texts. It is cut into one piece more than edits
are allowed instead: at least one piece is untouched and stands in the other name,
moved by no more places than there are edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import shuffle_partitions
from marquee.operators.totals import movie_totals
from marquee.plans.films import film_key

#: A name may have one edit for every so many characters, up to the most.
CHARACTERS_PER_EDIT, MOST_EDITS = 5, 2
#: Names of so many characters are compared by pieces.
LONG = 40


def allowed_edits(length: Column) -> Column:
    """How many edits a name may be away from a shorter one of ``length`` characters."""
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")


def catalogue_names(movies: DataFrame) -> DataFrame:
    """``movieId, releaseYear, name`` of all titles with a year; case, spaces and a leading article don't count."""
    key = film_key("title")
    name = F.regexp_replace(F.substring(key, 6, 2**31 - 1), r"\A(the|an?) (?=.)", "")
    return movies.select("movieId", F.substring(key, 1, 4).cast("int").alias("releaseYear"), name.alias("name")).where("name IS NOT NULL").distinct()


def _shortened(names: DataFrame) -> DataFrame:
    """Each name with every text (``rest``) left of it with no more characters taken out than edits are allowed."""

    def without(place: str) -> Column:
        return F.expr(f"concat(substring(rest, 1, {place} - 1), substring(rest, {place} + 1))")

    # Place 0 takes out nothing; the second character stands before the first.
    first = names.withColumn("rest", F.col("name")).withColumn("i", F.explode(F.sequence(F.lit(0), F.length("name"))))
    first = first.withColumn("rest", F.when(F.col("i") > 0, without("i")).otherwise(F.col("rest")))
    more = F.when((F.col("i") > 1) & (allowed_edits(F.length("name")) > 1), F.sequence(F.lit(0), F.col("i") - 1)).otherwise(F.array(F.lit(0)))
    second = first.withColumn("j", F.explode(more))
    return second.select(*names.columns, F.when(F.col("j") > 0, without("j")).otherwise(F.col("rest")).alias("rest"))


def _pieces(names: DataFrame) -> DataFrame:
    """Each name with its pieces (``cut, number, piece``).

    It is cut as all names are that may be shorter by some edits, at every place
    to which edits may have moved the piece.
    """
    cuts = names.withColumn("less", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))).withColumn("cut", F.length("name") - F.col("less"))
    cuts = cuts.withColumn("edits", allowed_edits(F.col("cut"))).where("less <= edits")
    places = cuts.withColumn("shift", F.explode(F.sequence(-F.col("edits"), F.col("edits"))))
    places = places.withColumn("number", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    places = places.selectExpr("*", "int(number * cut div (edits + 1)) AS start", "int((number + 1) * cut div (edits + 1)) AS end")
    inside = places.where("start + shift >= 0 AND end + shift <= length(name)")
    return inside.select(*names.columns, "cut", "number", F.expr("substring(name, start + shift + 1, end - start)").alias("piece"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names (``releaseYear, name``, each once) of one year that are few edits apart.

    Returns ``releaseYear, name, other, edits``; ``name`` is the shorter, or the
    first in order. Names whose digits differ are parts of a series, not errors.
    """
    names = names.where(F.length("name") >= CHARACTERS_PER_EDIT).withColumn("digits", F.regexp_replace("name", "[^0-9]", ""))
    # Few bytes of names become many keys, so they are dealt to all tasks first.
    names = names.repartition(shuffle_partitions(names), "name")
    own = ("releaseYear", "name", "digits")
    short = _shortened(names.where(F.length("name") < LONG + MOST_EDITS)).select(*own, F.xxhash64("releaseYear", "digits", "rest").alias("key"))
    long = _pieces(names.where(F.length("name") >= LONG)).select(*own, F.xxhash64("releaseYear", "digits", "cut", "number", "piece").alias("key"))
    keys = short.union(long).select("releaseYear", "name", "digits", "key").distinct()
    # A name has hundreds of keys, too many to send whole to each task, whatever the size of the names suggests.
    others = keys.select("key", "releaseYear", "digits", F.col("name").alias("other"))
    met = keys.join(others.hint("merge"), ["key", "releaseYear", "digits"])
    # Names meet in both orders; one is kept.
    length, other = F.length("name"), F.length("other")
    met = met.where((length < other) | ((length == other) & (F.col("name") < F.col("other"))))
    edits = F.levenshtein("name", "other", MOST_EDITS)
    close = met.withColumn("edits", edits).where((F.col("edits") > 0) & (F.col("edits") <= allowed_edits(F.length("name"))))
    return close.select("releaseYear", "name", "other", "edits").distinct()


def misspelt_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Names that are probably typing errors of another name of the same year.

    The name with more ratings is taken as right, on a tie the first in order.
    Returns ``releaseYear, name, ratingCount, misspelt, misspeltRatingCount,
    edits``. A name's ratings are those of all its catalogue ids.
    """
    names = catalogue_names(movies)
    counts = names.join(movie_totals(ratings).select("movieId", "rowCount"), "movieId", "left")
    counts = counts.groupBy("releaseYear", "name").agg(F.coalesce(F.sum("rowCount"), F.lit(0)).alias("n"))
    pairs = similar_names(names.select("releaseYear", "name").distinct())
    pairs = pairs.join(counts, ["releaseYear", "name"]).withColumnRenamed("n", "own")
    pairs = pairs.join(counts.withColumnRenamed("name", "other"), ["releaseYear", "other"])
    # Structs compare by their fields in order: more ratings first, then the name.
    sides = F.array_sort(F.array(*(F.struct((-F.col(n)).alias("n"), F.col(c).alias("name")) for n, c in (("own", "name"), ("n", "other")))))
    right, wrong = sides[0], sides[1]
    return pairs.select(
        "releaseYear",
        right["name"].alias("name"),
        (-right["n"]).alias("ratingCount"),
        wrong["name"].alias("misspelt"),
        (-wrong["n"]).alias("misspeltRatingCount"),
        "edits",
    )


#: Compares bytes, so names beyond ASCII may be further apart than in the report.
MISSPELT_TITLES_SQL = """
WITH keys AS (
    SELECT DISTINCT movieId, CAST(regexp_extract(title, '\\(([0-9]{4})\\)', 1) AS INTEGER) AS releaseYear,
           trim(regexp_replace(lower(regexp_extract(title, '^(.*?)\\([0-9]{4}\\)', 1, 's')), '\\s+', ' ', 'g')) AS name
    FROM movies WHERE regexp_matches(title, '\\([0-9]{4}\\)')),
names AS (
    SELECT DISTINCT movieId, releaseYear, regexp_replace(regexp_replace(name, '^(.*), (the|an?)$', '\\2 \\1'), '^(the|an?) +(.)', '\\2') AS name
    FROM keys WHERE name <> ''),
counts AS (
    SELECT releaseYear, name, count(r.movieId) AS n FROM names LEFT JOIN ratings r USING (movieId) GROUP BY ALL)
SELECT a.releaseYear, a.name, a.n AS ratingCount, b.name AS misspelt, b.n AS misspeltRatingCount, levenshtein(a.name, b.name) AS edits
FROM counts a JOIN counts b ON a.releaseYear = b.releaseYear AND a.name <> b.name AND (a.n > b.n OR a.n = b.n AND a.name < b.name)
WHERE regexp_replace(a.name, '[^0-9]', '', 'g') = regexp_replace(b.name, '[^0-9]', '', 'g')
  AND levenshtein(a.name, b.name) <= least(2, floor(least(length(a.name), length(b.name)) / 5))
"""
