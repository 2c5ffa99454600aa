"""Secrets in texts, told apart by who holds them.

Candidate credentials are found with regular expressions. A value that turns up
with several owners, or in many repositories of one, is a copied example; one that
a single owner holds in a few places looks live. Everything here is column
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpointed, read_table

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in order: name, pattern, group that holds the value, least length of the value.
KINDS = (
    ("assign", ASSIGN, 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("issued", r"(?:gh[oprsu]_|glpat-|npm_|sk_live_|xox[abprs]-|eyJ)[A-Za-z0-9_.-]{16,}", 0, 20),
)
BASE_KINDS = 3


def _found(text: Column, kind: int) -> Column:
    """Every match of one kind as (start, kind, end, value hash), in code points."""
    _, pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>").alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["before"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        value = F.regexp_extract(pair["match"], pattern, group)
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(value).alias("value"))
        kept = F.when(F.length(value) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(start["spans"])


def find_candidates(text: Column) -> Column:
    """All candidate secrets of a text, by start, then kind; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_found(text, k) for k in range(len(KINDS)))))


def value_owners(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """For each candidate value, how many repositories and owners hold it.

    Copies within one repository collapse before they are shuffled, so a value
    that a third of all texts hold stays small.
    """
    values = candidates.select(F.explode(F.array_distinct("_found.value")).alias("value"), repository, owner)
    named = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    held = values.groupBy("value", owner).agg(F.count_distinct(named).alias("n"))
    return held.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", max_owners: int = 1, max_repositories: int = 3) -> DataFrame:
    """Candidate secrets of each row, with the corpus-wide verdict on their values.

    Returns ``key``, ``_found`` (every candidate span) and ``_live``: hashes of
    values that at most ``max_owners`` distinct owners hold, in at most
    ``max_repositories`` repositories. Each ``key`` counts as a repository of its
    owner, and so do all rows without a key; a null owner counts as one owner. A
    null or empty text has no candidates. The spans are written to the shared
    folder once, so the patterns run over each text once.
    """
    found = checkpointed(docs.select(F.col(key), F.col(owner).alias("_owner"), find_candidates(F.col(text)).alias("_found")))
    owners = value_owners(found.where(F.size("_found") > 0), key, "_owner")
    live = owners.where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).select("value")
    held = found.select(F.col(key).alias("_holder"), F.explode("_found.value").alias("value")).distinct()
    verdicts = held.join(live, "value").groupBy("_holder").agg(F.collect_set("value").alias("_live"))
    nothing = F.array().cast("array<bigint>")
    same = F.col(key).eqNullSafe(F.col("_holder"))
    return found.join(verdicts, same, "left").select(key, "_found", F.coalesce("_live", nothing).alias("_live"))


def _reported(found: Column, live: Column) -> Column:
    """Base spans, and issued credentials that look live."""
    return F.filter(found, lambda x: (x["kind"] < BASE_KINDS) | F.array_contains(live, x["value"]))


def _count(kind: int) -> Column:
    return F.size(F.filter("_found", lambda x: x["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(name) for name, *_ in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every document; ``n_live`` of them are held by one source only."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    spans = _reported(F.col("_found"), F.col("_live"))
    base = F.filter("_found", lambda x: x["kind"] < BASE_KINDS)
    counts = [_count(k).alias(f"n_{KINDS[k][0]}") for k in range(BASE_KINDS)]
    live = F.size(F.filter("_found", lambda x: F.array_contains("_live", x["value"]))).cast("long")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"), live.alias("n_live")
    )


def without_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported secret replaced by ``mark``; all rows and columns stay.

    Spans return to their rows by a key made of the text's hash and ``key``, so
    rows may repeat a key or have none.
    """
    row = F.concat_ws(":", F.sha2(text, 256), F.col(key).cast("string"))
    keyed = docs.select(F.struct("*").alias("_document"), row.alias("_row"), F.col(text).alias("_text"), F.col(owner).alias("_source"))
    found = scan_secrets(keyed, "_row", "_text", "_source").where(F.size("_found") > 0)
    spans = found.select("_row", _reported(F.col("_found"), F.col("_live")).alias("_spans")).dropDuplicates(["_row"])
    whole = F.col("_text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        between = F.substr(whole, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(between, F.lit(mark)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substr(whole, done["at"] + 1))

    clean = F.when(F.col("_spans").isNull(), whole).otherwise(F.aggregate("_spans", start, step, finish))
    return keyed.join(spans, "_row", "left").select(F.col("_document").withField(text, clean).alias("_document")).select("_document.*")
