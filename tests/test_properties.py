"""Property checks: random inputs against plain-Python models of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import quote_aware_fields, strict_int32
from marquee.operators.ranking import rank_within

# Invented line fragments, dense in the characters the splitting rules care about.
LINE_CHARS = st.sampled_from(list('a,"1 |\r-+é'))
LINES = st.lists(st.text(LINE_CHARS, max_size=24), min_size=1, max_size=60)


def split_model(line: str) -> list[str]:
    fields = re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*\Z)', line)
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def int_model(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_fields_follow_the_quote_rule(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", quote_aware_fields("v").alias("f")).collect()}
    assert got == {i: split_model(v) for i, v in enumerate(lines)}


ID_TEXT = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.text(st.sampled_from(list("+-0129 .x")), max_size=12),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(ID_TEXT, min_size=1, max_size=80))
def test_ids_are_signed_ascii_digits_within_32_bits(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_int32(F.col("t")).alias("v")).collect()}
    assert got == {i: int_model(t) for i, t in enumerate(texts)}


ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)), min_size=1, max_size=300)


@settings(max_examples=6, deadline=None)
@given(ROWS)
def test_ranks_equal_a_sort_per_group(spark, rows):
    numbered = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(numbered, "g string, v int, i int")
    got = {r["i"]: r["rank"] for r in rank_within(df, ["g"], [F.col("v").desc(), F.col("i").asc()]).collect()}
    want = {}
    for group in {g for g, _, _ in numbered}:
        members = sorted((row for row in numbered if row[0] == group), key=lambda row: (-row[1], row[2]))
        want.update({row[2]: n for n, row in enumerate(members, start=1)})
    assert got == want
