"""Catalogue line cleaning: the delivered line shapes, the quarantine and the file loader."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.errors import MarqueeError
from marquee.sources.catalogue import (
    catalogue_line_fields,
    clean_catalogue_lines,
    load_catalogue_files,
    rejected_catalogue_lines,
)

# Invented titles; each line shows one shape a delivery can hold.
LINES = [
    ("1,Alder (1995),Drama|War", (1, "Alder (1995)", "Drama|War")),
    ("2,Birch (1995),", (2, "Birch (1995)", "")),
    ("not a record", None),
    ('3,"Cedar (1995)",Comedy', (3, "Cedar (1995)", "Comedy")),
    ("4,Dogwood (1995)", (4, "Dogwood (1995)", "")),
    ('5,"Elm, The (1995)",War', (5, "Elm, The (1995)", "War")),
    ("6,Fir, The (1995),War", (6, "Fir", " The (1995)")),
    ('7,"Gum ""Tree"" (1995)",War', (7, "Gum Tree (1995)", "War")),
    ('8,Hazel,"Drama|War"', (8, "Hazel", '"Drama|War"')),
    ("9,Ivy,War,extra", (9, "Ivy", "War")),
    ("10,,War", (10, "", "War")),
    ("11,,", None),
    ('12,"Larch (1995),War', None),
    ("+13,Maple,War", (13, "Maple", "War")),
    ("14 ,Oak,War", None),
    ("2147483648,Pine,War", None),
    ("movieId,title,genres", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("15,Quince (2001),Drama\r", (15, "Quince (2001)", "Drama\r")),
    ("-16, Rowan ,Horror", (-16, " Rowan ", "Horror")),
    ("17.0,Spruce,War", None),
]

REASONS = {
    "not a record": "fields",
    "11,,": "fields",
    '12,"Larch (1995),War': "id",
    "14 ,Oak,War": "id",
    "2147483648,Pine,War": "id",
    "movieId,title,genres": "header",
    "": "blank",
    "   ": "blank",
    None: "blank",
    "17.0,Spruce,War": "id",
}


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_id bigint, value string")


def test_clean_lines_keep_parseable_rows_in_every_shape(lines):
    got = sorted(tuple(r) for r in clean_catalogue_lines(lines).collect())
    want = sorted(row for _, row in LINES if row is not None)
    assert got == want


def test_clean_lines_schema(lines):
    assert clean_catalogue_lines(lines).schema.simpleString() == "struct<movieId:int,title:string,genres:string>"


def test_rejected_lines_carry_the_first_failed_rule(lines):
    got = {r["value"]: r["reason"] for r in rejected_catalogue_lines(lines).collect()}
    assert got == REASONS


def test_kept_and_rejected_lines_partition_the_input(lines):
    kept = clean_catalogue_lines(lines).count()
    rejected = rejected_catalogue_lines(lines).count()
    assert kept + rejected == lines.count()


def java_split_fields(line: str) -> list[str]:
    """Split at commas with an even number of quotes after them; drop trailing empties."""
    fields = [""]
    for i, c in enumerate(line):
        if c == "," and line.count('"', i) % 2 == 0:
            fields.append("")
        else:
            fields[-1] += c
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def test_line_fields_match_a_plain_python_split(spark, data_root):
    for scale in ("sf0.001", "odd"):
        table = spark.read.parquet(f"{data_root}/{scale}/movie_lines.parquet")
        got = {r["line_id"]: (list(r["fields"]), r["nFields"]) for r in catalogue_line_fields(table).collect()}
        want = {
            r["line_id"]: (java_split_fields(r["value"]), len(java_split_fields(r["value"])))
            for r in table.where(F.col("value").isNotNull()).collect()
        }
        assert got == want


def test_line_fields_of_edge_lines(spark, lines):
    got = {r["line_id"]: list(r["fields"]) for r in catalogue_line_fields(lines).collect()}
    for i, (value, _) in enumerate(LINES):
        if value is not None:
            assert got[i] == java_split_fields(value), value
    assert got[LINES.index(("", None))] == []


def test_load_catalogue_files_reads_every_file(spark, scratch, lines):
    values = [v for v, _ in LINES if v is not None]
    for n, part in enumerate((values[:8], values[8:])):
        with open(os.path.join(scratch, f"part-{n}.csv"), "w", newline="") as fh:
            fh.write("".join(v + "\n" for v in part))
    got = sorted(tuple(r) for r in load_catalogue_files(spark, scratch).collect())
    assert got == sorted(row for _, row in LINES if row is not None)


@pytest.mark.parametrize("path", [None, "", "   "])
def test_load_catalogue_files_rejects_blank_paths(spark, path):
    with pytest.raises(MarqueeError):
        load_catalogue_files(spark, path)


def test_load_catalogue_files_fails_on_a_missing_path(spark, scratch):
    with pytest.raises(MarqueeError):
        load_catalogue_files(spark, os.path.join(scratch, "missing"))


def test_lines_with_very_many_quotes_are_split(spark):
    lines = [(1, '1,"' + 'a""b,' * 50_000 + '",Drama'), (2, '2,' + '"' * 100_001 + ",x")]
    got = catalogue_line_fields(spark.createDataFrame(lines, "line_id long, value string")).orderBy("line_id").collect()
    assert [r["nFields"] for r in got] == [3, 2]
