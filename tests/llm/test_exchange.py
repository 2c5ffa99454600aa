"""How documents are dealt into blocks."""

from pyspark.sql import functions as F

from marquee.llm import exchange
from marquee.llm.exchange import Blocks
from marquee.llm.passages import repeated_passages


def test_long_texts_are_spread_over_more_blocks(spark, monkeypatch):
    monkeypatch.setattr(exchange, "BYTES_PER_BLOCK", 100_000)
    passage = " ".join(f"p{i}" for i in range(30))
    docs = spark.range(60).select("id", F.concat(F.repeat(F.concat(F.lit("w"), "id", F.lit(" ")), F.lit(20_000)), F.lit(passage)).alias("text"))
    blocks = Blocks(docs, "id", "text")
    assert blocks.count > 40
    sizes = blocks.docs.groupBy("block").agg(F.sum(F.octet_length("text")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] < 8 * 100_000
    # The passage stays in the first document and goes from all others, as each run of one word does within a text.
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages(docs.withColumnRenamed("id", "doc_id")).collect()}
    assert found == {i: (20_030, 19_999 + 30 * (i > 0)) for i in range(60)}
    assert Blocks(docs.limit(0), "id", "text").count == 1
