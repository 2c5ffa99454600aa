"""The whole pipeline on a few documents made up for the test."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, scratch):
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 90))
    item = " ".join(f"q{i}" for i in range(20))
    docs = [
        (1, text(0), "en", "a", 0),
        (2, text(0) + " end", "en", "b", 0),
        (3, text(500) + " password=abcdefghijkl1", "en", None, None),
        (4, text(900) + " " + item, "en", "c", 0),
        (5, "same words " * 80, None, "c", 0),
        (6, None, "en", "c", 0),
    ]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {1, 3}
    assert got[3].text == text(500) + " [secret]" and got[3].n_chars == len(got[3].text)
    assert all(len(r.token_ids) == r.n_tokens > 0 for r in got.values())
