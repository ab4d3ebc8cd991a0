"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

DOCS = "doc_id long, text string, source string, n_chars long"


def test_documents_with_text_of_their_own_stay_without_their_repeated_lines(spark):
    shared = "This line stands in every one of them"
    texts = {1: f"{shared}\nRead more", 2: f"{shared}\nBlue ceramic teapot", 3: f"{shared}\nRead more", 4: shared,
             5: f"{shared}\n\n--", 6: f"{shared}\nread MORE\nTwo cups", 7: "Read more"}
    docs = spark.createDataFrame([(n, text, None, len(text)) for n, text in texts.items()], DOCS)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    left = {1: texts[1], 2: "Blue ceramic teapot", 6: "read MORE\nTwo cups", 7: "Read more"}
    assert found == {n: (text, len(text)) for n, text in left.items()}


def test_documents_with_a_short_benchmark_item_go(spark, tmp_path):
    items = [("a", "which river flows through ancient Thebes"), ("b", "what is it")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Quiz: which river flows through ancient Thebes?", "But what is it for", "Which river flows through Thebes"]
    docs = spark.createDataFrame([(n, text, None, len(text)) for n, text in enumerate(texts)], DOCS)
    assert {r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 2}
