"""The corpus pipeline over stored documents."""

import os

import pytest

from tidings.llm.common import stored


def test_stages_keep_columns_and_take_effect(spark, odd):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4]
    assert docs.where("text rlike 'token = \"?[0-9a-f]{32}'").count() == 0
    pieces = corpus_pipeline.pack(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_different_texts_under_one_id_are_different_documents(spark):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, text("a"), "x"), (5, text("a"), "x"), (5, text("b"), "x"), (5, text("c"), "y"), (5, text("c"), "x"), (6, text("c") + " more", "x"), (7, None, "x"), (7, text("d"), "x"), (None, text("a"), "x")]
    kept = corpus_pipeline.drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[i] for i in (0, 2, 4, 6, 7, 8)]))
