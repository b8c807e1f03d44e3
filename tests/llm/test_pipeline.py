"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    spark.createDataFrame([(1, "what is the boiling point of water at sea level in kelvin")],
                          "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good + " jane@example.org", 7, "a", "b", "c"), (2, "too short", 8, "d", "e", "f"),
            (3, None, None, None, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, n_words long, kept string, leaks string, spans string")
    for stage in (corpus_pipeline.keep_good_text, corpus_pipeline.drop_benchmark_leaks,
                  corpus_pipeline.redact_personal_data):
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert [tuple(row) for row in docs.collect()] == [(1, good + " [email]", 7, "a", "b", "c")]
