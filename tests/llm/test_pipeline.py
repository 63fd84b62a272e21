"""The corpus pipeline on odd rows made up for the test: nulls, empty, very long and repeated texts, an empty table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, component_id long"


def run(spark, folder, rows) -> list:
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    long = "the river walked slowly under green windows " * 20_000
    texts = [None, "", "  ", "123 !!!", "one lone stone in the garden", "One lone stone in the garden", long, long + "now",
             "ein ganz anderer Satz über den Fluss", "ein ganz anderer Satz über den Fluss"]
    rows = [(k, t, [None, "en", "de"][k % 3], f"src{k % 2}" if k % 4 else None, None, "clash", 7) for k, t in enumerate(texts)]
    kept = run(spark, tmp_path, rows)
    # Texts without a letter go, then copies (the largest id stays), then one of the two long near copies.
    assert {r["doc_id"] for r in kept} - {6, 7} <= {5, 9}
    assert all(r["n_tokens"] > 0 for r in kept)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pipeline_of_an_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []) == []


def test_stages_before_mixing_lose_no_distinct_text(spark):
    docs = spark.createDataFrame([(k, t, "en", "s", 1, "x", 1) for k, t in enumerate(
        ["morning light on the paper", "silver and stone over the river", "silver and stone over the river", "123"])], COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(r["doc_id"] for r in docs.collect()) == [0, 2]
