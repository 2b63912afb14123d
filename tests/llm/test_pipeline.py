"""End-to-end tests for the corpus pipeline. The email address and spam texts are synthetic."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, to_sorted_tuples


def write_corpus(spark, data_dir, rows, labels) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, generate_text(999, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 60 + 5 * n)) for n in range(100)]
    spam_rows = [(n, f"BUY {n}!!! $$$ " * (n - 90)) for n in range(100, 130)]
    toxic_rows = [
        (n, f"{generate_text(n, 3 * n - 350)} you nincompoop") for n in range(130, 160)
    ]
    dirty_rows = [
        (200, clean_rows[50][1]),
        (201, f"{clean_rows[99][1]} more"),
        (202, f"{generate_text(202, 90)} {generate_text(999, 30)}"),
        (203, f"{generate_text(203, 90)} ann@example.com"),
    ]
    edge_cases = EDGE_CASE_ROWS[3:5] + EDGE_CASE_ROWS[6:9]
    labels = [
        (n, int(n not in range(100, 130)), int(n >= 130)) for n in range(160) if n % 5
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + spam_rows + toxic_rows + dirty_rows + edge_cases,
        labels,
    )
    expected = {*clean_rows, *edge_cases, (203, f"{generate_text(203, 90)} [EMAIL]")}
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(
        encoded_df.select("doc_id", "decoded_sha256")
    ) == to_sorted_tuples(digests)


def test_pipeline_handles_null_empty_and_very_long_texts(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [(9006, 1, 0)])
    blank_rows = {row for row in EDGE_CASE_ROWS if not (row[1] or "").strip()}
    expected = {*EDGE_CASE_ROWS} - blank_rows | {(9001, "")}
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in expected
    ]
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(
        encoded_df.select("doc_id", "decoded_sha256")
    ) == to_sorted_tuples(digests)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
