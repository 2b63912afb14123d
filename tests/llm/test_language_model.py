"""Test the n-gram model against exact counts computed in plain Python. All texts are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from squadlake.llm import language_model
from squadlake.llm.jobs import language_model_scores
from squadlake.llm.language_model import LanguageModel, Smoothing, train_language_model
from squadlake.llm.log_bloom import LogFrequencyCode
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)
from tests.support.compare import assert_same_rows

# Enough bits per event to avoid Bloom filter false positives on the small test corpora.
HIGH_PRECISION_CODE = LogFrequencyCode(bits_per_event=48)

TRAINING_ROWS = [*((n, generate_text(n % 40, 80)) for n in range(60)), *EDGE_CASE_ROWS]
SCORED = [
    *TRAINING_ROWS,
    (500, generate_text(500, 200)),
    (501, "Never SEEN before"),
    (502, "A\x0bb\x1cc É é"),
]


def tokenize_text(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b" end"]


def expected_scores(
    training_rows: list[tuple], scoring_rows: list[tuple], smoothing=Smoothing()
) -> list[dict]:
    def get_ngrams(tokens: list[bytes], pos: int) -> list[tuple]:
        padded = [b" start"] * smoothing.order + tokens[
            max(pos - smoothing.order, 0) : pos + 1
        ]
        return [tuple(padded[-n:]) for n in range(1, smoothing.order + 1)]

    counts = Counter()
    for tokens in (tokenize_text(text) for _, text in training_rows):
        counts.update(
            ngram for pos in range(len(tokens)) for ngram in get_ngrams(tokens, pos)
        )
    total_tokens = sum(count for ngram, count in counts.items() if len(ngram) == 1)
    denominator = total_tokens + sum(len(ngram) == 1 for ngram in counts) + 1

    def quantised_count(ngram: tuple) -> float:
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    def probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        prob = (min(quantised_count(unigram), total_tokens) + 1) / denominator
        for ngram in higher_order_ngrams:
            context_count = (
                len(training_rows)
                if ngram[-2] == b" start"
                else quantised_count(ngram[:-1])
            )
            weight = smoothing.strength * max(context_count, 1) ** smoothing.growth
            prob = (min(quantised_count(ngram), context_count) + weight * prob) / (
                context_count + weight
            )
        return prob

    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(counts[token,] > 0 for token in tokens),
            "base_score": sum(
                math.log10((counts[token,] + 1) / denominator) for token in tokens
            ),
            "score": sum(
                math.log10(probability(*get_ngrams(tokens, pos)))
                for pos in range(len(tokens))
            ),
        }
        for doc_id, tokens in (
            (doc_id, tokenize_text(text)) for doc_id, text in scoring_rows
        )
    ]


@pytest.fixture(params=[2**22, 2**15], ids=["all broadcast", "two tiers"])
def many_shards(request, monkeypatch) -> None:
    monkeypatch.setattr(language_model, "SHARD_BYTES", 300_000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(language_model, "MAX_BROADCAST_GRAMS", request.param)
    monkeypatch.setattr(language_model, "_QUESTIONS_PER_TASK", 20_000)


def test_scores_match_quantised_exact_counts(spark, many_shards):
    model = train_language_model(
        documents(spark, TRAINING_ROWS), code=HIGH_PRECISION_CODE
    )
    assert model.shards.count() > 1
    assert_same_rows(
        model.score(documents(spark, SCORED)), expected_scores(TRAINING_ROWS, SCORED)
    )


def test_handles_empty_tables_and_empty_shards(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_GRAMS", 1)
    empty_df = documents(spark, [])
    rows = [(1, generate_text(1, 40)), (2, None)]
    assert_same_rows(
        train_language_model(empty_df).score(documents(spark, rows)),
        expected_scores([], rows),
    )
    monkeypatch.setattr(language_model, "SHARD_BYTES", 1)
    sparse_model = train_language_model(
        documents(spark, [(1, "ba")]), code=HIGH_PRECISION_CODE
    )
    assert_same_rows(
        sparse_model.score(documents(spark, rows)), expected_scores([(1, "ba")], rows)
    )
    assert sparse_model.score(empty_df).collect() == []


def test_broadcast_size_stays_bounded_as_shards_grow(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_GRAMS", 2000)
    sizes = []
    for num_docs in (10, 100):
        model = train_language_model(
            documents(spark, [(n, generate_text(n, 300)) for n in range(num_docs)])
        )
        totals_df = model.shards.selectExpr(
            "sum(length(frequent_levels))", "sum(length(filter))"
        )
        sizes.append(totals_df.first())
    assert all(0 < broadcast_size <= 2000 for broadcast_size, _ in sizes)
    assert sizes[1][1] > 8 * sizes[0][1]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    code = LogFrequencyCode()
    keys = np.arange(100_000, dtype=np.uint32)
    counts = np.where(keys < 50_000, 50_000 // (keys + 1), 0)
    estimated_levels = code.probe(code.fill(keys, code.level_of(counts)), keys)
    errors = estimated_levels.astype(int) - [
        int(count).bit_length() for count in counts
    ]
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.012
        and (errors > 1).mean() < 0.0005
    )


def test_job_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scores_df = language_model_scores(spark, sample_dir).cache()
    num_training_tokens = sum(len(tokenize_text(text)) for _, text in training_rows)
    training_ids = {doc_id for doc_id, _ in training_rows}
    expected = [
        row
        | {
            "held_out": row["doc_id"] not in training_ids,
            "train_tokens": num_training_tokens,
        }
        for row in expected_scores(training_rows, rows, Smoothing(order=1))
        if row.pop("score")
    ]
    assert_same_rows(scores_df.drop("score"), expected)
    held_out_totals = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert held_out_totals[1] < held_out_totals[0] < 0


@pytest.mark.parametrize("training", [TRAINING_ROWS, []])
def test_save_and_load_preserves_scores(spark, tmp_path, monkeypatch, training):
    monkeypatch.setattr(language_model, "MAX_BROADCAST_GRAMS", 2**17)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 2**18)
    code = LogFrequencyCode(base=1.5)
    model_path = str(tmp_path / "model")
    model = train_language_model(
        documents(spark, training), Smoothing(order=2, growth=0.5), code
    )
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, model_path)
    model.save(model_path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(model_path)
    docs_df = documents(spark, SCORED)
    assert to_sorted_tuples(
        LanguageModel.load(spark, model_path).score(docs_df)
    ) == to_sorted_tuples(model.score(docs_df))
