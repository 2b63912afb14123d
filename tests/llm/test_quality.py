"""Test the quality classifier on documents whose labels are held out from training."""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from squadlake.llm import logistic
from squadlake.llm.corpus import read_table
from squadlake.llm.cotraining import co_train
from squadlake.llm.jobs import quality_scores
from squadlake.llm.quality import train_quality_classifier
from squadlake.llm.quality_features import metadata_view
from squadlake.operators import keys
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, to_sorted_tuples

LABELS_DDL = "doc_id long, quality int, toxic int"


def test_logistic_fit_recovers_true_weights():
    values = np.random.default_rng(0).normal(size=(500, 3))
    true_weights = np.array([2.0, -1.0, 0.0])
    features = logistic.Examples.of(
        np.full(500, 3), np.tile(range(3), 500), values.ravel()
    )
    weights = logistic.fit(
        features, logistic.sigmoid(values @ true_weights), np.full(3, 1e-6)
    )
    assert weights == pytest.approx(true_weights, abs=0.02)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_classifier(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "1 - quality AS bad", "toxic AS rude"
    )
    predictions = model.score(docs_df).join(held_out_df, "doc_id").toPandas()
    assert ((predictions.low_quality > 0.5) == predictions.bad).mean() >= 0.97
    assert ((predictions.toxic > 0.5) == predictions.rude).mean() >= 0.95
    assert ((predictions.low_quality - predictions.bad) ** 2).mean() < 0.02
    assert predictions.keep[predictions.bad + predictions.rude == 0].mean() >= 0.98


def text_features(text: str, vocabulary: list[str]) -> np.ndarray:
    data = text.encode()
    punctuation = set(".,;:?'\"()-")
    words = re.findall(
        f"[^{re.escape(string.punctuation + string.whitespace)}]+", text.lower()
    )
    lines = data.splitlines()
    padded_words = f" {' '.join(set(words))} "
    symbols = set(string.punctuation) - punctuation
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        punctuation,
        symbols,
    )
    ratios = [
        *(sum(map(text.count, chars)) / (len(data) + 20) for chars in char_classes),
        (len(words) - len(set(words))) / (len(words) + 5),
        sum(a == b for a, b in zip(words, words[1:])) / (len(words) + 5),
        (len(lines) - len(set(lines))) / (len(lines) + 5),
        max(len(data) - len(zstandard.compress(data, 1)), 0) / (len(data) + 1),
    ]
    log_lengths = [
        np.log10(len(words) + 1),
        np.log2((len(data) + 30) / (len(words) + 5)),
        np.log10((len(data) + 1) / (len(lines) + 1)),
    ]
    term_counts = [
        padded_words.count(f" {t[:-1]}" if t.endswith("-") else f" {t} ")
        for t in vocabulary
    ]
    return np.array(
        [1, *np.multiply(ratios, 10), *log_lengths, *np.log2(np.add(term_counts, 1))]
    )


def test_job_scores_match_numpy_reference(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = train_quality_classifier(docs_df, labels_df)
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    rows = docs_df.select(
        "doc_id", "text", metadata_view(docs_df, model.metadata)["slot"]
    ).collect()
    assert len(scores) == len(rows)
    for doc_id, text, feature_indices in rows:
        features = text_features(text, model.vocabulary)
        probabilities = {}
        for target, classifier in model.faults.items():
            text_model = classifier.views["text_view"]
            metadata_model = classifier.views["metadata_view"]
            log_odds = (
                text_model.scale * (features @ text_model.weights)
                + text_model.shift
                - classifier.prior
            )
            log_odds += (
                metadata_model.scale * metadata_model.weights[feature_indices].sum()
                + metadata_model.shift
            )
            probabilities[target] = 1 / (1 + np.exp(-log_odds))
        expected = {
            "doc_id": doc_id,
            **probabilities,
            "keep": bool(max(probabilities.values()) <= 0.5),
        }
        assert scores[doc_id].asDict() == pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Load the sf0.1 sample, which is large enough to have toxic documents in all four languages."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return docs_df.join(labels_df, "doc_id")


def toxic_recall(labelled_df) -> dict[str, float]:
    training_df = labelled_df.where("doc_id % 4 <> 1")
    held_out_df = labelled_df.where("doc_id % 4 = 1 AND quality = 1")
    model = train_quality_classifier(
        training_df.drop("quality", "toxic"), training_df.drop("text")
    )
    predictions = (
        model.score(held_out_df)
        .select("doc_id", "keep")
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert predictions.keep[predictions.toxic == 0].mean() >= 0.98
    return (
        1 - predictions[predictions.toxic == 1].groupby("lang").keep.mean()
    ).to_dict()


@pytest.fixture(scope="module")
def recall_without_copies(labelled_docs) -> dict[str, float]:
    return toxic_recall(labelled_docs)


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_toxic_recall_meets_threshold_in_every_language(recall_without_copies, lang):
    assert recall_without_copies[lang] >= 0.8, recall_without_copies


@pytest.mark.parametrize(("original", "share"), [(6856, 0.01), (6196, 1 / 3)])
def test_duplicates_do_not_reduce_toxic_recall_in_any_language(
    spark, labelled_docs, recall_without_copies, original, share
):
    num_duplicates = round(
        labelled_docs.where("doc_id % 4 <> 1").count() * share / (1 - share)
    )
    # Synthetic duplicates of one labelled document; every second one gets a unique extra word.
    text_col = F.expr("IF(id % 2 = 0, text, concat(text, ' v', id))")
    duplicates_df = spark.range(num_duplicates).crossJoin(
        labelled_docs.where(F.col("doc_id") == original)
    )
    duplicates_df = duplicates_df.withColumns(
        {"doc_id": 10**6 + 4 * F.col("id"), "text": text_col}
    ).drop("id")
    recall = toxic_recall(labelled_docs.unionByName(duplicates_df))
    for lang in ("de", "en", "es", "fr"):
        assert recall[lang] >= recall_without_copies[lang] > 0, recall


def test_vocabulary_includes_every_predictive_word(spark):
    # The insults are synthetic.
    insults = [f"grr{n}" for n in range(300)]
    toxic_rows = [
        (n, f"{generate_text(n, 60)} {' '.join(insults[n % 10 :: 10])}")
        for n in range(200)
    ]
    clean_rows = [(n, generate_text(n, 90)) for n in range(200, 1000)]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n < 200)) for n in range(1000)], LABELS_DDL
    )
    model = train_quality_classifier(
        documents(spark, toxic_rows + clean_rows), labels_df, rounds=0
    )
    assert set(insults) <= set(model.vocabulary)


@pytest.mark.parametrize("broadcast_bytes", [keys.BROADCAST_BYTES, 0])
def test_stems_generalise_to_unseen_word_forms(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", broadcast_bytes)
    # Two synthetic insults: one whose variants each occur once, and one with a single spelling.
    rows = [
        (n, f"{generate_text(n, 80)} Grñex{string.ascii_lowercase[n % 26]}{n}!")
        for n in range(40)
    ]
    rows += [(n, generate_text(n, 80) + " wrzzlot" * (n < 80)) for n in range(40, 300)]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n < 80)) for n in range(5, 290)], LABELS_DDL
    )
    model = train_quality_classifier(documents(spark, rows), labels_df, rounds=0)
    assert {"grñe-", "grñex-"} < set(model.vocabulary)
    assert [term for term in model.vocabulary if not term.endswith("-")] == ["wrzzlot"]
    assert all(row.keep == (row.doc_id >= 80) for row in model.own_scores().collect())


def test_duplicates_count_once_in_training_sample_and_word_counts(spark):
    def make_near_duplicate(seed: int) -> str:
        words = [f"copied{n}" for n in range(150)]
        for pos in random.Random(seed).sample(range(150), 3):
            words[pos] = f"edit{seed}"
        return " ".join(words)

    # Synthetic data: an insult, near and exact duplicate texts, and a fully duplicated row.
    rows = [(n, generate_text(n, 80) + " grr" * (n < 30)) for n in range(90)]
    rows += [(n, make_near_duplicate(min(n, 600))) for n in range(100, 1100)]
    rows += [(2000, "one row that was delivered many times")] * 50
    labels = [(n, 1, int(n not in range(30, 90))) for n, _ in rows]
    model = train_quality_classifier(
        documents(spark, rows),
        spark.createDataFrame(labels, LABELS_DDL),
        max_labelled=92,
        rounds=0,
    )
    assert model.vocabulary == ["grr"]
    assert model.faults["toxic"].prior == pytest.approx(np.log((32 + 1) / (60 + 1)))


def test_co_training_learns_features_absent_from_labelled_data(spark):
    def make_rows(left: int, right: int, label: bool) -> list[dict]:
        views = [
            [{"slot": 0, "value": 1.0}, {"slot": slot, "value": 1.0}]
            for slot in (left, right)
        ]
        return [
            {"left": views[0], "right": views[1], "label": label, "held_out": False}
        ] * 60

    def create_df(*groups: list[dict]):
        rows = [row | {"draw": hash((n, 1))} for n, row in enumerate(sum(groups, []))]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    labelled_df = create_df(make_rows(1, 1, True), make_rows(2, 2, False))
    unlabelled_df = create_df(
        make_rows(1, 3, True),
        make_rows(3, 1, True),
        make_rows(2, 4, False),
        make_rows(4, 2, False),
    )
    held_out_df = create_df(make_rows(3, 3, True), make_rows(4, 4, False))

    def compute_max_error(rounds: int) -> float:
        penalties = dict.fromkeys(("left", "right"), np.full(5, 0.1))
        model = co_train(
            labelled_df, unlabelled_df, penalties, rounds, per_round=100, confidence=0.9
        )
        return held_out_df.agg(
            F.max(F.abs(model.probability() - F.col("label").cast("int")))
        ).first()[0]

    assert compute_max_error(0) > 0.45
    assert compute_max_error(2) < 0.05


def test_handles_edge_case_rows_and_labels(spark):
    spam_rows = [(n, "BUY!!! $$$ " * (20 + n)) for n in range(30)]
    clean_rows = [(n, generate_text(n, 40 + 3 * n)) for n in range(30, 120)]
    labels = [(n, int(n >= 30), None) for n in range(5, 110)]
    labels += [
        (None, 0, 0),
        (40, None, None),
        (41, 1, None),
        (41, 0, None),
        (9006, 1, 0),
        (777, 0, 1),
    ]
    docs_df = documents(spark, spam_rows + clean_rows + EDGE_CASE_ROWS)
    model = train_quality_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_DDL), rounds=1
    )
    scores = model.score(docs_df).collect()
    filtered_df = model.filter(docs_df)
    assert to_sorted_tuples(row[:1] for row in scores) == to_sorted_tuples(
        docs_df.select("doc_id")
    )
    assert all(0 <= row.low_quality <= 1 and 0 <= row.toxic <= 1 for row in scores)
    assert all(
        row.keep == (row.doc_id >= 30) for row in scores if row.doc_id in range(120)
    )
    assert to_sorted_tuples(model.own_scores()) == to_sorted_tuples(scores)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in scores if row.keep
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_filter_keeps_all_rows_without_labels_or_metadata(spark, rows):
    docs_df = documents(spark, rows).select("doc_id", "text")
    model = train_quality_classifier(
        docs_df, spark.createDataFrame([], LABELS_DDL), rounds=1
    )
    assert to_sorted_tuples(model.filter(docs_df)) == to_sorted_tuples(rows)
