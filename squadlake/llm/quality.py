"""A document quality filter co-trained on text features and page metadata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm.copies import minhash_signature, with_duplicate_group
from squadlake.llm.corpus import document_key, stored
from squadlake.llm.cotraining import CoTrainedModel, co_train
from squadlake.llm.quality_features import (
    METADATA_SLOTS,
    SHAPE_SLOTS,
    metadata_view,
    select_discriminative_words,
    text_view,
)
from squadlake.operators.frames import with_group_totals
from squadlake.operators.keys import KeySet, fits_broadcast
from squadlake.operators.latest import first_per_key

# Page metadata columns, used when present in the input.
METADATA_COLUMNS = ("url", "source", "lang", "n_chars")

# Maps each rejection reason to its label column and the value that indicates the defect.
DEFECT_LABELS = {"low_quality": ("quality", 0), "toxic": ("toxic", 1)}

# Hold out one in this many labelled documents to calibrate the views and validate each round.
_HOLD_OUT_EVERY = 4

_CONSTANT_PENALTY = 1e-3
_TEXT_PENALTY = 0.05
_METADATA_PENALTY = 3.0


def _build_feature_views(
    docs: DataFrame, vocabulary: Sequence[str], metadata: Sequence[str]
) -> list[Column]:
    return [
        text_view(docs.sparkSession, vocabulary).alias("text_view"),
        metadata_view(docs, metadata).alias("metadata_view"),
    ]


@dataclass(frozen=True)
class QualityClassifier:
    """A pair of co-trained classifiers per defect. Scoring takes one pass and no shuffle."""

    vocabulary: Sequence[str]
    metadata: Sequence[str]
    faults: Mapping[str, CoTrainedModel]
    _own_views: DataFrame

    def _viewed(self, docs: DataFrame, passthrough_col: Column | str) -> DataFrame:
        return docs.select(
            passthrough_col, *_build_feature_views(docs, self.vocabulary, self.metadata)
        )

    def _judged(
        self, views: DataFrame, passthrough_col: str, threshold: float
    ) -> DataFrame:
        probabilities = (
            model.probability().alias(name) for name, model in self.faults.items()
        )
        keep = F.array_max(F.array(*self.faults)) <= threshold
        return views.select(passthrough_col, *probabilities).withColumn("keep", keep)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each ``doc_id`` with its probability for each defect and a ``keep`` flag.

        A document is kept unless any defect probability exceeds ``threshold``.
        """
        return self._judged(self._viewed(docs, "doc_id"), "doc_id", threshold)

    def own_scores(self, threshold: float = 0.5) -> DataFrame:
        """Return the :meth:`score` of the training corpus without re-reading its text."""
        return self._judged(self._own_views, "doc_id", threshold)

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that :meth:`score` keeps, with all their columns."""
        views = self._viewed(docs, F.struct("*").alias("row"))
        return self._judged(views, "row", threshold).filter("keep").select("row.*")


def _sampling_hash() -> Column:
    return F.xxhash64(document_key()).alias("draw")


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, tuple[str, int]],
    max_docs: int,
) -> DataFrame:
    """Sample up to ``max_docs`` documents by hash, each with its majority label for every defect.

    Duplicates with the same labels are reduced to one example. A duplicate with different labels
    is retained, since the few words that differ may be what causes the defect.
    """
    majority_votes = (
        (F.avg((F.col(column).cast("int") == value).cast("int")) >= 0.5).alias(name)
        for name, (column, value) in defects.items()
    )
    majority_labels = (
        labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*majority_votes)
    )
    doc_labels = KeySet(
        majority_labels.dropna(how="all", subset=list(defects)), ["doc_id"]
    )
    texts = docs.select("doc_id", "text")
    # If the labels are too large to broadcast, MinHashing every text is cheaper than shuffling it.
    if fits_broadcast(doc_labels.totals["size"]):
        texts = doc_labels.keep(texts)
    signatures = texts.select(
        "doc_id", _sampling_hash(), minhash_signature(docs.sparkSession).alias("sketch")
    )
    labelled = first_per_key(
        signatures.join(doc_labels.rows, "doc_id"), ["doc_id"], ["draw"]
    )
    # Hold out a group only if all members qualify, so heavily duplicated texts stay in training.
    held_out = F.bool_and(F.pmod(F.hash("doc_id"), _HOLD_OUT_EVERY) == 0)
    grouped = with_group_totals(
        with_duplicate_group(labelled), ["copy_group"], held_out=held_out
    )
    sort_key = F.xxhash64("doc_id")
    examples = first_per_key(grouped, ["copy_group", *defects], [sort_key])
    return stored(examples.orderBy(sort_key).limit(max_docs).drop("copy_group"))


def _build_penalties(
    vocabulary: Sequence[str], defect_words: Sequence[str]
) -> dict[str, np.ndarray]:
    feature_mask = [True] * SHAPE_SLOTS + list(
        map(set(defect_words).__contains__, vocabulary)
    )
    text_penalties = np.where(feature_mask, _TEXT_PENALTY, np.inf)
    metadata_penalties = np.full(METADATA_SLOTS, _METADATA_PENALTY)
    text_penalties[0] = metadata_penalties[0] = _CONSTANT_PENALTY
    return {"text_view": text_penalties, "metadata_view": metadata_penalties}


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, tuple[str, int]] = DEFECT_LABELS,
    metadata: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = 20_000,
    rounds: int = 3,
    per_round: int = 300,
    confidence: float = 0.95,
) -> QualityClassifier:
    """Co-train a classifier on ``docs``, using ``labels`` for a subset of them, keyed by ``doc_id``.

    At most ``max_labelled`` labelled documents are used, and each view gets about ``rounds``
    times ``per_round`` pseudo-labels, selected from all other documents at the given ``confidence``.
    Exact or near duplicates with the same labels count as one labelled document.

    Null labels and labels with a null ID are ignored. Multiple labels are resolved by majority
    vote, with ties counted as a defect. If documents share a labelled ID, only one is used. Defects
    and metadata with missing columns are skipped, and null metadata is a separate category. If no
    document is labelled as defective, the classifier keeps everything.
    """
    defects = {
        name: spec for name, spec in defects.items() if spec[0] in labels.columns
    }
    if not defects:
        raise ValueError("the labels have none of the columns that mark a fault")
    metadata = [name for name in metadata if name in docs.columns]
    sample = F.broadcast(_sample_labelled_docs(docs, labels, defects, max_labelled))
    join_keys = ["doc_id", "draw"]
    training_texts = docs.select("doc_id", _sampling_hash(), "text").join(
        sample.filter("NOT held_out"), join_keys
    )
    words = select_discriminative_words(
        first_per_key(training_texts, ["doc_id"], ["draw"]), list(defects)
    )
    vocabulary = sorted(set().union(*words.values()))
    views = docs.select(
        "doc_id", _sampling_hash(), *_build_feature_views(docs, vocabulary, metadata)
    )
    views = stored(views.join(sample, join_keys, "left"))

    def train_model(defect: str) -> CoTrainedModel:
        label = F.col(defect)
        labelled = first_per_key(views.filter(label.isNotNull()), ["doc_id"], ["draw"])
        return co_train(
            labelled.withColumn("label", label),
            views.filter(label.isNull()),
            _build_penalties(vocabulary, words[defect]),
            rounds,
            per_round,
            confidence,
        )

    models = {defect: train_model(defect) for defect in defects}
    return QualityClassifier(vocabulary, metadata, models, views)
