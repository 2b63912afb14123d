"""Co-training of two classifiers on separate feature views (Blum and Mitchell, 1998).

In every round, Spark scores all unlabelled rows under both views. One view's high-confidence
predictions become pseudo-labelled examples for the other. Models are fitted only on the labelled
and pseudo-labelled examples, whose number is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.llm import logistic
from squadlake.llm.expressions import constant_array
from squadlake.llm.sampling import stratified_sample

# Sample weight of a pseudo-label relative to a true label.
_PSEUDO_LABEL_WEIGHT = 0.25


@dataclass(frozen=True)
class ViewModel:
    """A linear classifier on one view, with the scale and shift that calibrate its log-odds."""

    weights: np.ndarray
    scale: float
    shift: float
    held_out_loss: float
    pseudo_labels: int

    def log_odds(self, features: Column) -> Column:
        """Return the calibrated log-odds for a view's features."""
        weights = constant_array(self.weights.tolist(), "double")
        margin = F.aggregate(
            features, F.lit(0.0), lambda acc, x: acc + weights[x["slot"]] * x["value"]
        )
        return margin * self.scale + self.shift


@dataclass(frozen=True)
class CoTrainedModel:
    """Per-view classifiers keyed by feature column name, and the label's prior log-odds."""

    views: Mapping[str, ViewModel]
    prior: float

    def probability(self) -> Column:
        """Return the combined probability, adding each view's log-likelihood ratio to the prior."""
        evidence = (
            model.log_odds(F.col(name)) - self.prior
            for name, model in self.views.items()
        )
        return 1 / (1 + F.exp(-self.prior - sum(evidence)))


def _build_examples(
    table: pa.Table, view: str, feature_mask: np.ndarray
) -> tuple[logistic.Examples, np.ndarray]:
    features = table[view].combine_chunks()
    slots, values = (field.to_numpy() for field in features.flatten().flatten())
    row_indices = pc.list_parent_indices(features).to_numpy()
    is_enabled = feature_mask[slots]
    lengths = np.bincount(row_indices[is_enabled], minlength=len(table))
    targets = table["label"].to_numpy().astype(float)
    return logistic.Examples.of(lengths, slots[is_enabled], values[is_enabled]), targets


def _fit_view(
    view: str,
    penalty: np.ndarray,
    labelled: pa.Table,
    pseudo_labelled: pa.Table,
    initial_weights: np.ndarray | None,
) -> ViewModel:
    """Fit on the training examples and calibrate on the held-out ones with Platt scaling."""
    feature_mask = np.isfinite(penalty)
    is_held_out = pc.field("held_out")
    labelled_train = labelled.filter(~is_held_out).select([view, "label"])
    train = pa.concat_tables(
        [
            labelled_train,
            pseudo_labelled.select([view, "label"]).cast(labelled_train.schema),
        ]
    )
    sample_weights = np.where(
        np.arange(len(train)) < len(labelled_train), 1, _PSEUDO_LABEL_WEIGHT
    )
    weights = logistic.fit(
        *_build_examples(train, view, feature_mask),
        np.where(feature_mask, penalty, 1),
        sample_weights,
        start=initial_weights,
    )
    examples, targets = _build_examples(
        labelled.filter(is_held_out), view, feature_mask
    )
    margins = examples.margins(weights)
    platt_features = logistic.Examples.of(
        np.full(len(margins), 2),
        np.tile([0, 1], len(margins)),
        np.column_stack([margins, np.ones_like(margins)]).ravel(),
    )
    scale, shift = logistic.fit(
        platt_features, targets, np.ones(2), expected=np.array([1.0, 0.0])
    ).tolist()
    loss = float(logistic.log_loss(scale * margins + shift, targets).sum())
    return ViewModel(weights, scale, shift, loss, len(pseudo_labelled))


def _select_pseudo_labels(
    unlabelled_df: DataFrame, model: CoTrainedModel, confidence: float, sample_size: int
) -> pa.Table:
    """Select pseudo-labels for each ``learner`` view from the other view's confident predictions.

    Rows where the learner confidently disagrees are excluded. About ``sample_size`` rows per view
    are sampled by hash, stratified by the class prior.
    """
    first_view, second_view = model.views
    threshold = math.log(confidence / (1 - confidence))

    def build_candidate(teacher: str, learner: str) -> Column:
        teacher_logit = F.col("odds")[teacher]
        learner_logit = F.col("odds")[learner]
        pseudo_label = F.struct(
            F.lit(learner).alias("learner"), (teacher_logit > 0).alias("label")
        )
        return F.when(
            (F.abs(teacher_logit) >= threshold)
            & (learner_logit * F.signum(teacher_logit) > -threshold),
            pseudo_label,
        )

    logits = F.struct(
        *(view.log_odds(F.col(name)).alias(name) for name, view in model.views.items())
    )
    candidates = F.array_compact(
        F.array(
            build_candidate(first_view, second_view),
            build_candidate(second_view, first_view),
        )
    )
    num_positives = math.ceil(sample_size / (1 + math.exp(-model.prior)))
    quota = F.when(F.col("label"), num_positives).otherwise(sample_size - num_positives)
    scored_df = unlabelled_df.select(
        first_view, second_view, "draw", logits.alias("odds")
    )
    candidates_df = scored_df.select(
        first_view, second_view, "draw", F.inline(candidates)
    )
    return stratified_sample(
        candidates_df, ["learner", "label"], F.col("draw"), quota, 2 * sample_size
    )


def co_train(
    labelled_df: DataFrame,
    unlabelled_df: DataFrame,
    penalties: Mapping[str, np.ndarray],
    num_rounds: int,
    per_round: int,
    confidence: float,
) -> CoTrainedModel:
    """Co-train the two views named in ``penalties``. An infinite penalty excludes a feature slot.

    Both DataFrames need the view columns and a hash column, ``draw``. ``labelled_df``, whose size
    the caller must bound, also needs boolean ``label`` and ``held_out`` columns. Each round
    reselects the pseudo-labels, taking ``per_round`` more than the last. A view's update is
    rejected if it increases the held-out loss, so a weak view cannot degrade a strong one.
    """
    labelled = labelled_df.toArrow().sort_by("draw")
    num_positives = pc.sum(labelled["label"], min_count=0).as_py()
    prior = math.log((num_positives + 1) / (len(labelled) - num_positives + 1))
    views = {
        name: _fit_view(name, penalties[name], labelled, labelled[:0], None)
        for name in penalties
    }
    for round_num in range(1, num_rounds + 1):
        pseudo_labels = _select_pseudo_labels(
            unlabelled_df,
            CoTrainedModel(views, prior),
            confidence,
            round_num * per_round,
        )
        for name, previous in views.items():
            if len(view_labels := pseudo_labels.filter(pc.field("learner") == name)):
                updated = _fit_view(
                    name, penalties[name], labelled, view_labels, previous.weights
                )
                views[name] = (
                    updated
                    if updated.held_out_loss <= previous.held_out_loss
                    else previous
                )
    return CoTrainedModel(views, prior)
