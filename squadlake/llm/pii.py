"""PII detection and redaction using weak supervision, with no hand-labeled data.

1. Regex, gazetteer and context labelers vote on every candidate span in the corpus.
2. Spark counts the occurrences of each vote pattern. Expectation-maximisation then estimates each
   labeler's reliability from those counts (Dawid and Skene, 1979).
3. The reliability-weighted votes become soft labels for a span classifier. It also uses span shape
   and context words as features, so it can score spans on which the labelers abstain or disagree.

Email addresses, IP addresses, card numbers and phone numbers that pass strict validation are
always treated as PII.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm import logistic
from squadlake.llm.arrays import to_python_list, flatten_list_array
from squadlake.llm.corpus import stored, text_as_utf8
from squadlake.llm.pii_candidates import KINDS, Candidate, candidates
from squadlake.llm.pii_labelers import LABELERS, Gazetteer, Mention
from squadlake.llm.sampling import stratified_sample
from squadlake.llm.workers import map_texts

_NUM_FEATURE_SLOTS = 2**16

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of spans.
_PRIOR_RELIABILITY, _PRIOR_SPANS = 0.75, 10
# Clip reliabilities so that a single vote is never conclusive and never gets a negative weight.
_RELIABILITY_RANGE = (0.5, 0.99)
_MAX_ITERATIONS = 500

_SPANS_SCHEMA = "array<struct<kind string, start int, stop int, base boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "stop": pa.int32(), "base": pa.bool_()}
)
_EVIDENCE_SCHEMA = "array<struct<votes array<byte>, features array<int>>>"
_EVIDENCE_TYPE = pa.struct(
    {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)

_SHAPE_PARTS = re.compile(r"(\d+)|[^\W\d]+")


def _extract_evidence(
    text: str, candidate: Candidate, gazetteer: Gazetteer
) -> tuple[list[int], list[int]]:
    """Return the labeler votes and feature slots for a candidate span."""
    mention = Mention.of(text, candidate)
    votes = [labeler(mention, gazetteer) for labeler in LABELERS]
    shape = _SHAPE_PARTS.sub(lambda match: "9" if match[1] else "a", mention.text)
    features = [
        f"shape {shape}",
        f"length {len(mention.text).bit_length()}",
        *(f"before {word}" for word in mention.before[-2:]),
        *(f"after {word}" for word in mention.after),
    ]
    num_vote_slots = 2 * len(LABELERS)
    hashes = (zlib.crc32(f"{mention.kind} {feature}".encode()) for feature in features)
    vote_slots = [2 * i + (vote < 0) for i, vote in enumerate(votes) if vote]
    return votes, vote_slots + [
        num_vote_slots + h % (_NUM_FEATURE_SLOTS - num_vote_slots) for h in hashes
    ]


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy from the distinct vote patterns and their counts.

    Assumes that labeler errors are independent and that a span is PII with prior probability 0.5.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    num_votes = counts @ (votes != 0)
    for _ in range(_MAX_ITERATIONS):
        pii_probs = logistic.sigmoid(votes @ _log_odds(reliabilities))
        num_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (num_correct + _PRIOR_SPANS * _PRIOR_RELIABILITY) / (
            num_votes + _PRIOR_SPANS
        )
        previous = reliabilities
        reliabilities = estimate.clip(*_RELIABILITY_RANGE)
        if np.allclose(previous, reliabilities, rtol=0, atol=1e-6):
            break
    return reliabilities


def _redact_spans(text: str, spans: Sequence[Candidate]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.stop)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiDetector:
    """A trained span classifier and its labeler reliabilities. Inference requires no shuffle."""

    reliabilities: Mapping[str, float]
    weights: np.ndarray
    gazetteer: Gazetteer
    threshold: float

    def _spans(self, text: str) -> list[Candidate]:
        """Select all base spans, then greedily add above-threshold spans that cover new text."""
        if not (candidate_spans := candidates(text)):
            return []

        def score_span(span: Candidate) -> float:
            if span.base:
                return np.inf
            return logistic.sigmoid(
                self.weights[_extract_evidence(text, span, self.gazetteer)[1]].sum()
            )

        spans, covered = [], np.zeros(len(text), bool)
        for score, span in sorted(
            ((score_span(span), span) for span in candidate_spans), reverse=True
        ):
            span_slice = slice(span.start, span.stop)
            if span.base or (score > self.threshold and not covered[span_slice].all()):
                covered[span_slice] = True
                spans.append(span)
        return sorted(
            spans, key=lambda span: (KINDS.index(span.kind), span.start, span.stop)
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its PII ``spans`` (``kind``, ``start``, ``stop``, ``base``).

        Offsets are in code points. Spans are sorted by kind in ``KINDS`` order, then by start, and
        may overlap. Null or empty texts have no spans, duplicate rows get identical results, and
        only the ID and text columns are read. Each task must fit its longest text and that text's
        spans in memory.
        """

        def detect_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self._spans, to_python_list(texts)), pa.list_(_SPAN_TYPE)
            )

        spans_col = map_texts(
            docs.sparkSession, text_as_utf8(), lambda: detect_batch, _SPANS_SCHEMA
        )
        return docs.select("doc_id", spans_col.alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged. Null texts and texts without PII are left unchanged. If an
        ``n_chars`` column exists, it is recomputed for redacted texts.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            text_span_pairs = (
                (text, self._spans(text)) for text in to_python_list(texts)
            )
            return pa.array(
                [_redact_spans(*pair) if pair[1] else None for pair in text_span_pairs],
                pa.string(),
            )

        redacted_text = map_texts(
            docs.sparkSession, text_as_utf8(), lambda: redact_batch, "string"
        )
        row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
        if "n_chars" in docs.columns:
            length = F.length("new_text").cast(docs.schema["n_chars"].dataType)
            row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
        return (
            docs.select(F.struct("*").alias("row"), redacted_text.alias("new_text"))
            .select(row.alias("row"))
            .select("row.*")
        )


def train_pii_detector(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    threshold: float = 0.7,
    examples_per_pattern: int = 500,
    max_examples: int = 50_000,
) -> PiiDetector:
    """Train a detector on the labeler votes for ``docs``. It flags spans above ``threshold``.

    The classifier is fitted on a stratified sample of about ``examples_per_pattern`` distinct spans
    per vote pattern, so that rare patterns stay represented, capped at ``max_examples`` in total.
    Its weights are initialised from the reliabilities, so a corpus with no candidates yields a
    plain weighted vote.
    """

    def extract_batch_evidence(texts: pa.Array) -> pa.Array:
        evidence = (
            [_extract_evidence(t, span, gazetteer) for span in candidates(t)]
            for t in to_python_list(texts)
        )
        return pa.array(evidence, pa.list_(_EVIDENCE_TYPE))

    evidence_col = map_texts(
        docs.sparkSession,
        text_as_utf8(),
        lambda: extract_batch_evidence,
        _EVIDENCE_SCHEMA,
    )
    evidence_df = stored(
        docs.select(evidence_col.alias("found"))
        .select(F.inline("found"))
        .filter(F.exists("votes", lambda vote: vote != 0))
        .groupBy("votes", "features")
        .count()
    )
    vote_patterns = sorted(
        evidence_df.groupBy("votes").agg(F.sum("count").alias("spans")).collect()
    )
    reliabilities = estimate_reliabilities(
        np.array([row.votes for row in vote_patterns]).reshape(-1, len(LABELERS)),
        np.array([row.spans for row in vote_patterns]),
    )
    sample = stratified_sample(
        evidence_df,
        ["votes"],
        F.xxhash64("features"),
        F.lit(examples_per_pattern),
        max_examples,
    )
    votes, _ = flatten_list_array(sample["votes"].combine_chunks())
    slots, lengths = flatten_list_array(sample["features"].combine_chunks())
    prior_weights = np.zeros(_NUM_FEATURE_SLOTS)
    prior_weights[: 2 * len(LABELERS)] = np.outer(
        _log_odds(reliabilities), [1, -1]
    ).ravel()
    weights = logistic.fit(
        logistic.Examples.of(lengths, slots, np.ones(len(slots))),
        logistic.sigmoid(votes.reshape(-1, len(LABELERS)) @ _log_odds(reliabilities)),
        penalty=np.ones(_NUM_FEATURE_SLOTS),
        expected=prior_weights,
    )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return PiiDetector(
        dict(zip(labeler_names, reliabilities.tolist())), weights, gazetteer, threshold
    )
