"""Test PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import time
from itertools import product

import numpy as np
import pytest

from squadlake.llm.jobs import detect_pii_spans
from squadlake.llm.pii import estimate_reliabilities, train_pii_detector
from squadlake.llm.pii_candidates import candidates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(pii_type: str, text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", text)][::-1]
    luhn_sum = sum(
        sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
    )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    checks = {
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return checks.get(pii_type, True)


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if passes(pii_type, match[0])
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@...  -+()aé😀٣\n",
        "1",
        "0",
        "25",
        "256",
        "007",
        "b.c",
        "4111111111111111",
        "+49 30",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert sorted(span[:3] for span in candidates(text) if span.base) == sorted(
            find_reference_spans(text)
        )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1(", "Ab ", "a1-", "0:", "x[at]"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    candidates(unit * 100_000 + "1.1.1.1")
    assert time.process_time() - start_time < 5


def test_estimates_reliabilities_from_vote_agreement_without_labels():
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    vote_rate = 0.6
    votes = np.array(list(product((-1, 0, 1), repeat=4)))
    likelihoods = (
        np.where(
            votes == 0,
            1 - vote_rate,
            vote_rate
            * np.where(votes == label, true_reliabilities, 1 - true_reliabilities),
        )
        for label in (-1, 1)
    )
    counts = 10**6 * sum(likelihood.prod(axis=1) for likelihood in likelihoods)
    assert estimate_reliabilities(votes, counts) == pytest.approx(
        true_reliabilities, abs=0.01
    )


def generate_redaction_cases(rng: random.Random) -> dict[str, str]:
    """Return a mapping from input sentences to their expected redacted text."""

    def random_number(num_digits: int) -> int:
        return rng.randrange(2 * 10 ** (num_digits - 1), 6 * 10 ** (num_digits - 1))

    name = f"{rng.choice(['Maria', 'Hans', 'Omar'])} {rng.choice(['Silva', 'Weber', 'Quux'])}"
    phone = f"{random_number(3)}-{random_number(3)}-{random_number(4)}"
    key = f"{rng.getrandbits(160):040x}"
    pii_templates = {
        "please call {} today": (phone, "PHONE"),
        "signed {} today": (name, "NAME"),
        "we met Dr. {} there": ("Zorblax", "NAME"),
        'the token = "{}" leaked': (key, "SECRET"),
        "write to {} soon": ("maria [at] example [dot] org", "EMAIL"),
        "her ssn is {} now": (
            f"{random_number(3)}-{random_number(2)}-{random_number(4)}",
            "NATIONAL_ID",
        ),
        "born on {} here": (f"19{random_number(2)}-03-14", "BIRTH_DATE"),
        "he lives at {} now": (f"{random_number(2)} Maple Street", "ADDRESS"),
        "it was {} again": ("ann@example.com", "EMAIL"),
    }
    non_pii_texts = [
        f"your order {phone} left",
        f"see commit {key} there",
        f"invoice 9{random_number(15)} is due",
        "released 2021-03-14 here",
        "under the General Public License it is",
    ]
    cases = {
        t.format(value): t.format(f"[{pii_type}]")
        for t, (value, pii_type) in pii_templates.items()
    }
    return cases | {text: text for text in non_pii_texts}


def test_classifier_redacts_pii_and_ignores_lookalikes_in_held_out_texts(spark):
    rng = random.Random(2)
    training_texts = [
        f"{generate_text(n, 9)} {text}"
        for n in range(60)
        for text in generate_redaction_cases(rng)
    ]
    held_out_cases = [
        case for _ in range(10) for case in generate_redaction_cases(rng).items()
    ]
    detector = train_pii_detector(documents(spark, enumerate(training_texts)))
    redacted = detector.redact(
        documents(spark, enumerate(text for text, _ in held_out_cases))
    ).collect()
    mismatches = [
        row.text for row in redacted if row.text != held_out_cases[row.doc_id][1]
    ]
    assert len(mismatches) <= 0.03 * len(held_out_cases), mismatches
    assert all(row.n_chars == len(row.text) for row in redacted)


def test_redact_preserves_edge_case_rows_and_merges_overlapping_spans(spark):
    docs_df = documents(
        spark,
        [(1, "😀 a@10.0.0.1 and +1 (826) 555-4081 190.137.223.204"), *EDGE_CASE_ROWS],
    )
    detector = train_pii_detector(docs_df)
    expected_df = documents(
        spark, [(1, "😀 [EMAIL] and [PHONE] [IP]"), *EDGE_CASE_ROWS]
    )
    assert to_sorted_tuples(detector.redact(docs_df)) == to_sorted_tuples(expected_df)
    spans = [span[:3] for row in detector.find(docs_df).collect() for span in row.spans]
    assert spans == [("email", 2, 12), ("ip", 4, 12), ("ip", 35, 50), ("phone", 17, 34)]


def test_detector_trained_on_empty_corpus_finds_base_spans(spark):
    detector = train_pii_detector(documents(spark, []))
    assert detector.find(documents(spark, [])).collect() == []
    assert (
        detector.redact(documents(spark, [(1, "at 10.0.0.1")])).first().text
        == "at [IP]"
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    result = detect_pii_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
