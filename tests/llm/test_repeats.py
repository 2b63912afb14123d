"""Test repeated substring removal against brute-force substring counts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from squadlake.llm import bwt
from squadlake.llm.alphabets import word_symbols
from squadlake.llm.jobs import repeated_passages
from squadlake.llm.repeats import remove_repeats, repeated_word_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)


def brute_force_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]

    def hash_substrings(text: bytes) -> list[bytes]:
        starts = range(len(text) - min_length + 1)
        return [hashlib.md5(text[pos : pos + min_length]).digest() for pos in starts]

    digests_by_doc = list(map(hash_substrings, texts))
    counts = Counter(digest for digests in digests_by_doc for digest in digests)
    expected = []
    for (doc_id, _), text, digests in zip(rows, texts, digests_by_doc):
        removed_mask = np.zeros(len(text), bool)
        spans = []
        end = 0
        for start in (
            start for start, digest in enumerate(digests) if counts[digest] > 1
        ):
            removed_mask[start : start + min_length] = True
        for is_removed, run in groupby(removed_mask.tolist()):
            start, end = end, end + len(list(run))
            spans += [(start, end)] * is_removed
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return expected


def brute_force_word_spans(rows: list[tuple], min_words: int) -> list[tuple]:
    tokens_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [b" ".join(t[pos : pos + min_words]) for pos in range(len(t) - min_words + 1)]
        for t in tokens_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), ngrams in zip(rows, ngrams_by_doc):
        spans = []
        for start in (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1):
            merged_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((merged_start, start + min_words))
        expected.append((doc_id, spans))
    return expected


def assert_word_spans_match_reference(spark, rows, min_words, **options):
    result = repeated_word_spans(documents(spark, rows), min_words, **options).collect()
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_word_spans(rows, min_words)
    )
    return dict(actual)


def assert_repeats_match_reference(spark, rows, min_length, **options):
    result = remove_repeats(documents(spark, rows), min_length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_repeats(rows, min_length)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 12))
def test_bounded_lcp_matches_common_prefix_lengths_up_to_threshold(letters, threshold):
    symbols = np.array([*letters, 0], np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, threshold)
    suffixes = [symbols[pos : pos + threshold].tolist() for pos in suffix_array]
    assert suffixes == sorted(suffixes)
    expected_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert (
        bwt.compute_bounded_lcp(symbols, suffix_array, threshold).tolist()
        == expected_lcp
    )


def test_repeats_respect_min_length_and_document_boundaries(spark):
    text_a, text_b = (
        f"{generate_text(seed, 200).encode('ascii', 'ignore').decode()}"
        for seed in (1, 2)
    )
    rows = [
        (1, f"<{text_a[:400]}>"),
        (2, f"[{text_a[:400]}]"),
        (3, f"<{text_b[:399]}>"),
        (4, f"[{text_b[:399]}]"),
        (5, text_b[400:600]),
        (6, text_b[600:800]),
        (7, text_b[400:800]),
        (8, "y" * 400),
        (9, "z" * 401),
        (10, f"{generate_text(3, 100)}|{generate_text(4, 20)}|{generate_text(3, 100)}"),
        (11, "é" + generate_text(5, 100) + "é"),
        (12, "©" + generate_text(5, 100) + "è"),
    ]
    assert_repeats_match_reference(spark, rows + EDGE_CASE_ROWS, 400)


def test_frequent_passage_is_resplit_without_losing_repeats(spark):
    shared_passages = [generate_text(1, 10), generate_text(2, 5), "ab " * 30]
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {shared_passages[n % 3]}{'ab ' * (n % 7)}{generate_text(-n - 500, 9)}",
        )
        for n in range(3, 300)
    ]
    assert_repeats_match_reference(spark, rows, 48, block_bytes=600)


@pytest.mark.parametrize("length", [1, 11])
def test_dense_repeats_over_binary_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(60))) + chr(70 + n))
        for n in range(25)
    ]
    assert_repeats_match_reference(spark, rows, length, block_bytes=2000)


def test_empty_corpus_has_no_repeats(spark):
    assert_repeats_match_reference(spark, [], 400, words=51)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aaaaaaaaaaab\x00é \n\x0b", max_size=60) | st.text("ab\x00"), min_size=1
    )
)
def test_words_map_to_symbols_one_to_one(texts):
    encoded_texts = word_symbols(pa.array(texts)).to_pylist()
    pairs = {
        pair
        for text, symbols in zip(texts, encoded_texts, strict=True)
        for pair in zip(
            text.encode().split(), np.frombuffer(symbols, np.uint32), strict=True
        )
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({symbol for _, symbol in pairs})
    )


def test_word_spans_respect_min_words_regardless_of_whitespace(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(51)] for letter in "ab")
    rows = [
        (1, " ".join(["x", *words_a])),
        (2, " \r\n".join([*words_a, "y"])),
        (3, " ".join(["x", *words_b[:50], "y"])),
        (4, " ".join(["y", *words_b[:50]])),
        (5, words_b[50]),
        (6, "c " * 51),
        (7, "d " * 52),
    ]
    # Repeat one passage across many documents so its chunks overflow a block and are split again.
    rows += [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(0, 49 + n % 5)} {generate_text(-n, 9)}",
        )
        for n in range(10, 200)
    ]
    spans_by_doc = assert_word_spans_match_reference(
        spark, rows + EDGE_CASE_ROWS, 51, block_bytes=4000
    )
    assert [spans_by_doc[n] for n in range(1, 8)] == [
        [(1, 52)],
        [(0, 51)],
        [],
        [],
        [],
        [],
        [(0, 52)],
    ]


def test_job_matches_reference_on_sample_corpus(spark, small_dir, tmp_path):
    # A 60-word passage under 400 bytes. Its only other occurrence is in a document with removed bytes.
    short_passage = " ".join(f"w{n}" for n in range(60))
    rows = (
        read_sample_rows(small_dir)
        + [(-1, short_passage), (-2, f"{short_passage} {'z' * 500}")]
        + EDGE_CASE_ROWS
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    reference = zip(brute_force_repeats(rows, 400), brute_force_word_spans(rows, 51))
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (bool(spans or word_spans), (size - len(remaining)) / max(size, 1))
        for (doc_id, size, spans, remaining), (_, word_spans) in reference
    ]
    actual = repeated_passages(spark, str(tmp_path)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [(row.has_repeats, row.n_removed) for row in actual if row.doc_id == -1] == [
        (True, 0)
    ]
