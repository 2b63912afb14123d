"""Test spelling variant grouping against a brute-force reference. Misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from os.path import commonprefix

import pytest

from squadlake.llm import spelling
from squadlake.llm.jobs import spelling_variants
from squadlake.llm.spelling import count_words, group_variants, extract_word_occurrences
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_rows,
    to_sorted_tuples,
    add_colliding_columns,
)


def is_within_one_edit(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > 1 or (
        shorter[:1] != longer[:1] and shorter[-1:] != longer[-1:]
    ):
        return len(longer) == 1
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def expected_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {word: [] for word in counts}
    for first, second in combinations(counts, 2):
        if is_within_one_edit(first, second):
            neighbors[first].append(second)
            neighbors[second].append(first)
    top_neighbors = {
        w: min(neighbors[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbors[w]
    }
    preferred_forms = {
        w: form
        for w, form in top_neighbors.items()
        if counts[form] >= max(10 * counts[w], 1)
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def extract_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def count_common_words(words: list[str]) -> dict[str, int]:
    return {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}


def create_word_counts_df(spark, rows):
    return add_colliding_columns(spark.createDataFrame(rows, "word string, n long"))


@pytest.mark.parametrize("block_words", [3, 1024])
def test_groups_match_brute_force_reference(spark, block_words):
    rng = random.Random(1)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(0, 9))) for _ in range(2500)]
    words += ["x" * 5000, "x" * 5001, "x" * 2500 + "y" + "x" * 2499]
    words += [f"word{chr(0x4E00 + n)}" for n in range(150)]
    counts = {word: rng.choice([1, 2, 10, 20, 100, 1000]) for word in words}
    groups_df = group_variants(
        create_word_counts_df(spark, counts.items()), block_words=block_words
    )
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(expected_groups(counts))


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words_df = spark.range(4096).selectExpr(
        "'internationalis' || lpad(conv(id, 10, 8), 4, 0) AS word"
    )
    block_sizes_df = (
        spelling._assign_blocks(words_df.selectExpr("word", "1L AS n"), 100)
        .groupBy("block")
        .count()
    )
    assert block_sizes_df.groupBy().max("count").first()[0] <= 100


def test_handles_duplicate_words_nulls_and_empty_input(spark):
    rows = [("colour", 6), ("colour", 4), ("color", 1), ("colours", None), (None, 5)]
    expected = expected_groups({"colour": 10, "color": 1, "colours": 0})
    assert to_sorted_tuples(
        group_variants(create_word_counts_df(spark, rows))
    ) == to_sorted_tuples(expected)
    assert (
        group_variants(
            count_words(extract_word_occurrences(documents(spark, [])))
        ).collect()
        == []
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "ÉCOLIERS, six×seven; abcdefĀghijklm ABCDEFG1abcdefg")] * 2,
    ]
    expected = count_common_words(
        [word for _, text in rows for word in extract_words(text)]
    )
    assert (
        dict(count_words(extract_word_occurrences(documents(spark, rows))).collect())
        == expected
    )


def test_job_matches_reference_on_sample_corpus(spark, small_dir):
    counts = count_common_words(
        [
            word
            for _, text in read_sample_rows(small_dir)
            for word in extract_words(text)
        ]
    )
    assert to_sorted_tuples(spelling_variants(spark, small_dir)) == to_sorted_tuples(
        expected_groups(counts)
    )
