"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random

import pytest
import regex
import tiktoken

from squadlake.llm import bpe
from squadlake.llm.jobs import BYTE_RANKS_FILE, byte_bpe_round_trip, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(tokenizer_file(BYTE_RANKS_FILE))


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(3)
    spaces = (
        " " * 6 + "\n\t\r\x0b\x1c\x1f\x85\xa0\u1680\u180e\u2003\u2028\u200b\u3000\ufeff"
    )
    fragments = [
        *spaces,
        *"aZ1.'é²Ⅷ٣😀漢я\u0301",
        "'s",
        "'ll",
        "'T",
        "the",
        "aaa",
        "--",
    ]
    return [
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
        *(
            "".join(rng.choices(alphabet, k=700))
            for alphabet in ("acgt", "ab", "01", "=-", " \n")
        ),
        *(
            char * count
            for char in "a0. \n漢"
            for count in (2, 3, 5, 63, 64, 65, 129, 1001)
        ),
        "".join(filter(str.isalpha, generate_text(1, 5000))),
        "xyz" + "a" * 5000 + "b" + "abc" * 2000,
        "".join(rng.choice("=-_") * rng.randrange(90) for _ in range(12)),
    ]


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    ranks = bpe.read_ranks(tokenizer_file(name))
    rows = [*enumerate(generate_edge_case_texts()), *EDGE_CASE_ROWS]
    encode = build_tiktoken_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        bpe.round_trip(documents(spark, rows), ranks)
    ) == to_sorted_tuples(expected)


def test_pretokenization_matches_tiktoken_for_all_code_points(spark, ranks):
    # These merges make each word boundary visible in the token ID of the following letter or digit.
    tokens = [
        bytes([byte]) + suffix for suffix in (b"", b"a", b"1") for byte in range(256)
    ]
    probe_ranks = {token: rank for rank, token in enumerate(tokens)}
    options = {"mergeable_ranks": probe_ranks, "special_tokens": {}}
    encode_presplit = tiktoken.Encoding(
        "marks", pat_str="[^\0]+", **options
    ).encode_ordinary
    characters = [*map(chr, range(1, 0xD800)), *map(chr, range(0xE000, 0x110000))]
    for text in (suffix.join(characters) for suffix in "a1"):
        words = regex.findall(bpe._build_tiktoken_pattern(), text)
        assert encode_presplit("\0".join(words)) == build_tiktoken_encoder(probe_ranks)(
            text
        )

    text = "".join(f"{char}'s " for char in characters[::97] + ["\u088f"])
    (encoded,) = bpe.encode(documents(spark, [(1, text)]), ranks).collect()
    assert encoded.ids == build_tiktoken_encoder(ranks)(text)


def test_decode_restores_text_from_ids_alone(spark, ranks):
    decoded_df = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_ROWS), ranks), ranks)
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id = ranks[b"a"]
    rows = [
        (1, None),
        (2, [token_id, None]),
        (3, [token_id, 10**6]),
        (4, [token_id] * 300_000),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks
    )
    assert dict(decoded_df.collect()) == {1: b"", 2: None, 3: None, 4: b"a" * 300_000}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_corpus_or_null_text_yields_no_tokens(spark, ranks, rows):
    assert to_sorted_tuples(bpe.round_trip(documents(spark, rows), ranks)) == [
        (1, [], b"")
    ] * len(rows)


def test_job_matches_tiktoken_on_sample_corpus(spark, sample_dir, ranks):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = build_tiktoken_encoder(ranks)
    encoded = [
        (doc_id, encode(text), text) for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]
    assert to_sorted_tuples(byte_bpe_round_trip(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
