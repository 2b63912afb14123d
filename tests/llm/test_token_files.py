"""Test token files against full-document encodings from the tokenizers library."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from squadlake.llm.arrays import WordCache
from squadlake.llm.jobs import WORD_TOKENIZER_FILE, token_file_index, tokenizer_file
from squadlake.llm.token_files import (
    TokenFile,
    TokenFormat,
    read_token_files,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)


def build_token_format(
    name: str = WORD_TOKENIZER_FILE, end_id: int = 1, **options
) -> TokenFormat:
    return TokenFormat(Path(tokenizer_file(name)).read_text("utf-8"), end_id, **options)


def encode_with_reference_tokenizer(
    rows: list[tuple], token_format: TokenFormat
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(token_format.tokenizer_json)
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    ids_per_doc = [
        [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            token_format.end_id,
        ]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"by_word": True, "sequence_length": 16, "sequences_per_batch": 64},
        {"name": "byte_bpe_50k.json", "end_id": 70_000},
    ],
)
def test_round_trip_matches_reference_tokenizer(spark, tmp_path, options):
    rng = random.Random(5)
    fragments = [
        *"   \n\t\x0b\x1c\x85\xa0aZ1.'éİΣ😀漢\u0301\u0323\u1100\u1161",
        "'s",
        "<|endoftext|>",
    ]
    fragments += [" Jo", " J\u030c", "x. ", "x,\n", "x.. ", "'s. ", " <|Endoftext|>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(20)))) for n in range(900)
    ] + EDGE_CASE_ROWS
    token_format = build_token_format(**options)
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        documents(spark, rows), output_dir, token_format, documents_per_file=100
    )
    assert manifest_df.count() > 4
    assert to_sorted_tuples(read_token_files(spark, output_dir)) == to_sorted_tuples(
        encode_with_reference_tokenizer(rows, token_format)
    )


def test_sequences_are_zero_copy_views_of_memory_mapped_file(spark, tmp_path):
    rows = [(n, generate_text(n, 7 * n)) for n in range(40)]
    token_format = build_token_format(sequence_length=32, sequences_per_batch=3)
    manifest = (
        write_token_files(documents(spark, rows), str(tmp_path), token_format)
        .orderBy("number")
        .collect()
    )
    allocated_bytes_before = pa.total_allocated_bytes()
    files = [TokenFile(str(tmp_path / entry.file)) for entry in manifest]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_bytes_before
    assert [len(file) for file in files] == [entry.n_sequences for entry in manifest]
    assert all(
        len(ids) == len(mask) == 32 and not ids.flags.owndata for ids, mask in sequences
    )
    unmasked_ids = np.concatenate(
        [ids[mask.to_pylist()] for ids, mask in sequences], dtype="<u4"
    )
    assert unmasked_ids.tobytes() == b"".join(
        id_bytes
        for _, _, id_bytes in encode_with_reference_tokenizer(rows, token_format)
    )
    with pytest.raises(IndexError):
        files[0][len(files[0])]


def test_empty_corpus_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), build_token_format()
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(
            documents(spark, [(1, "late")]), str(tmp_path), build_token_format()
        )
    assert not list(tmp_path.glob("*.arrows"))


def test_word_cache_eviction_does_not_change_results():
    def to_code_points(words: list[str]) -> pa.ListArray:
        return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))

    cache = WordCache(to_code_points, max_bytes=5000)
    for seed in range(10):
        words = generate_text(seed, 30).split()
        assert cache.join(pa.array([[], words])) == to_code_points(["", "".join(words)])


def test_job_matches_reference_on_sample_corpus(spark, small_dir):
    encoded_docs = encode_with_reference_tokenizer(
        read_sample_rows(small_dir), build_token_format()
    )
    expected = [
        (doc_id, offset, len(id_bytes) // 4, zlib.crc32(id_bytes))
        for doc_id, offset, id_bytes in encoded_docs
    ]
    assert to_sorted_tuples(token_file_index(spark, small_dir)) == to_sorted_tuples(
        expected
    )
