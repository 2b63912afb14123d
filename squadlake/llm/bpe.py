"""Byte-level BPE encoding and decoding using recursive DuckDB queries within each Spark task.

Spark distributes the documents. Each task splits its texts into words and sends only uncached
words to DuckDB, as one row per byte. The queries are in the ``sql`` directory next to this file.
"""

from __future__ import annotations

import base64
import string
from bisect import bisect_left
from collections.abc import Callable
from functools import cache, partial
from importlib.resources import files
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrays import (
    WordCache,
    to_list_array,
    to_python_list,
    to_struct_array,
    flatten_list_array,
    lengths_to_offsets,
    owners,
    get_text_buffers,
    slice_by_weight,
)
from squadlake.llm.corpus import text_as_utf8
from squadlake.llm.workers import map_texts

# Pre-tokenization pattern for the GPT-2 family of rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pair merging is quadratic in word length, so very long words are encoded in sliding windows
# with this stride and overlap, in bytes.
_STRIDE, _OVERLAP = 96, 32

_ROWS_PER_QUERY = 2**18
_ID_LIST_TYPE = pa.list_(pa.int32())

_ALL_BYTES = np.arange(256)
_IS_LETTER = np.isin(_ALL_BYTES, list(string.ascii_letters.encode()))
_IS_ASCII_NON_LETTER = (_ALL_BYTES < 128) & ~_IS_LETTER
# No whitespace character begins with any of these bytes in UTF-8.
_IS_NON_SPACE_START = (_ALL_BYTES > 32) & ~np.isin(_ALL_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} has no token for some single bytes")
    return ranks


@cache
def _build_tiktoken_pattern() -> str:
    """Return :data:`SPLIT_PATTERN` with tiktoken's Unicode letter and number classes.

    Regex engines rarely support the same Unicode version, so tiktoken is queried once for the
    members of each character class, and the class is patched where the engines disagree.
    """
    all_chars = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    options = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    pattern = f"(?V1){SPLIT_PATTERN}"
    for char_class in (r"\p{L}", r"\p{N}"):
        tiktoken_bytes = bytes(
            tiktoken.Encoding(
                char_class, pat_str=char_class, **options
            ).encode_ordinary(all_chars)
        )
        mismatches = sorted(
            map(
                ord,
                set(tiktoken_bytes.decode())
                ^ set(regex.findall(char_class, all_chars)),
            )
        )
        runs = (
            list(run)
            for _, run in groupby(enumerate(mismatches), lambda pair: pair[1] - pair[0])
        )
        if char_ranges := "".join(
            f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs
        ):
            pattern = pattern.replace(char_class, f"[{char_class}~~[{char_ranges}]]")
    return pattern


def _read_sql(name: str) -> str:
    return (files("squadlake.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def _split_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts at boundaries where the split pattern is guaranteed to split too.

    These are the end of a run of letters and the space before a word. The slow regex then only
    needs to run on distinct chunks.
    """
    data, offsets = get_text_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _IS_ASCII_NON_LETTER[data[1:]]
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & _IS_NON_SPACE_START[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(chunks, np.diff(boundaries.searchsorted(offsets)))


def _encode_long_word(
    word: bytes, encode_fn: Callable[[bytes], list[int]], token_sizes: dict[int, int]
) -> list[int]:
    """Encode a long word by splicing the token ids of overlapping windows.

    A token sequence is a text's encoding if and only if every adjacent pair is the encoding of its
    own bytes, so two encodings can be spliced at any token they share at the same offset. If the
    default overlap has none, as in a run of one letter, the window starts exponentially more
    tokens back.
    """
    ids, offsets = [], [0]
    for pos in range(0, len(word), _STRIDE):
        fallback_starts = (
            offsets[max(len(ids) - 2**power, 0)] for power in range(1, 32)
        )
        for start in (max(pos - _OVERLAP, 0), *fallback_starts):
            window_ids = encode_fn(word[start : pos + _STRIDE])
            window_offsets = list(
                accumulate(map(token_sizes.get, window_ids), initial=start)
            )
            shared_spans = set(pairwise(offsets[bisect_left(offsets, start) :])) & set(
                pairwise(window_offsets)
            )
            if shared_spans or not start:
                break
        splice_offset, _ = min(shared_spans, default=(0, 0))
        num_kept = bisect_left(offsets, splice_offset)
        num_skipped = window_offsets.index(splice_offset)
        ids[num_kept:], offsets[num_kept:] = (
            window_ids[num_skipped:],
            window_offsets[num_skipped:],
        )
    return ids


class _Codec:
    """Per-task BPE codec backed by an in-memory database with the vocabulary and merge table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._split_ascii = regex.compile(SPLIT_PATTERN).findall
        self._split_other = regex.compile(pattern).findall
        self._database = duckdb.connect(config={"threads": 1})
        tokens = {
            "token": pa.array(ranks.values(), pa.int32()),
            "hex": list(map(bytes.hex, ranks)),
        }
        self._database.from_arrow(pa.table(tokens)).create("vocabulary")
        self._database.sql(_read_sql("merge_table")).create("merges")
        self._cache = WordCache(self._encode_chunks)

    def _query(
        self, query_name: str, table_name: str, **columns: np.ndarray
    ) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        return self._database.sql(_read_sql(query_name)).to_arrow_table()

    def _contract_at_once(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_text_buffers(words)
        tokens = self._byte_tokens[data]
        prev_tokens = np.roll(tokens, 1)
        prev_tokens[offsets[:-1]] = -1
        merged = self._query(
            "contract_pairs",
            "word_bytes",
            word=owners(np.diff(offsets)).astype(np.int32),
            pos=np.arange(len(data), dtype=np.int32),
            before=prev_tokens,
            token=tokens,
        )
        return to_list_array(
            merged["token"].to_numpy(), np.bincount(merged["word"].to_numpy())
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        batches = slice_by_weight(pc.binary_length(words).to_numpy(), _ROWS_PER_QUERY)
        encoded = [self._contract_at_once(words[batch]) for batch in batches]
        return pa.chunked_array(encoded, _ID_LIST_TYPE).combine_chunks()

    def _encode_long(self, words: list[bytes]) -> pa.ListArray:
        default_windows = list(
            {
                word[max(pos - _OVERLAP, 0) : pos + _STRIDE]
                for word in words
                for pos in range(0, len(word), _STRIDE)
            }
        )
        window_cache = dict(
            zip(
                default_windows,
                self._contract(pa.array(default_windows, pa.binary())).to_pylist(),
            )
        )

        def encode_window(window: bytes) -> list[int]:
            if window not in window_cache:
                window_cache[window] = self._contract(pa.array([window]))[0].as_py()
            return window_cache[window]

        return pa.array(
            [_encode_long_word(word, encode_window, self._sizes) for word in words],
            _ID_LIST_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words. Words that are already in the vocabulary skip merging."""
        words = words.cast(pa.binary())
        vocab_ids = np.array(
            [self._ranks.get(word, -1) for word in to_python_list(words)], np.int32
        )
        is_long = pc.binary_length(words).to_numpy() > _STRIDE + _OVERLAP
        in_vocab_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (vocab_ids >= 0, (vocab_ids < 0) & ~is_long, (vocab_ids < 0) & is_long),
        )
        encoded = [
            to_list_array(vocab_ids[in_vocab_idx], np.ones_like(in_vocab_idx)),
            self._contract(words.take(short_idx)),
            self._encode_long(to_python_list(words.take(long_idx))),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([in_vocab_idx, short_idx, long_idx]))
        )

    def _split(self, chunk: str) -> list[str]:
        return self._split_ascii(chunk) if chunk.isascii() else self._split_other(chunk)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        word_lists = pa.array(map(self._split, chunks), pa.list_(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, lengths = flatten_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(
            ids, np.diff(lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.join(_split_into_chunks(texts))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        ids, lengths = flatten_list_array(encoded)
        text_indices = owners(lengths).astype(np.int32)
        parts = [[] for _ in lengths]
        known_counts = np.zeros(len(lengths), np.int64)
        for start in range(0, len(ids), _ROWS_PER_QUERY):
            batch = slice(start, start + _ROWS_PER_QUERY)
            positions = np.arange(len(ids[batch]), dtype=np.int32)
            decoded = self._query(
                "decode_tokens",
                "text_tokens",
                text=text_indices[batch],
                pos=positions,
                token=ids[batch],
            )
            known_counts[decoded["text"].to_numpy()] += decoded["known"].to_numpy()
            for text_idx, content in zip(
                decoded["text"].to_numpy(), decoded["bytes"].to_numpy()
            ):
                parts[text_idx].append(content)
        return pa.array(
            list(map(b"".join, parts)), pa.binary(), mask=known_counts != lengths
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the bytes decoded from them."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


def encode(docs_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, matching tiktoken without special tokens.

    Each match of :data:`SPLIT_PATTERN` is encoded independently. Null or empty text yields no ids.
    Duplicate rows get identical results, and no other column is read. A task needs memory of about
    50 times the size of its longest text.
    """
    codec_factory = partial(_Codec, ranks, _build_tiktoken_pattern())
    ids = map_texts(
        docs_df.sparkSession,
        text_as_utf8(),
        lambda: codec_factory().encode,
        "array<int>",
    )
    return docs_df.select("doc_id", ids.alias("ids"))


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's token ``ids``, returning its ``doc_id`` and ``decoded`` bytes.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    ids = F.transform(ids, lambda token: F.coalesce(token, F.lit(-1)))
    decoded = map_texts(
        encoded_df.sparkSession, ids, lambda: _Codec(ranks).decode, "binary"
    )
    return encoded_df.select("doc_id", decoded.alias("decoded"))


def round_trip(docs_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``ids``, ``decoded``."""
    codec_factory = partial(_Codec, ranks, _build_tiktoken_pattern())
    result = map_texts(
        docs_df.sparkSession,
        text_as_utf8(),
        lambda: codec_factory().round_trip,
        "struct<ids array<int>, decoded binary>",
    )
    return docs_df.select("doc_id", result.alias("both")).select("doc_id", "both.*")
