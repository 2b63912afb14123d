"""Bulk text encoding that reduces the high per-call overhead of the ``tokenizers`` library."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from squadlake.llm.arrays import WordCache, to_python_list, get_text_buffers

_IS_LOWER, _IS_UPPER, _IS_SPACE, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_lowercase, string.ascii_uppercase, " \n", ".,")
)


def _can_prenormalize(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer lowercases ASCII words and splits off periods and commas."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer) or any(
        token.content[0] not in "<[" or token.content[-1] not in ">]"
        for token in added_tokens
    ):
        return False
    normalized = tokenizer.normalizer.normalize_str(f"{string.ascii_letters}. a,")
    pieces = [
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ]
    return pieces == [string.ascii_letters.lower(), ".", "a", ","]


def _prenormalize_texts(texts: pa.Array) -> pa.Array:
    """Rewrite "Word." as "word ." in each text, greatly reducing the number of distinct words."""
    data, offsets = get_text_buffers(texts)
    is_lower = _IS_LOWER[data]
    is_space = _IS_SPACE[data]
    punct_indices = (
        np.flatnonzero(is_lower[:-2] & _IS_STOP[data[1:-1]] & is_space[2:]) + 1
    )
    normalized = data.copy()
    normalized[1:-1][is_space[:-2] & _IS_UPPER[data[1:-1]] & is_lower[2:]] += ord(
        "a"
    ) - ord("A")
    buffers = (
        offsets + punct_indices.searchsorted(offsets),
        np.insert(normalized, punct_indices, ord(" ")),
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def make_text_encoder(
    tokenizer: Tokenizer, by_word: bool, dtype: type
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids without adding special tokens.

    Set ``by_word`` only if the tokenizer discards whitespace and no token spans it. Encodings are
    then cached per distinct word, and lowercase ASCII words are passed directly to the model when
    the tokenizer supports prenormalization.
    """
    model = tokenizer.model
    prenormalize = by_word and _can_prenormalize(tokenizer)

    def encode_text(text: str) -> list[int]:
        if prenormalize and text.isalpha() and text.isascii() and text.islower():
            return [token.id for token in model.tokenize(text)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_batch(texts: list[str]) -> pa.ListArray:
        return pa.array(map(encode_text, texts), pa.list_(pa.from_numpy_dtype(dtype)))

    cache = WordCache(encode_batch)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        return cache.join(
            pc.ascii_split_whitespace(
                _prenormalize_texts(texts) if prenormalize else texts
            )
        )

    return (
        encode_by_word if by_word else lambda texts: encode_batch(to_python_list(texts))
    )
