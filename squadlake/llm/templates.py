"""Convert texts to hashed token windows (n-grams), in both literal and template form.

A template replaces every number, name and unit with a typed placeholder, so "Tom walks 3 miles" and
"Mary Jones walks twelve km" share a template. Matching ignores case and punctuation. A capitalised
word that appears only at the start of sentences may or may not be a name, so each text gets one
template for each interpretation.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from squadlake.llm import lexicon
from squadlake.llm.arrays import (
    WordCache,
    to_list_array,
    to_struct_array,
    flatten_list_array,
    lengths_to_offsets,
    owners,
    find_run_starts,
)

# A token is a hash whose low bits encode its type and whether it is capitalised like a name.
WORD, NUMBER, NAME, UNIT = range(4)
TYPE_BITS = 0b011
_CAPITALISED = 0b100
_SENTENCE_END, _LINE_END = 0, 0b1000
_LINE_SEPARATOR = "\x1e"

# Text variants (the ``reading`` field): literal, or templated with ambiguous names as words or names.
LITERAL, DOUBTS_AS_WORDS, DOUBTS_AS_NAMES = range(3)

WINDOWS_SCHEMA = (
    "array<struct<window long, reading int, position int, width int, tokens int,"
    " slots array<long>>>"
)

_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN_PATTERN = regex.compile(
    rf"(?V1)[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|\d+(?:[.,:/]\d+)*"
    rf"|[{_LINE_SEPARATOR}.!?:$€£¥%°{_UNSPACED_SCRIPTS}]"
)
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def _mix_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    hashes = (hashes ^ values) * _HASH_MULTIPLIER
    return hashes ^ (hashes.view(np.uint64) >> np.uint64(32)).view(np.int64)


def _hash_typed_token(token_text: str, token_type: int) -> int:
    return xxhash.xxh3_64_intdigest(token_text.encode()) >> 4 << 3 | token_type


@dataclass(frozen=True)
class _TokenizedTexts:
    """Per-token arrays for a batch: match symbol, placeholder value, text index and line index."""

    symbols: np.ndarray
    fillers: np.ndarray
    texts: np.ndarray
    lines: np.ndarray

    def templated(self, token_types: np.ndarray) -> _TokenizedTexts:
        """Return these literal tokens with every non-``WORD`` token replaced by a placeholder."""
        # Merge adjacent tokens of one type, such as "Mary Jones" or "twenty five", into one placeholder.
        is_boundary = (np.diff(token_types, prepend=-1) != 0) | (
            np.diff(self.texts, prepend=-1) != 0
        )
        starts = np.flatnonzero((token_types == WORD) | is_boundary)
        values = np.add.reduceat(self.symbols & ~TYPE_BITS, starts)
        token_types = token_types[starts]
        is_word = token_types == WORD
        symbols = np.where(is_word, values, token_types)
        slot_values = np.where(is_word, 0, values | token_types)
        return _TokenizedTexts(
            symbols, slot_values, self.texts[starts], self.lines[starts]
        )

    def whole_lines(self, width: int) -> np.ndarray:
        """Return the start offsets of ``width``-token windows that begin and end on line boundaries."""
        boundaries = np.append(find_run_starts(self.texts, self.lines), len(self.texts))
        return boundaries[np.isin(boundaries + width, boundaries)]


class Canonicaliser:
    """Splits texts into hashed token windows. ``names`` is a case-folded gazetteer."""

    def __init__(self, names: Collection[str]) -> None:
        units = {unit: unit for unit in lexicon.UNITS}
        units = {f"{unit}s": unit for unit in units} | lexicon.IRREGULAR_PLURALS | units
        self._known = (
            {name: _hash_typed_token(name, NAME) for name in names}
            | {word: _hash_typed_token(word, WORD) for word in lexicon.FUNCTION_WORDS}
            | {word: _hash_typed_token(word, NUMBER) for word in lexicon.NUMBER_WORDS}
            | {
                spelling: _hash_typed_token(unit, UNIT)
                for spelling, unit in units.items()
            }
            | dict.fromkeys(".!?:", _SENTENCE_END)
            | {_LINE_SEPARATOR: _LINE_END}
        )
        self._cache = WordCache(self._tokens_of, max_bytes=96 * 2**20)

    def _token(self, token_text: str) -> int:
        folded = token_text.casefold()
        if (known_token := self._known.get(folded)) is not None:
            return known_token
        if token_text[0].isdigit():
            return _hash_typed_token(folded, NUMBER)
        return _hash_typed_token(
            folded,
            _CAPITALISED if token_text[0].isupper() > token_text.isupper() else WORD,
        )

    def _tokens_of(self, words: list[str]) -> pa.ListArray:
        split_words = [
            (
                [word]
                if word.isascii() and word.isalpha()
                else _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", word))
            )
            for word in words
        ]
        tokens = np.fromiter(
            map(self._token, chain.from_iterable(split_words)), np.int64
        )
        return to_list_array(tokens, np.fromiter(map(len, split_words), np.int64))

    def _readings(self, texts: pa.Array) -> Iterator[tuple[int, _TokenizedTexts]]:
        words = pc.ascii_split_whitespace(
            pc.replace_substring(texts, "\n", f" {_LINE_SEPARATOR} ")
        )
        tokens, lengths = flatten_list_array(self._cache.join(words))
        text_ids = owners(lengths)
        is_content = tokens > _LINE_END
        is_mid_sentence = (
            np.roll(is_content, 1) & (np.diff(text_ids, prepend=-1) == 0)
        )[is_content]
        capitalised = np.flatnonzero(tokens[is_content] & _CAPITALISED)
        line_ids = np.cumsum(tokens == _LINE_END, dtype=np.int32)[is_content]
        tokens = tokens[is_content] & ~_CAPITALISED
        text_ids = text_ids[is_content]
        yield LITERAL, (
            literal := _TokenizedTexts(
                tokens, np.zeros_like(tokens), text_ids, line_ids
            )
        )

        # A capitalised word is unambiguously a name if the same text also capitalises it mid-sentence.
        word_keys = _mix_hashes(tokens[capitalised], text_ids[capitalised])
        token_types = tokens & TYPE_BITS
        token_types[
            capitalised[np.isin(word_keys, word_keys[is_mid_sentence[capitalised]])]
        ] = NAME
        yield DOUBTS_AS_WORDS, literal.templated(token_types)
        token_types[capitalised] = NAME
        yield DOUBTS_AS_NAMES, literal.templated(token_types)

    def windows(
        self,
        texts: pa.Array,
        widths: Sequence[int],
        min_inline_width: int,
        wanted: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> pa.ListArray:
        """Return each text's windows of the given widths for every variant (``reading``).

        If given, ``wanted`` maps window hashes to the indices to keep. Windows narrower than
        ``min_inline_width`` must span whole lines. ``tokens`` is the text's total token count in
        that variant. ``slots`` holds a typed hash of the value of each placeholder in the window.
        """
        window_chunks, text_id_chunks = [], []
        for variant_id, variant in self._readings(texts):
            lengths = np.bincount(variant.texts, minlength=len(texts))
            hashes = np.full(len(variant.symbols) + 1, _HASH_MULTIPLIER * variant_id)
            for width in range(1, max(widths) + 1):
                hashes = _mix_hashes(hashes[:-1], variant.symbols[width - 1 :])
                if width not in widths:
                    continue
                starts = wanted(hashes) if wanted else np.arange(len(hashes))
                if width < min_inline_width:
                    starts = np.intersect1d(
                        starts, variant.whole_lines(width), assume_unique=True
                    )
                starts = starts[
                    variant.texts[starts] == variant.texts[starts + width - 1]
                ]
                slot_values = variant.fillers[starts[:, None] + np.arange(width)]
                text_id_chunks.append(text_ids := variant.texts[starts])
                window_chunks.append(
                    to_struct_array(
                        window=hashes[starts],
                        reading=np.full(len(starts), variant_id, np.int32),
                        position=(
                            starts - lengths_to_offsets(lengths)[text_ids]
                        ).astype(np.int32),
                        width=np.full(len(starts), width, np.int32),
                        tokens=lengths[text_ids].astype(np.int32),
                        slots=to_list_array(
                            slot_values[slot_values != 0],
                            np.count_nonzero(slot_values, axis=1),
                        ),
                    )
                )
        text_ids = np.concatenate(text_id_chunks)
        sorted_windows = pa.concat_arrays(window_chunks).take(
            np.argsort(text_ids, kind="stable")
        )
        return to_list_array(
            sorted_windows, np.bincount(text_ids, minlength=len(texts))
        )
