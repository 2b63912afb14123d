"""The two feature views used to classify document quality: text and page metadata.

A view is a sparse array of ``(slot, value)`` features. Slot 0 is the intercept, a constant 1.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from squadlake.llm.arrays import to_list_array, to_python_list, to_struct_array
from squadlake.llm.corpus import stored, text_as_utf8
from squadlake.llm.workers import map_texts

METADATA_SLOTS = 2**12

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _SENTENCE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION),
)
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES]
)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# The intercept, the character class ratios, and the remaining text shape features.
SHAPE_SLOTS = 1 + len(_CHARACTER_CLASSES) + 7

# Scale ratios to roughly the range of the other features, since they share a regularization penalty.
_SHARE_SCALE = 10

# Significance threshold for a word-label association; about 1 in 100,000 words passes by chance.
_MIN_G_STATISTIC = 19.5

# A stem is a word prefix plus this suffix, which never occurs in a word. Stems pool inflected
# forms that may individually be too rare to learn from.
_STEM_SUFFIX = "-"
_STEM_LENGTHS = range(4, 9)

# A stem indicates a defect if it is at least this many times as common in defective texts as in others.
_MIN_STEM_LIFT = 2


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _get_stems(word: str) -> list[str]:
    return [
        word[:length] + _STEM_SUFFIX for length in _STEM_LENGTHS if length <= len(word)
    ]


def _make_term_counter(
    vocabulary: Sequence[str],
) -> Callable[[set[bytes]], Counter[int]]:
    """Return a function that counts the words matching each vocabulary word or stem, by slot."""
    if not vocabulary:
        return lambda _: Counter()
    automaton = ahocorasick.Automaton()
    for slot, term in enumerate(vocabulary, SHAPE_SLOTS):
        automaton.add_word(f" {term} ".removesuffix(f"{_STEM_SUFFIX} "), slot)
    automaton.make_automaton()
    return lambda words: Counter(
        slot for _, slot in automaton.iter(f" {b' '.join(words).decode()} ")
    )


def _compute_shape_features(
    data: bytes, words: list[bytes], n_distinct: int, compressed_size: int
) -> list[float]:
    """Compute vocabulary-independent features, smoothed toward typical values for short texts."""
    lines = data.splitlines()
    ratios = [
        *(
            _CHARACTER_CLASS_MASKS
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        )
        / (len(data) + 20),
        (len(words) - n_distinct) / (len(words) + 5),
        sum(map(eq, words, words[1:])) / (len(words) + 5),
        (len(lines) - len(set(lines))) / (len(lines) + 5),
        max(len(data) - compressed_size, 0) / (len(data) + 1),
    ]
    return [
        1.0,
        *(ratio * _SHARE_SCALE for ratio in ratios),
        math.log10(len(words) + 1),
        math.log2((len(data) + 30) / (len(words) + 5)),
        math.log10((len(data) + 1) / (len(lines) + 1)),
    ]


def text_view(spark: SparkSession, vocabulary: Sequence[str]) -> Column:
    """Extract shape features and vocabulary word and stem matches from the full ``text``.

    A stem is weighted by the log count of its distinct forms, since a single match may be an
    unrelated word.
    """

    def extract_features(texts: pa.Array) -> pa.ListArray:
        compress = zstandard.ZstdCompressor(level=1).compress
        count_terms = _make_term_counter(vocabulary)
        slots, values, lengths = [], [], []
        for text in to_python_list(texts):
            data, words = text.encode(), _words(text)
            distinct_words = set(words)
            term_counts = count_terms(distinct_words)
            matched_slots = sorted(term_counts)
            slots += [*range(SHAPE_SLOTS), *matched_slots]
            values += _compute_shape_features(
                data, words, len(distinct_words), len(compress(data))
            )
            values += [math.log2(1 + term_counts[slot]) for slot in matched_slots]
            lengths.append(SHAPE_SLOTS + len(matched_slots))
        entries = to_struct_array(
            slot=pa.array(slots, pa.int32()), value=pa.array(values, pa.float32())
        )
        return to_list_array(entries, np.array(lengths))

    return map_texts(
        spark,
        text_as_utf8(),
        lambda: extract_features,
        "array<struct<slot int, value float>>",
    )


def metadata_view(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Feature-hash ``columns``: numbers by log2 bucket, URLs by host, and the rest as strings."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.rint(F.log2(F.col(name).cast("double") + 1))
        return F.regexp_replace(
            F.col(name).cast("string"), r"(?s)^\w+://([^/?#]*).*", "$1"
        )

    def to_feature(slot: Column) -> Column:
        return F.struct(
            slot.cast("int").alias("slot"), F.lit(1).cast("float").alias("value")
        )

    hashes = (F.xxhash64(F.lit(name), to_category(name)) for name in columns)
    slots = [F.lit(0), *(F.pmod(hashed, METADATA_SLOTS - 1) + 1 for hashed in hashes)]
    return F.array(*map(to_feature, slots))


def _g_statistic(word_counts: Sequence[Column], class_sizes: Sequence[int]) -> Column:
    """Compute the G-test statistic for a word's counts in two classes of the given sizes."""
    rate = F.try_divide(word_counts[0] + word_counts[1], F.lit(sum(class_sizes)))
    cells = [(count, rate * size) for count, size in zip(word_counts, class_sizes)]
    cells += [
        (size - count, (1 - rate) * size)
        for count, size in zip(word_counts, class_sizes)
    ]
    return 2 * sum(
        F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
        for observed, expected in cells
    )


def select_discriminative_words(
    labelled: DataFrame, defects: Sequence[str]
) -> dict[str, list[str]]:
    """Return the words significantly associated with each boolean column in ``defects``.

    Significant stems are included only if they indicate the defect. Stems of ordinary words would
    be redundant with those words and inflate the feature count of every text.
    """

    def extract_terms(text: str) -> list[str]:
        words = set(map(bytes.decode, set(_words(text))))
        # Add an empty sentinel term to every text, so that its counts give the class totals.
        return ["", *words.union(*map(_get_stems, words))]

    def extract_batch_terms(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            list(map(extract_terms, to_python_list(texts))), pa.list_(pa.string())
        )

    words = map_texts(
        labelled.sparkSession,
        text_as_utf8(),
        lambda: extract_batch_terms,
        "array<string>",
    )
    class_counts = (
        F.array(F.count_if(F.col(n)), F.count_if(~F.col(n))).alias(n) for n in defects
    )
    counts = stored(
        labelled.select(*defects, words.alias("words"))
        .select(*defects, F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_counts)
    )
    totals = counts.filter("word = ''").first()

    def select_terms(defect: str) -> list[str]:
        n_pos, n_neg, (total_pos, total_neg) = (
            F.col(defect)[0],
            F.col(defect)[1],
            totals[defect],
        )
        significant = counts.filter(
            _g_statistic([n_pos, n_neg], totals[defect]) >= _MIN_G_STATISTIC
        )
        indicates_defect = n_pos * total_neg >= _MIN_STEM_LIFT * n_neg * total_pos
        selected = significant.filter(
            indicates_defect | ~F.col("word").endswith(_STEM_SUFFIX)
        ).select("word")
        return sorted(selected.toArrow()["word"].to_pylist())

    return {defect: select_terms(defect) if totals else [] for defect in defects}
