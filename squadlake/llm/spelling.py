"""Group rare spellings in a corpus under common words at edit distance 1.

Words are compared within blocks, using Gram matrices of their letter counts. A block contains words
of two adjacent lengths that are identical outside a *window* of positions. An edit falls in one
half of a word or the other, so the initial windows are the two halves. An oversized block is split
by repeatedly halving its window until the block is small enough or the window is a single letter.
Block size does not grow with the vocabulary, and no pair is missed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrays import to_python_list, find_run_starts
from squadlake.llm.corpus import stored, text_as_utf8
from squadlake.llm.letter_counts import iter_candidate_pairs
from squadlake.llm.workers import rebatch_by_group, ship_package_to_executors
from squadlake.operators.frames import union_by_name
from squadlake.operators.graph import resolve_pointers
from squadlake.operators.keys import KeySet

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
BLOCK_WORDS = 1024

# Word characters: ASCII letters and the upper range of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"

_PAIR_BATCH_SIZE = 2**16
_CANDIDATES_SCHEMA = (
    "word string, n long, other string, other_n long, base int, high int"
)


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more :data:`LETTERS`.

    Only A-Z are lowercased. Null texts produce no rows, duplicate rows are counted again, and other
    columns are not read. A task holds one text and its words in memory at a time.
    """
    matches = F.regexp_extract_all(
        text_as_utf8(), F.lit(f"[{LETTERS}]{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id",
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias(
            "word"
        ),
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per half of its window, and add the ``block`` hash key.

    A window is the half-open range of positions ``[low, high)`` in a word of length ``base``.
    """
    windows = """IF(high - low > 1,
        array(struct(low, middle AS high), struct(middle AS low, high)),
        array(struct(low, high)))"""
    block_key = "xxhash64(base, low, high, left(word, low), right(word, base - high))"
    return (
        entries.selectExpr("*", "int((low + high) DIV 2) AS middle")
        .selectExpr("word", "n", "base", f"inline({windows})")
        .withColumn("block", F.expr(block_key))
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to the blocks for its own length and for its length minus one."""
    bases = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS base"
    )
    entries = _split_windows(
        bases.filter("base >= 0").selectExpr("*", "0 AS low", "base AS high")
    )
    assigned = []
    while True:
        block_sizes = entries.filter("high - low > 1").groupBy("block").count()
        oversized = KeySet(
            block_sizes.filter(F.col("count") > block_words).select("block")
        )
        if oversized.is_empty:
            return union_by_name([*assigned, entries])
        assigned.append(entries.join(oversized.rows, "block", "left_anti"))
        entries = _split_windows(stored(oversized.keep(entries)))


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_candidate_batch(batch: pa.RecordBatch, pairs: list) -> pa.RecordBatch:
        left, right = (batch.take(np.concatenate(side)) for side in zip(*pairs))
        columns = (
            left["word"],
            left["n"],
            right["word"],
            right["n"],
            left["base"],
            left["high"],
        )
        return pa.record_batch(
            list(columns), ["word", "n", "other", "other_n", "base", "high"]
        )

    for batch in rebatch_by_group(batches, "block"):
        block_sizes = np.diff(
            find_run_starts(batch["block"].to_numpy()), append=len(batch)
        )
        batch = batch.filter(np.repeat(block_sizes > 1, block_sizes))
        words, pairs, num_pairs = to_python_list(batch["word"]), [], 0
        is_longer = np.fromiter(map(len, words), np.int64) > batch["base"].to_numpy()
        for pair_indices in iter_candidate_pairs(
            words, batch["block"].to_numpy(), is_longer
        ):
            pairs.append(pair_indices)
            if (num_pairs := num_pairs + len(pair_indices[0])) >= _PAIR_BATCH_SIZE:
                yield build_candidate_batch(batch, pairs)
                pairs, num_pairs = [], 0
        if num_pairs:
            yield build_candidate_batch(batch, pairs)


def find_one_edit_pairs(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return each ``(word, other)`` pair at edit distance 1 exactly once, with both counts.

    ``words`` must contain distinct ``word`` values with a count ``n``, and is scanned several
    times. An edit inserts, deletes or substitutes one code point.
    """
    ship_package_to_executors(words.sparkSession)
    entries = _assign_blocks(words.select("word", "n"), block_words).drop("low")
    candidates = (
        entries.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_compare_blocks, _CANDIDATES_SCHEMA)
    )
    # An insertion can match two windows. Deduplicate by keeping the one where the words first differ.
    is_first_window = F.expr("high = base OR left(word, high) <> left(other, high)")
    is_one_edit = F.levenshtein("word", "other", 1) == 1
    return candidates.filter(is_first_window & is_one_edit).drop("base", "high")


def group_variants(
    words: DataFrame, min_ratio: int = MIN_RATIO, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each ``word`` and its count ``n``, with the ``form`` and ``root`` it is a variant of.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them (ties broken
    lexicographically) is the ``form`` if its count ``form_n`` is at least ``min_ratio`` times the
    word's count; otherwise both columns are null. ``root`` is found by following ``form``
    transitively, and is the word itself if it has no form.

    Counts for duplicate words are summed, null counts are treated as 0, null words are dropped, and
    other columns are not read. Words may have any length. ``block_words`` limits the block size and
    does not affect the result.
    """
    if min_ratio < 2 or block_words < 1:
        raise ValueError(
            "a form must be commoner than its variants, and a block hold a word"
        )
    grouped = words.filter(F.col("word").isNotNull()).groupBy("word")
    words = stored(grouped.agg(F.zeroifnull(F.sum("n")).cast("long").alias("n")))
    symmetric_pairs = """inline(array(
        struct(word, n, -other_n AS rank, other AS form),
        struct(other AS word, other_n AS n, -n AS rank, word AS form)))"""
    meets_ratio = f"-best.rank >= greatest({min_ratio} * n, 1)"
    neighbours = stored(
        find_one_edit_pairs(words, block_words)
        .selectExpr(symmetric_pairs)
        .groupBy("word", "n")
        .agg(
            F.count("*").alias("n_near"), F.min(F.struct("rank", "form")).alias("best")
        )
        .selectExpr(
            "word",
            "n_near",
            f"IF({meets_ratio}, best.form, NULL) AS form",
            f"IF({meets_ratio}, -best.rank, NULL) AS form_n",
        )
    )
    form_edges = neighbours.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS target"
    )
    roots = resolve_pointers(form_edges).selectExpr("node AS word", "target AS root")
    return (
        words.join(neighbours, "word", "left")
        .join(roots, "word", "left")
        .selectExpr(
            *("word", "form", "coalesce(root, word) AS root"),
            *("n", "zeroifnull(n_near) AS n_near", "form_n"),
        )
    )
