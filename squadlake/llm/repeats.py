"""Exact substring deduplication: remove every long string that occurs more than once in a corpus.

This avoids a corpus-wide suffix array, which would not fit on one machine. Texts are split into
segments such that equal strings fall in segments with equal anchors. Segments with the same anchor
are grouped into one small block, whose Burrows-Wheeler transform identifies the repeated strings.
The following optimizations are lossless:

- An anchor that occurs once cannot be part of a repeat, so its bytes are never shuffled.
- Identical segments are deduplicated and carry a copy count.
- If an anchor's segments would overflow a block, they are split again with longer, more selective
  seeds, until the seed is the whole string.

The same search can use words as its symbols. This finds passages that are long in words but short
in bytes, as well as passages with different line wrapping.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.documents import let
from squadlake.llm import anchors, bwt
from squadlake.llm.alphabets import BYTES, WORDS, Alphabet
from squadlake.llm.arrays import owners, find_run_starts, unpacked, slice_by_weight
from squadlake.llm.corpus import document_key, stored, text_as_bytes
from squadlake.llm.workers import map_texts
from squadlake.operators.frames import with_group_totals

# Each recursive split shrinks the gap between the seed and string lengths by this factor.
_NARROWING = 8


@dataclass(frozen=True)
class _RepeatSearch:
    """A search for equal strings of ``length`` symbols, grouped by their ``seed``-symbol minimizer."""

    alphabet: Alphabet
    length: int
    seed: int
    block_bytes: int

    @classmethod
    def of(cls, alphabet: Alphabet, length: int, block_bytes: int) -> _RepeatSearch:
        if (
            not 1 <= length <= anchors.MAX_LENGTH
            or not 1 <= block_bytes <= bwt.MAX_BLOCK_BYTES
        ):
            raise ValueError(
                f"cannot search {length} symbols in blocks of {block_bytes} bytes"
            )
        return cls(
            alphabet, length, 2 ** max((length // 3).bit_length() - 1, 0), block_bytes
        )

    def within_pieces(self) -> _RepeatSearch:
        """Return the search that re-splits overflowing segments, which are already encoded."""
        seed = self.length - (self.length - self.seed) // _NARROWING
        return replace(self, alphabet=Alphabet(self.alphabet.symbol), seed=seed)

    def pieces_of(self, texts: pa.Array) -> pa.ListArray:
        encoded = self.alphabet.spell(texts) if self.alphabet.spell else texts
        return anchors.pieces_of(encoded, self.length, self.seed, self.alphabet.symbol)


def _regroup_by_anchor(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into blocks without splitting an anchor across blocks."""
    pending = []
    for batch in filter(len, batches):
        segments = pa.concat_batches([*pending, batch])
        run_starts = find_run_starts(segments["anchor"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(segments["bytes"]).to_numpy(), run_starts
        )
        *complete, last = slice_by_weight(sizes, block_bytes)
        yield from (
            segments[run_starts[part.start] : run_starts[part.stop]]
            for part in complete
        )
        pending = [segments[run_starts[last.start] :]]
    yield from pending


def _search_blocks(
    batches: Iterator[pa.RecordBatch], search: _RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by runs of repeated strings in each segment."""
    length = search.length
    for block in _regroup_by_anchor(batches, search.block_bytes):
        data, offsets = unpacked(block["bytes"], search.alphabet.symbol)
        segment_ids = owners(np.diff(offsets))
        in_bounds = np.arange(len(data)) + length <= offsets[segment_ids + 1]
        copies = block["copies"].to_numpy()[segment_ids] * in_bounds
        repeat_starts = np.flatnonzero(bwt.find_repeat_starts(data, copies, length))
        runs = find_run_starts(
            segment_ids[repeat_starts], repeat_starts - np.arange(len(repeat_starts))
        )
        run_segments = segment_ids[repeat_starts[runs]]
        starts = repeat_starts[runs] - offsets[run_segments]
        stops = starts + np.diff(runs, append=len(repeat_starts)) + length - 1
        yield pa.record_batch(
            {"key": block["key"].take(run_segments), "start": starts, "stop": stops}
        )


def _find_shared_segments(
    texts: DataFrame, search: _RepeatSearch, resolved_keys: DataFrame | None
) -> DataFrame:
    """Locate segments whose anchor occurs more than once and in at least one unresolved text."""
    segments_col = map_texts(
        texts.sparkSession,
        F.col("bytes"),
        lambda: search.pieces_of,
        anchors.PIECES_SCHEMA,
    )
    segmented = texts.select("key", "copies", segments_col.alias("found"))
    if resolved_keys is None:
        segmented = segmented.withColumn("settled", F.lit(False))
    else:
        segmented = segmented.join(
            resolved_keys.selectExpr("key", "true AS settled"), "key", "left"
        ).fillna(False)
    segments = stored(segmented.select("key", "copies", "settled", F.inline("found")))
    occurrences = F.sum(F.col("copies") + F.col("periodic").cast("long"))
    is_candidate = (occurrences > 1) & ~F.bool_and("settled")
    shared_anchors = (
        segments.groupBy("anchor").agg(is_candidate.alias("matters")).filter("matters")
    )
    return stored(
        segments.join(shared_anchors, "anchor", "left_semi").drop("periodic", "settled")
    )


def _deduplicate_segments(
    texts: DataFrame, shared_segments: DataFrame, search: _RepeatSearch
) -> DataFrame:
    """Extract each distinct segment as its own text, flagged if its anchor overflows a block."""
    width = search.alphabet.width
    encode = search.alphabet.spell
    distinct_segments = shared_segments.groupBy("anchor", "digest", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("first")
    )
    overflows = F.sum("size") * width > search.block_bytes
    segments_by_text = (
        with_group_totals(stored(distinct_segments), ["anchor"], crowded=overflows)
        .groupBy(F.col("first.key").alias("key"))
        .agg(
            F.collect_list(
                F.struct("anchor", "digest", "copies", "crowded", "first.start", "size")
            ).alias("wanted")
        )
    )

    def extract_segment(text: Column, segment: Column) -> Column:
        return F.struct(
            segment["digest"].alias("key"),
            F.substring(
                text, segment["start"] * width + 1, segment["size"] * width
            ).alias("bytes"),
            *(segment[name].alias(name) for name in ("copies", "anchor", "crowded")),
        )

    segments = let(
        F.col("bytes"),
        lambda text: F.transform("wanted", lambda x: extract_segment(text, x)),
    )
    source_texts = (
        texts.select("key", "bytes")
        .join(segments_by_text, "key")
        .dropDuplicates(["key"])
    )
    if encode:
        encoded = map_texts(
            texts.sparkSession, F.col("bytes"), lambda: encode, "binary"
        )
        source_texts = source_texts.withColumn("bytes", encoded)
    return stored(source_texts.select(F.inline(segments)))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["stop"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _find_repeated_spans(
    texts: DataFrame, search: _RepeatSearch, resolved_keys: DataFrame | None = None
) -> DataFrame:
    """Return the ``key`` and maximal ``spans`` of each ``key, bytes, copies`` row with repeats.

    Texts in ``resolved_keys`` still count toward occurrences but are excluded from the output.
    """
    shared_segments = _find_shared_segments(texts, search, resolved_keys)
    segments = _deduplicate_segments(texts, shared_segments, search)
    needs_split = F.col("crowded") & F.lit(search.seed < search.length)
    spans = (
        segments.filter(~needs_split)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _search_blocks(batches, search),
            "key binary, start long, stop long",
        )
    )
    if not (overflowing := segments.filter(needs_split)).isEmpty():
        overflow_spans = _find_repeated_spans(overflowing, search.within_pieces())
        spans = spans.union(overflow_spans.select("key", F.inline("spans")))
    segment_spans = stored(
        spans.selectExpr("key AS digest", "start AS first", "stop AS last")
    )
    if resolved_keys is not None:
        shared_segments = shared_segments.join(resolved_keys, "key", "left_anti")
    return (
        shared_segments.join(segment_spans, "digest")
        .selectExpr(
            "key", "struct(start + first AS start, start + last AS stop) AS span"
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
        .select("key", _merged(F.col("spans")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.length(text))
    gaps = F.zip_with(
        starts, stops, lambda start, stop: F.substring(text, start + 1, stop - start)
    )
    return F.array_join(gaps.cast("array<string>"), "").cast("binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        text_as_bytes().alias("bytes"),
        F.lit(1).alias("copies"),
    )


def repeated_word_spans(
    docs: DataFrame, words: int = 51, block_bytes: int = 2**17
) -> DataFrame:
    """Find the spans covered by sequences of ``words`` words that occur more than once.

    Returns ``doc_id`` and the maximal ``spans`` of every document, as word offsets with exclusive
    ``stop``. Words are split on ASCII whitespace and compared by 32-bit hash. See
    :func:`remove_repeats` for null texts, duplicate rows, other columns and memory usage.
    """
    texts = _texts(docs)
    repeats = stored(
        _find_repeated_spans(texts, _RepeatSearch.of(WORDS, words, block_bytes))
    )
    return texts.join(repeats, "key", "left").select(
        "key.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    block_bytes: int = 2**17,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets with exclusive
    ``stop``, and the ``kept`` bytes, which may end mid-character. All occurrences are removed, so
    duplicate rows are all emptied. Occurrences may overlap or be in the same document, but never
    cross documents. Null text is treated as empty, texts shorter than ``length`` are unchanged, and
    no other column is read. ``block_bytes`` does not affect the result; a task needs about 100
    times that much memory, or a few tens of times the size of its longest text.

    ``has_repeats`` flags documents that had bytes removed and, if ``words`` is given, those with
    :func:`repeated_word_spans`. Word-level repeats are only flagged; removal is based on bytes.
    """
    texts = _texts(docs)
    repeats = stored(
        _find_repeated_spans(texts, _RepeatSearch.of(BYTES, length, block_bytes))
    )
    if words is not None:
        word_repeats = _find_repeated_spans(
            texts, _RepeatSearch.of(WORDS, words, block_bytes), repeats.select("key")
        )
        repeats = repeats.unionByName(
            stored(word_repeats.select("key")).withColumn("spans", F.array())
        )
    spans = F.coalesce("spans", F.array())
    return texts.join(repeats, "key", "left").select(
        "key.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        let(F.col("bytes"), lambda text: _remove_spans(text, spans)).alias("kept"),
        F.col("spans").isNotNull().alias("has_repeats"),
    )
