"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Documents and items are split into token windows, both literal and templated, and joined on the
window hash. The windows a document shares with an item at the same offset form an alignment. An
alignment is valid if its placeholders are filled consistently: equal values in the item are equal
in the document, and distinct person names remain distinct.

Two kinds of window would blow up the join, so they are only looked up for candidate pairs found
through other windows. A *vague* window is mostly placeholders and would match any table; such
windows count on their own only if they cover the whole item. A *common* window occurs in many
items, e.g. a shared instruction. Items with the same common windows form a *family*, which is
matched as a single item made up of only those windows.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.functions.text import replace_literal
from squadlake.llm import lexicon
from squadlake.llm.corpus import document_key, to_keyed_rows, stored, text_as_utf8
from squadlake.llm.templates import (
    LITERAL,
    NAME,
    TYPE_BITS,
    WINDOWS_SCHEMA,
    Canonicaliser,
)
from squadlake.llm.workers import map_texts
from squadlake.operators.frames import union_by_name, with_group_totals
from squadlake.operators.keys import KeySet

# The Bloom filter is sized in 8-byte words by the benchmark's window count, capped at 32 MB.
_MAX_SIEVE_WORDS = 2**22
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)

# A window is common if it occurs in more than this many items. This bounds the join fan-out.
_MAX_SHARING = 16

# How a window is joined to documents: by hash alone, only for a candidate pair, or only at a
# specific position within a candidate pair.
_SEED = "seed"
_COMMON = "common"
_EXTENSION = "extension"


@dataclass(frozen=True)
class MatchConfig:
    """Settings that define when a document leaks a benchmark item.

    A document must match ``min_tokens`` tokens of an item, or all of a shorter item, in windows of
    ``window`` tokens. Items shorter than ``min_inline_tokens`` would match ordinary prose, so they
    match only when they span whole lines. ``names`` is a case-folded gazetteer; other names are
    detected by capitalisation.
    """

    window: int = 8
    min_tokens: int = 13
    min_inline_tokens: int = 5
    names: Collection[str] = lexicon.GIVEN_NAMES

    def needed(self) -> Column:
        """Return how many of an item's ``tokens`` a document must match."""
        return F.least("tokens", F.lit(self.min_tokens))


class _BloomFilter:
    """A size-bounded Bloom filter that prunes most corpus windows before the join.

    It has no false negatives. Overfilling it only raises the false positive rate.
    """

    def __init__(self, windows: DataFrame, count: int) -> None:
        self._words = np.zeros(
            min(2 ** (4 * count).bit_length(), _MAX_SIEVE_WORDS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(window >> {shift} & 63))"
            for shift in _BLOOM_HASH_SHIFTS
        )
        word_masks = (
            windows.groupBy(F.pmod("window", len(self._words)).alias("word"))
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self._words[hashes & (len(self._words) - 1)]
        candidates = np.flatnonzero(words)
        for shift in _BLOOM_HASH_SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _extract_windows(
    rows: DataFrame,
    key: Column,
    config: MatchConfig,
    widths: Sequence[int],
    bloom_filter: _BloomFilter | None,
) -> DataFrame:
    options = {
        "widths": widths,
        "min_inline": min(config.min_inline_tokens, config.window),
    }
    windows = map_texts(
        rows.sparkSession,
        text_as_utf8(),
        lambda: partial(
            Canonicaliser(config.names).windows, **options, wanted=bloom_filter
        ),
        WINDOWS_SCHEMA,
    )
    return rows.select(key.alias("key"), windows.alias("found")).select(
        "key", F.inline("found")
    )


def _collect_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _covered_positions() -> Column:
    return F.expr("sequence(position, position + width - 1)")


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the windows of each item's text variants (``wording``), with ``vague`` and ``role``.

    Alignments start from seeds: the non-vague windows, or an item's least vague window if it has
    none. Short, vague templates are uninformative and are dropped, so their items match only
    literally.
    """
    wording_hash = F.xxhash64(F.isnull("item_id"), "item_id", text_as_utf8())
    by_slot_count = Window.partitionBy("wording", "reading").orderBy(
        F.size("slots"), "position"
    )
    is_seed = ~F.col("vague") | (F.rank().over(by_slot_count) == 1)
    key = F.struct("item_id", wording_hash.alias("wording"))
    return stored(
        _extract_windows(benchmark, key, config, range(1, config.window + 1), None)
        .filter(F.col("width") == F.least("tokens", F.lit(config.window)))
        .selectExpr("key.*", "* EXCEPT (key)", "3 * size(slots) > 2 * width AS vague")
        .filter(~F.col("vague") | (F.col("tokens") >= config.min_inline_tokens))
        .withColumn("role", F.when(is_seed, _SEED).otherwise(_EXTENSION))
        .selectExpr("*", "bigint(NULL) AS family", "bigint(NULL) AS members")
    )


def _with_families(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Mark the common item windows and append the windows that represent each family.

    A family's windows come from its shortest member and carry the family size in ``members``.
    Families whose windows cover too few tokens to count as a leak get none.
    """
    window_counts = (
        items.filter(F.col("role") == _SEED)
        .groupBy("window")
        .agg(F.count_distinct("wording"))
    )
    common_windows = KeySet(
        window_counts.toDF("window", "holders").filter(F.col("holders") > _MAX_SHARING)
    )
    if common_windows.is_empty:
        return items
    # Skip items with multiple wordings: they could join several families and be double-counted.
    with_counts = with_group_totals(
        items, ["item_id"], wordings=F.count_distinct("wording")
    )
    is_common = (
        (F.col("role") == _SEED)
        & F.col("holders").isNotNull()
        & (F.col("wordings") == 1)
    )
    items = stored(
        with_counts.join(common_windows.rows, "window", "left")
        .withColumn("role", F.when(is_common, _COMMON).otherwise(F.col("role")))
        .drop("family", "members", "holders", "wordings")
    )
    non_seeds = items.filter(F.col("role") != _SEED)
    # Family members share the same windows, relative positions and pattern of equal slots.
    signature_sql = """xxhash64(reading, needed, IF(covered = tokens, 0, 1), parts.window,
        transform(parts.position, place -> place - parts[0].position),
        transform(flatten(parts.slots), slot -> array_position(flatten(parts.slots), slot)))"""
    wordings = (
        non_seeds.groupBy(
            "item_id", "wording", "reading", "tokens", config.needed().alias("needed")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "window", "slots"))).alias(
                "parts"
            ),
            F.size(_collect_union(_covered_positions())).alias("covered"),
            F.bool_or(F.col("role") == _COMMON).alias("seeded"),
        )
        .filter("seeded AND covered >= needed")
        .groupBy("item_id", "wording")
        .agg(
            F.bit_xor(F.expr(signature_sql)).alias("family"),
            F.max("tokens").alias("length"),
        )
    )
    shortest = F.min_by("wording", F.struct("length", "item_id"))
    families = with_group_totals(
        stored(wordings), ["family"], members=F.count("*"), head=shortest
    )
    representatives = non_seeds.join(
        families.filter("wording = head")["wording", "family", "members"], "wording"
    )
    family_columns = {
        "wording": F.col("family"),
        "role": replace_literal("role", _COMMON, _SEED),
    }
    members = items.join(families["wording", "family"], "wording", "left")
    return stored(union_by_name([members, representatives.withColumns(family_columns)]))


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the item windows found in each document ``key``, with ``offset`` and ``fillers``."""
    items = _with_families(_build_item_windows(benchmark, config), config)
    num_windows, widths, roles = items.agg(
        F.count("*"), F.collect_set("width"), F.collect_set("role")
    ).first()
    doc_windows = _extract_windows(
        docs,
        document_key(),
        config,
        widths or [config.window],
        _BloomFilter(items, num_windows),
    )
    doc_windows = doc_windows.selectExpr(
        "key", "window", "position AS place", "slots AS fillers"
    )
    doc_windows = stored(doc_windows) if set(roles) - {_SEED} else doc_windows
    offset = F.col("place") - F.col("position")

    def filter_by_role(role: str) -> DataFrame:
        return items.filter(F.col("role") == role)

    matches = doc_windows.join(filter_by_role(_SEED).hint("shuffle_hash"), "window")
    if _COMMON in roles:
        candidates = (
            matches["key", "wording"]
            .distinct()
            .join(filter_by_role(_COMMON), "wording")
        )
        matches = matches.unionByName(candidates.join(doc_windows, ["key", "window"]))
    if _EXTENSION in roles:
        aligned = matches.filter(F.col("reading") != LITERAL).withColumn(
            "offset", offset
        )
        candidates = (
            aligned["key", "wording", "reading", "offset"]
            .distinct()
            .join(filter_by_role(_EXTENSION), ["wording", "reading"])
            .withColumn("place", F.col("offset") + F.col("position"))
        )
        matches = matches.unionByName(
            candidates.drop("offset").join(doc_windows, ["key", "window", "place"])
        )
    return matches.withColumn("offset", offset)


def _is_consistent_renaming(pairs: Column) -> Column:
    """Check that distinct (``slots``, ``fillers``) pairs consistently rename the item's values."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_fillers = F.filter(
        pairs["fillers"], lambda filler: filler.bitwiseAND(TYPE_BITS) == NAME
    )
    return all_distinct(pairs["slots"]) & all_distinct(name_fillers)


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per document ``key`` and leaked item, or family with its ``members`` count."""

    def aggregate_alignment(condition: Column) -> Column:
        return F.struct(
            _collect_union(F.when(condition, _covered_positions())).alias("covered"),
            _collect_union(F.when(condition, F.arrays_zip("slots", "fillers"))).alias(
                "pairs"
            ),
        )

    leak_keys = ("key", "item_id", "family", "members")
    reading_keys = (*leak_keys, "reading", "tokens")
    has_support = (F.size("core.covered") > 0) | (
        F.size("extended.covered") == F.col("tokens")
    )
    # Vague windows can only add evidence. If they don't fit, fall back to the non-vague windows.
    valid_extended = F.when(
        has_support & _is_consistent_renaming(F.col("extended.pairs")),
        F.col("extended"),
    )
    alignments = (
        _find_shared_windows(docs, benchmark, config)
        .groupBy(*reading_keys, "offset")
        .agg(
            aggregate_alignment(~F.col("vague")).alias("core"),
            aggregate_alignment(F.lit(True)).alias("extended"),
        )
        .select(
            *reading_keys, F.inline(F.array(valid_extended.otherwise(F.col("core"))))
        )
    )
    has_changed_value = F.exists("pairs", lambda pair: pair["slots"] != pair["fillers"])
    return (
        alignments.filter(_is_consistent_renaming(F.col("pairs")))
        .groupBy(*reading_keys)
        .agg(
            F.size(_collect_union(F.col("covered"))).alias("matched"),
            F.bool_or(has_changed_value).alias("changed"),
        )
        .filter(F.col("matched") >= config.needed())
        .groupBy(*leak_keys)
        .agg(
            F.max(F.col("matched") / F.col("tokens")).alias("coverage"),
            F.bool_or("changed").alias("reparameterised"),
        )
    )


def find_uncheckable_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``item_id`` of each item that can never match, as it has no words or numbers."""
    checkable_ids = _build_item_windows(benchmark, config).select("item_id")
    return benchmark.select("item_id").subtract(checkable_ids)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its leaked item count, ``n_items``.

    ``benchmark`` needs ``item_id`` and ``text`` columns; rows with the same id are one item. The
    result also has the ``item_id``, ``coverage`` and ``reparameterised`` flag of the item with the
    highest coverage, with ties broken by lowest id. These are null for clean documents.

    Null and empty texts are clean, as is every document if the benchmark is empty; see also
    :func:`find_uncheckable_items`. Duplicate rows get identical results, and no other columns are
    read. A task needs about 60 times the size of its longest text in memory.
    """
    best_match = F.struct("item_id", "coverage", "reparameterised")
    sort_key = F.struct(
        -F.col("best.coverage"), "best.item_id", ~F.col("best.reparameterised")
    )
    leaks_per_doc = (
        _find_leaks(docs, benchmark, config)
        .withColumn("best", best_match)
        .groupBy("key", "family")
        .agg(
            F.expr("coalesce(max(members), count(*)) AS n"),
            F.min_by("best", sort_key).alias("best"),
        )
        .groupBy("key")
        .agg(F.sum("n").alias("n_items"), F.min_by("best", sort_key).alias("best"))
    )
    return (
        docs.select(document_key().alias("key"))
        .join(leaks_per_doc, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "zeroifnull(n_items) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that :func:`find_contamination` considers clean, with all columns."""
    contaminated_keys = stored(
        _find_leaks(docs, benchmark, config).select("key").distinct()
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
