"""Tests for paragraph sketches, using the exact set difference of paragraphs as the reference."""

from __future__ import annotations

import xxhash
from pyspark.sql import functions as F

from squadlake.llm import fingerprints
from tests.llm.support import EDGE_CASE_ROWS, generate_text, add_colliding_columns


def digests(text: str | None) -> set[int]:
    paragraphs = filter(
        None, (line.strip(" \t\r") for line in (text or "").split("\n"))
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), 42), signed=True)
        for paragraph in paragraphs
    }


def lines(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def compare_fingerprint_pairs(spark, pairs: list[tuple]) -> list:
    df = add_colliding_columns(spark.createDataFrame(pairs, "old string, new string"))
    df = fingerprints.with_fingerprint(df, "fingerprint", F.col("old"))
    df = fingerprints.with_fingerprint(df, "other", F.col("new"))
    return (
        fingerprints.with_difference(df, "change", "fingerprint", "other")
        .select(
            *("old", "new", "change.*"),
            fingerprints.cells_to_hex(F.col("fingerprint.cells")).alias("old_print"),
            fingerprints.cells_to_hex(F.col("other.cells")).alias("new_print"),
        )
        .collect()
    )


def test_recovers_exact_set_difference(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    pairs = [
        *zip(texts, texts[1:]),
        *((lines(n, 3 * n), lines(2 * n, 4 * n + 1)) for n in range(60)),
        ("a\nb\na\n\n", " b \r\na"),
        (lines(0, 5000), lines(5000, 10_000)),
    ]
    result = compare_fingerprint_pairs(spark, pairs)
    assert len(result) == len(pairs)
    for row in result:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_print == row.new_print) == (old == new)
        assert len(row.old_print) == 40 * 3 * fingerprints.WIDTH


def test_sketch_size_scales_with_difference_not_text_length(spark):
    small_diff, large_diff = compare_fingerprint_pairs(
        spark, [(lines(0, 3000), lines(1, 3001)), (lines(0, 40), lines(40, 80))]
    )
    assert small_diff.cells == 3 * fingerprints.WIDTH < large_diff.cells


def test_decodes_difference_from_sketches_alone_or_returns_null(spark):
    pairs = [
        (generate_text(1, 900), generate_text(1, 900) + "\nnew"),
        (lines(0, 40), lines(40, 80)),
    ]
    df = spark.createDataFrame(pairs, "old string, new string")
    sketches = (
        fingerprints.sketch(fingerprints.paragraph_digests(df[name]))
        for name in df.columns
    )
    (small_diff,), (large_diff,) = df.select(
        fingerprints.decode_difference(*sketches)
    ).collect()
    assert (small_diff.removed, set(small_diff.added), large_diff) == (
        [],
        digests("new"),
        None,
    )


def test_empty_input_yields_no_differences(spark):
    assert compare_fingerprint_pairs(spark, []) == []
