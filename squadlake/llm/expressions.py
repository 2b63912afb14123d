"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a numeric array column from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bisect_last_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element <= ``value``, or 0."""
    steps = [2**power for power in reversed(range(length.bit_length()))]
    return F.aggregate(
        constant_array(steps, "int"),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(sorted_array, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def to_padded_hex(number: Column, digits: int = 16) -> Column:
    """Format an integer's bits as a fixed-width, lower-case hex string."""
    return F.translate(F.lpad(F.hex(number), digits, "0"), "ABCDEF", "abcdef")
