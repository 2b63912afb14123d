"""Validation and arithmetic helpers for numeric measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from squadlake.functions.text import to_column

# Differences below this tolerance are treated as floating-point noise.
EPSILON = 1e-9


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, else null. Spark orders NaN above infinity."""
    value = to_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def snap_to_zero(value: Column) -> Column:
    """Replace values within :data:`EPSILON` of zero with exactly 0.0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer, staying exact even where a double would lose precision."""
    return F.call_function(
        "div", to_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )
