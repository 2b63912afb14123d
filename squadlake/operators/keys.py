"""Filter a large table by a set of keys whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.session import checkpointed_with_totals

# Broadcast threshold, including a fixed per-row overhead. Larger inputs are shuffled.
BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD = 64

# Maximum number of keys pushed down as an IN filter, which lets the scan use file Bloom filters.
MAX_SPELLED_KEYS = 512


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of each row of a narrow DataFrame."""
    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols),
        F.lit(_ROW_OVERHEAD),
    )


def fits_broadcast(size: int | None) -> bool:
    """Return whether ``size``, a sum of :func:`estimate_row_bytes`, is small enough to broadcast."""
    return (size or 0) <= BROADCAST_BYTES


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of the estimated size of ``rows``.

    Each write builds its own copy of a broadcast, at several times the size of the rows. Key sets
    that grow with the input and feed many concurrent writes would exhaust the application's memory.
    """
    return rows.hint("merge")


class KeySet:
    """A deduplicated set of non-null keys, checkpointed once along with its statistics.

    ``key_cols`` names the key columns if the DataFrame has other columns too. ``totals`` are extra
    aggregates to compute in the same pass. ``stored`` is the checkpointed DataFrame, and ``rows``
    is the same data with a broadcast hint if it is small enough.
    """

    def __init__(
        self, keys_df: DataFrame, key_cols: Sequence[str] = (), /, **totals: Column
    ) -> None:
        self._on = list(key_cols) or keys_df.columns
        checkpoint_df, self.totals = checkpointed_with_totals(
            keys_df.distinct(),
            count=F.count("*"),
            size=F.sum(estimate_row_bytes(keys_df)),
            low=F.min(self._on[0]).cast("string"),
            high=F.max(self._on[0]).cast("string"),
            **totals,
        )
        self.count = self.totals["count"]
        self.is_empty = not self.count
        self.stored = checkpoint_df
        self.rows = (
            F.broadcast(checkpoint_df)
            if fits_broadcast(self.totals["size"])
            else checkpoint_df
        )
        key_type = keys_df.schema[self._on[0]].dataType
        self._range = [
            F.lit(self.totals[bound]).cast(key_type) for bound in ("low", "high")
        ]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` with the keys, avoiding a shuffle if the keys can be broadcast.

        A range filter on the first key column is pushed down to the scan, which enables data
        skipping on tables that are appended in the order of that column.
        """
        in_range_df = rows.filter(F.col(self._on[0]).between(*self._range))
        return in_range_df.join(self.rows, self._on, "left_semi").select(rows.columns)

    def pinpoint(self, rows: DataFrame, name: str) -> DataFrame:
        """Push down an IN filter on column ``name`` if there are few enough keys.

        This only reduces I/O. It keeps every matching row, but may keep non-matching rows too.
        """
        if self.count > MAX_SPELLED_KEYS:
            return rows
        return rows.filter(
            F.col(name).isin({value for (value,) in self.stored[[name]].collect()})
        )
