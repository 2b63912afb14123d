"""Filter ingested records to the athletes on the roster sheets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.text import folded
from squadlake.operators.keys import fits_broadcast, estimate_row_bytes
from squadlake.session import checkpointed_with_totals

KEY_TYPES = ("strength", "profile", "jersey", "tracking")


class EmptyAllowlistError(ValueError):
    """Raised when filtering is enabled but the allowlist is empty. Empty never means allow all."""


def _get_sheet_keys(entries: DataFrame) -> DataFrame:
    keys = entries.select(
        "strength_id",
        F.col("strength_id").cast("string").alias("strength"),
        F.col("profile_id").alias("profile"),
        folded("jersey").alias("jersey"),
        F.col("tracking_id").alias("tracking"),
    )
    unpivoted_df = keys.unpivot("strength_id", list(KEY_TYPES), "kind", "match_key")
    return unpivoted_df.filter("match_key IS NOT NULL")


def _get_crosswalk_keys(identity: DataFrame, athletes: DataFrame) -> DataFrame:
    return (
        identity.join(
            athletes.select("strength_id").distinct(), "strength_id", "left_semi"
        )
        .select(
            "strength_id",
            F.lit("tracking").alias("kind"),
            folded("tracking_id").alias("match_key"),
        )
        .filter("match_key <> ''")
    )


@dataclass(frozen=True)
class _SizedKeys:
    rows: DataFrame
    size_by_kind: dict[str, int | None]

    @classmethod
    def of(cls, keys: DataFrame) -> _SizedKeys:
        row_bytes = estimate_row_bytes(keys)
        size_aggs = {
            kind: F.sum(F.when(F.col("kind") == kind, row_bytes)) for kind in KEY_TYPES
        }
        return cls(*checkpointed_with_totals(keys, **size_aggs))


class Allowlist:
    """Allowed ids and jerseys from the roster sheets, checkpointed once with size estimates.

    Tracking records are filtered by jersey if any entry has one. Otherwise, or with
    ``use_jerseys=False``, they are filtered by the tracking ids from the sheets and the
    crosswalk. ``load_crosswalk`` is called lazily, only when those ids are needed.
    """

    def __init__(
        self,
        entries: DataFrame,
        load_crosswalk: Callable[[], DataFrame],
        use_jerseys: bool = True,
    ) -> None:
        self._on_sheets = _SizedKeys.of(_get_sheet_keys(entries))
        self._crosswalk = load_crosswalk
        self._use_jerseys = use_jerseys

    @cached_property
    def _with_crosswalk(self) -> _SizedKeys:
        keys = self._on_sheets.rows
        tracking_ids = keys.filter("kind = 'tracking'")
        return _SizedKeys.of(
            tracking_ids.unionByName(_get_crosswalk_keys(self._crosswalk(), keys))
        )

    @property
    def tracking_kind(self) -> str:
        """The key type used to filter tracking records."""
        by_jersey = self._use_jerseys and self._on_sheets.size_by_kind["jersey"]
        return "jersey" if by_jersey else "tracking"

    def _measured(self, key_type: str) -> _SizedKeys:
        return self._with_crosswalk if key_type == "tracking" else self._on_sheets

    def overview(self) -> DataFrame:
        """Return each key with its distinct athlete count and whether its key type is active."""
        keys = self._on_sheets.rows
        return (
            keys.unionByName(_get_crosswalk_keys(self._crosswalk(), keys))
            .groupBy("kind", "match_key")
            .agg(F.count_distinct("strength_id").alias("n_athletes"))
            .withColumn(
                "active", F.col("kind").isin("strength", "profile", self.tracking_kind)
            )
        )

    def require(self, key_type: str) -> None:
        """Raise :class:`EmptyAllowlistError` if there are no keys of the given type."""
        if not self._measured(key_type).size_by_kind[key_type]:
            raise EmptyAllowlistError(f"the roster sheets allow no {key_type} id")

    def _keys(self, key_type: str) -> DataFrame:
        self.require(key_type)
        sized_keys = self._measured(key_type)
        keys = sized_keys.rows.filter(F.col("kind") == key_type).selectExpr(
            "match_key AS _allowed"
        )
        return (
            F.broadcast(keys)
            if fits_broadcast(sized_keys.size_by_kind[key_type])
            else keys.distinct()
        )

    def _tracking_key(self) -> Column:
        return folded(
            "athlete_jersey" if self.tracking_kind == "jersey" else "stated_id"
        )

    def admits(self, key_type: str, key: Column) -> Column:
        """Return a non-null predicate for whether ``key`` is allowed. Raise on an empty list."""
        return F.coalesce(key, F.lit("")).isin(self._keys(key_type))

    def admits_tracking(self) -> Column:
        """Return the allowlist predicate on ``athlete_jersey`` or ``stated_id``, as applicable."""
        return self.admits(self.tracking_kind, self._tracking_key())

    def keep(self, df: DataFrame, key_type: str, key: Column) -> DataFrame:
        """Filter to rows with an allowed key. Rows with a non-null ``fault`` are also retained."""
        if "fault" in df.columns:
            return df.filter(F.col("fault").isNotNull() | self.admits(key_type, key))
        return df.join(self._keys(key_type), key == F.col("_allowed"), "left_semi")

    def keep_tracking(self, records: DataFrame) -> DataFrame:
        """Filter tracking records by the allowlist."""
        return self.keep(records, self.tracking_kind, self._tracking_key())
