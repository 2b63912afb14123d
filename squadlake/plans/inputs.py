"""Loaders for inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from squadlake.domain.allowlist import Allowlist
from squadlake.domain.daily import DailySeries
from squadlake.domain.identity import OwnerResolver
from squadlake.sources import tables
from squadlake.sources.lake import Lake
from squadlake.sources.roster_sheet import parse_sheet_entries


def read_roster_entries(lake: Lake) -> DataFrame:
    """Read and parse the entries of all roster sheets."""
    return parse_sheet_entries(lake.read(tables.ROSTER_SHEET))


def load_allowlist(
    lake: Lake, scoped: bool = True, use_jerseys: bool = True
) -> Allowlist | None:
    """Build the allowlist from all roster sheets, or return ``None`` if scoping is disabled."""
    if not scoped:
        return None
    return Allowlist(
        read_roster_entries(lake),
        lambda: lake.read(tables.ATHLETE_IDENTITY),
        use_jerseys,
    )


def load_owners(lake: Lake) -> OwnerResolver:
    """Build the resolver that maps vendor ids to athletes using the crosswalk and the roster."""
    return OwnerResolver(lake.read(tables.ATHLETE_IDENTITY), lake.read(tables.ROSTER))


def load_daily_series(lake: Lake, *sources: tables.Table) -> DailySeries:
    """Build every athlete's daily series from the given raw tables."""
    return DailySeries(
        load_owners(lake), **{table.name: lake.read(table) for table in sources}
    )
