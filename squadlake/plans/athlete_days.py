"""Keep the dashboards' stored athlete-day mart in sync with the raw tables and the crosswalk.

The mart is backed by a narrow *contributions* table that holds what each current record adds to a
day, keyed by vendor ids. New raw rows are merged into it, and only the affected days are
re-aggregated. When owners change, the mart is also recomputed from the contributions. Neither case
rereads old raw rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.domain import facts
from squadlake.domain.daily import ATHLETE_DAY_KEY
from squadlake.operators.frames import union_by_name
from squadlake.operators.keys import KeySet
from squadlake.operators.latest import latest_per_key
from squadlake.plans.increments import table_checksum
from squadlake.plans.inputs import load_owners
from squadlake.plans.marts import ATHLETE_DAYS
from squadlake.session import written_out
from squadlake.sources import merging
from squadlake.sources.lake import Lake, Load
from squadlake.sources.tables import (
    JUMP_EVENTS,
    PULL_ORDER_DDL,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    Table,
    week_partition_expr,
)

DASHBOARD_MART = replace(
    ATHLETE_DAYS,
    name="dashboard_athlete_day",
    key=tuple(ATHLETE_DAY_KEY),
    partition=week_partition_expr("day"),
    sorted_by=tuple(ATHLETE_DAY_KEY),
)
INITIAL_MART = replace(ATHLETE_DAYS, name="dashboard_athlete_day_first")
CONTRIBUTIONS = Table(
    "dashboard_shares",
    f"""source STRING, unit STRING, athlete_id STRING, athlete_jersey STRING, strength_id BIGINT,
    user_id STRING, day DATE, n_sessions BIGINT, player_load DOUBLE, distance DOUBLE, jumps BIGINT,
    n_sets BIGINT, best_peak_velocity DOUBLE, n_sleeps BIGINT, {PULL_ORDER_DDL},
    etl_ingested_at TIMESTAMP, ingest_id BIGINT""",
    partition=week_partition_expr("day"),
    lookup=("source", "unit"),
    sorted_by=("source", "day"),
)
PULLED_JUMPS = replace(JUMP_EVENTS, added="pull_date DATE, pull_id BIGINT")
OWNERS_CHECKSUM = Table("dashboard_owners_used", "checksum BIGINT")
PROCESSED_FOLDERS = Table("dashboard_folders_used", "table_name STRING, name STRING")

_CONTRIBUTION_BUILDERS = {
    STATS_RAW: facts.session_shares,
    STRENGTH_SETS: facts.set_shares,
    WEARABLE_RAW: facts.sleep_shares,
    JUMP_EVENTS: facts.jump_shares,
}


def aggregate_contributions(
    lake: Lake, contributions: DataFrame | None = None
) -> DataFrame:
    """Aggregate contributions (all by default) per owner and day. A missing key is left null."""
    return facts.aggregate_athlete_days(
        lake.read(CONTRIBUTIONS) if contributions is None else contributions,
        load_owners(lake),
    )


def _build_mart_rows(lake: Lake, contributions: DataFrame | None = None) -> DataFrame:
    return aggregate_contributions(lake, contributions).dropna(subset=ATHLETE_DAY_KEY)


def _record_processed_folders(load: Load) -> None:
    lake = load.lake
    processed = [
        {"table_name": t.name, "name": name}
        for t in _CONTRIBUTION_BUILDERS
        for name in lake.folders(t)
    ]
    load.replace(
        PROCESSED_FOLDERS, PROCESSED_FOLDERS.constant_rows(lake.spark, processed)
    )


def sync_mart_with_owners(lake: Lake) -> None:
    """Build the mart if it does not exist, or recompute it if the crosswalk or roster changed."""
    owners = load_owners(lake)
    checksum = table_checksum(owners.identity, owners.roster)
    if [(checksum,)] == lake.read(OWNERS_CHECKSUM).collect():
        return
    with lake.load(DASHBOARD_MART.name) as load:
        load.replace(
            OWNERS_CHECKSUM,
            OWNERS_CHECKSUM.constant_rows(lake.spark, [{"checksum": checksum}]),
        )
        if lake.holds(CONTRIBUTIONS):
            merging.upsert(
                load,
                DASHBOARD_MART,
                _build_mart_rows(lake),
                replacing=lake.read(DASHBOARD_MART),
            )
            return
        _record_processed_folders(load)
        merging.overwrite_table(
            load,
            CONTRIBUTIONS,
            union_by_name(
                build(lake.read(t)) for t, build in _CONTRIBUTION_BUILDERS.items()
            ),
        )
        load.replace(
            DASHBOARD_MART, _build_mart_rows(lake, load.written(CONTRIBUTIONS))
        )
        load.replace(INITIAL_MART, load.written(DASHBOARD_MART))


def read_new_raw_rows(lake: Lake) -> dict[Table, DataFrame]:
    """Return the rows in folders not yet merged into the mart, for each raw table that has any.

    Delivered jumps are excluded: they only appear in a new folder when their own is rewritten.
    """
    processed = set(map(tuple, lake.read(PROCESSED_FOLDERS).collect()))
    new_folders = {
        t: [name for name in lake.folders(t) if (t.name, name) not in processed]
        for t in _CONTRIBUTION_BUILDERS
    }
    new_rows = {
        table: lake.read(table, folders)
        for table, folders in new_folders.items()
        if folders
    }
    if JUMP_EVENTS in new_rows:
        new_rows[JUMP_EVENTS] = lake.read(
            PULLED_JUMPS, new_folders[JUMP_EVENTS]
        ).filter("pull_id IS NOT NULL")
    return new_rows


def merge_raw_increments(
    load: Load, new_rows: dict[Table, DataFrame], jumps: DataFrame | None = None
) -> None:
    """Merge :func:`read_new_raw_rows` into the contributions and re-aggregate the affected days.

    ``jumps`` holds all events of every (activity, athlete) pair whose events changed. Pass it if
    it is already available to avoid looking those events up in the table.
    """
    # Put ``unit`` first, because sorting is slow when most rows share the leading key.
    lake, merge_key = load.lake, ["unit", "source"]
    contributions = [
        _CONTRIBUTION_BUILDERS[table](rows)
        for table, rows in new_rows.items()
        if table is not JUMP_EVENTS
    ]
    if JUMP_EVENTS in new_rows:
        events = changed_events = jumps
        if jumps is None:
            # Jumps are replaced per athlete and activity, and one pair may span several folders.
            changed_events = new_rows[JUMP_EVENTS]
            events = merging.find_matching_rows(
                lake, JUMP_EVENTS, changed_events, JUMP_EVENTS.lookup
            )
        contributions += [
            facts.jump_shares(events),
            facts.get_jump_units(changed_events),
        ]
    incoming = written_out(CONTRIBUTIONS.conformed(union_by_name(contributions)))

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        records = incoming.unionByName(existing).filter(F.col("source") != facts.JUMPS)
        return latest_per_key(records, merge_key).unionByName(
            incoming.filter("jumps IS NOT NULL")
        )

    previous = merging.merge_matching(
        load, CONTRIBUTIONS, incoming, merge_key, merge_with_existing
    )
    affected_days = KeySet(incoming.unionByName(previous).select("day").dropna()).stored
    mart_rows = _build_mart_rows(
        lake,
        merging.find_matching_rows_after_load(
            load, CONTRIBUTIONS, affected_days, ["day"]
        ),
    )
    merging.replace_matching(load, DASHBOARD_MART, mart_rows, affected_days, ["day"])
    _record_processed_folders(load)


def run_incremental_mart_load(lake: Lake) -> None:
    """Run :func:`merge_raw_increments` as a separate load if there are new raw rows."""
    if new_rows := read_new_raw_rows(lake):
        with lake.load(DASHBOARD_MART.name) as load:
            merge_raw_increments(load, new_rows)
