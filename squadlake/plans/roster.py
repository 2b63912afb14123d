"""Jobs for roster sheets, the allowlists derived from them, and wearable accounts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from squadlake.domain import accounts, cohort, tracking
from squadlake.functions.text import folded
from squadlake.plans.inputs import load_allowlist, read_roster_entries
from squadlake.sources.lake import Lake
from squadlake.sources.merging import upsert
from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    select_responses,
    parse_list_records,
)
from squadlake.sources.roster_sheet import get_rejected_rows
from squadlake.sources.tables import ACCOUNT_LINKS, API_RESPONSES, ROSTER, ROSTER_SHEET


def roster_sheet_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse manually maintained roster sheets of either layout into clean, typed athlete rows."""
    return read_roster_entries(Lake(spark, data_dir, store_dir))


def roster_sheet_problems(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return rejected non-empty sheet rows with reasons. No data is ingested for these athletes."""
    return get_rejected_rows(Lake(spark, data_dir, store_dir).read(ROSTER_SHEET))


def roster_allowlists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the IDs and jerseys that filter every ingest; ``active`` flags the types in use."""
    return load_allowlist(Lake(spark, data_dir, store_dir)).overview()


def roster_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    delete_missing: bool = False,
) -> DataFrame:
    """Upsert the roster from the sheets. An athlete's last entry overwrites the whole row.

    Athletes missing from the sheets are retained unless ``delete_missing`` is set. Returns the
    roster with the ``action`` taken for each row: ``inserted``, ``updated`` or ``kept``. The number
    of upserted rows is logged.
    """
    lake = Lake(spark, data_dir, store_dir)
    existing_df = lake.read(ROSTER)
    with lake.load("roster_sync") as load:
        updates_df = cohort.build_roster_rows(read_roster_entries(lake), run_time)
        if delete_missing:
            load.replace(ROSTER, updates_df)
        updates_df = (
            load.written(ROSTER) if delete_missing else upsert(load, ROSTER, updates_df)
        )
    actions_df = (
        updates_df.select("strength_id")
        .join(
            existing_df.selectExpr("strength_id", "'updated' AS action"),
            "strength_id",
            "left",
        )
        .selectExpr("strength_id", "coalesce(action, 'inserted') AS action")
    )
    return (
        lake.read(ROSTER)
        .join(actions_df, "strength_id", "left")
        .fillna("kept", ["action"])
    )


def tracking_scope_by_id(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the fetched stats and participant records allowlisted by ID, ignoring jerseys."""
    lake = Lake(spark, data_dir, store_dir)
    responses_df = lake.read(API_RESPONSES)
    allowlist = load_allowlist(lake, use_jerseys=False)
    stats_df, participants_df = (
        filter_fn(
            parse_list_records(select_responses(responses_df, resource)), allowlist
        )
        for resource, filter_fn in (
            ("stats", tracking.scoped_stats),
            ("participants", tracking.scoped_participants),
        )
    )
    return stats_df.unionByName(participants_df).select(
        *LINEAGE_COLUMNS,
        "resource",
        "activity_id",
        folded("stated_id").alias("tracking_id"),
    )


def eligible_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    user_id: str | None = None,
) -> DataFrame:
    """Return wearable accounts eligible for sync, flagging those due for renewal at ``as_of``."""
    lake = Lake(spark, data_dir, store_dir)
    links_df = accounts.usable_links(lake.read(ACCOUNT_LINKS), user_id)
    return accounts.account_states(
        links_df, read_roster_entries(lake), as_of or datetime.now(UTC)
    )


def account_links_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert landed consents, renewals and failed renewals, and return the account links table."""
    lake = Lake(spark, data_dir, store_dir)
    with lake.load("account_links") as load:
        updates_df = accounts.changed_links(
            lake.read(ACCOUNT_LINKS), lake.read(API_RESPONSES)
        )
        upsert(load, ACCOUNT_LINKS, updates_df)
    return lake.read(ACCOUNT_LINKS)
