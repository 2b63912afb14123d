"""Backfill the raw tables after a roster change without modifying existing rows.

A nightly load filters each record once, using that day's roster. A *catch-up run* re-evaluates all
records still in the landing table against the current roster, and appends those whose lineage key
is not stored yet.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import profiles, stats, wearable
from squadlake.domain.allowlist import Allowlist
from squadlake.domain.outcomes import ParsedBodies
from squadlake.operators.frames import union_by_name, with_group_totals
from squadlake.operators.latest import LOAD_ORDER
from squadlake.plans import ingest
from squadlake.plans.inputs import load_allowlist
from squadlake.plans.pulls import LandingIndex
from squadlake.plans.wearable_sync import WEARABLE, WearableSync, load_wearable
from squadlake.session import run_concurrently
from squadlake.sources.lake import Lake
from squadlake.sources.responses import LINEAGE_COLUMNS
from squadlake.sources.roster_sheet import get_roster_entries
from squadlake.sources.tables import API_RESPONSES, ATHLETE_IDENTITY, ROSTER

log = logging.getLogger(__name__)

RAW_STEPS = (ingest.TRACKING, ingest.STRENGTH, ingest.PROFILES, WEARABLE)


def _has_pending_steps(lake: Lake, catch_up: int) -> bool:
    return not all(
        lake.has_load(replace(step, catch_up=catch_up).label) for step in RAW_STEPS
    )


def load_raw_tables(
    lake: Lake,
    responses: DataFrame,
    allowlist: Allowlist,
    catch_up: int | None = None,
    index: LandingIndex | None = None,
    parsed: ParsedBodies | None = None,
) -> None:
    """Run the four raw loads concurrently, as a nightly load or as catch-up run ``catch_up``.

    Nothing is written unless the allowlist has at least one entry for each load. Pass ``index`` or
    ``parsed`` to reuse an existing index of the responses or their already parsed bodies.
    """
    for kind in ("strength", "profile", allowlist.tracking_kind):
        allowlist.require(kind)
    if index is None and (catch_up is None or _has_pending_steps(lake, catch_up)):
        index = LandingIndex(responses, RAW_STEPS)
    loaders = (
        partial(ingest.load_tracking, parsed=parsed),
        ingest.load_strength,
        partial(ingest.load_profiles, parsed=parsed),
        partial(load_wearable, sync=WearableSync(), parsed=parsed),
    )
    options = {"loaded_at": datetime.now(UTC), "catch_up": catch_up, "index": index}
    run_concurrently(
        lake.spark,
        [partial(loader, lake, responses, allowlist, **options) for loader in loaders],
    )
    if catch_up is not None:
        log.info(
            "caught up: %s",
            catch_up_counts(lake).filter(F.col("run") == catch_up).collect(),
        )


def roster_allowlist(lake: Lake) -> Allowlist:
    """Build the allowlist from the last synced roster instead of the roster sheets."""
    return Allowlist(
        get_roster_entries(lake.read(ROSTER)), lambda: lake.read(ATHLETE_IDENTITY)
    )


def _read_catch_up_logs(lake: Lake) -> DataFrame:
    return union_by_name(
        lake.read(step.log).filter(F.col("table_name") == step.tables[0].name)
        for step in RAW_STEPS
    ).filter("catch_up IS NOT NULL")


def catch_up_counts(lake: Lake) -> DataFrame:
    """Return ``inserted`` and ``already_stored`` counts per catch-up ``run`` and ``table_name``."""
    count_exprs = (F.sum(name).alias(name) for name in ("inserted", "already_stored"))
    return (
        _read_catch_up_logs(lake)
        .groupBy(F.col("catch_up").alias("run"), "table_name")
        .agg(*count_exprs)
    )


def get_catch_up_rows(lake: Lake) -> DataFrame:
    """Return the lineage of each row appended by a catch-up ``run`` and its ``is_current`` flag."""

    def read_pulled_rows(step) -> DataFrame:
        rows = lake.read_with_folders(step.tables[0]).filter("pull_id IS NOT NULL")
        return rows.withColumn("table_name", F.lit(step.tables[0].name))

    keyed_sources = (
        (stats.with_athlete_tag(read_pulled_rows(ingest.TRACKING)), stats.STATS_KEY),
        (read_pulled_rows(ingest.STRENGTH), ["set_reference"]),
        (
            profiles.with_lowered_id(read_pulled_rows(ingest.PROFILES)),
            profiles.PROFILE_KEY,
        ),
        (read_pulled_rows(WEARABLE), wearable.RECORD_KEY),
    )
    load_order = F.struct(*LOAD_ORDER).alias("place")
    rows = union_by_name(
        df.select(
            "table_name",
            *LINEAGE_COLUMNS,
            "folder",
            F.array(*key_cols).alias("record"),
            load_order,
        )
        for df, key_cols in keyed_sources
    )
    runs = (
        _read_catch_up_logs(lake)
        .selectExpr("'load=' || run AS folder", "catch_up AS run")
        .distinct()
    )
    return (
        with_group_totals(rows, ["table_name", "record"], last=F.max("place"))
        .join(runs, "folder")
        .selectExpr(
            "table_name",
            *LINEAGE_COLUMNS,
            "run",
            "place.ingest_id",
            "place = last AS is_current",
        )
    )


def catch_up_raw_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    run: int | None = None,
    from_roster: bool = False,
) -> DataFrame:
    """Backfill the four raw tables with the missing landed records that the current roster allows.

    Existing rows are kept even if their athlete has left or their API call was retried, and a row
    from an older pull never supersedes one from a later pull. ``run`` defaults to the first
    unfinished run; a finished run is not repeated. ``from_roster`` filters by the synced roster
    instead of the sheets. Returns the rows of all catch-up runs.
    """
    lake = Lake(spark, data_dir, store_dir)
    allowlist = roster_allowlist(lake) if from_roster else load_allowlist(lake)
    run_number = (
        next(filter(partial(_has_pending_steps, lake), count(1)))
        if run is None
        else run
    )
    load_raw_tables(lake, lake.read(API_RESPONSES), allowlist, run_number)
    return get_catch_up_rows(lake)
