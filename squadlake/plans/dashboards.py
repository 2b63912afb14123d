"""Load each night's pulls into the raw tables and refresh the stored athlete-day mart."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import load_index
from squadlake.domain.daily import ATHLETE_DAY_KEY
from squadlake.functions.text import as_uuid, lowered
from squadlake.functions.times import from_epoch
from squadlake.operators.frames import union_by_name
from squadlake.plans import athlete_days, ingest
from squadlake.plans.athlete_days import INITIAL_MART, DASHBOARD_MART, PULLED_JUMPS
from squadlake.plans.inputs import load_allowlist
from squadlake.plans.pulls import LandingIndex, PendingPulls, IngestStep
from squadlake.plans.rejects import get_fault_rejects
from squadlake.plans.wearable_sync import WEARABLE, WearableSync, load_wearable
from squadlake.session import run_concurrently, written_out
from squadlake.sources import merging
from squadlake.sources.lake import Lake
from squadlake.sources.responses import filter_valid_records
from squadlake.sources.tables import API_RESPONSES, JUMP_EVENTS, Table

log = logging.getLogger(__name__)

NIGHTLY_REPORT = Table(
    "dashboard_nights",
    "pull_date DATE, step STRING, inserted BIGINT, failed_calls BIGINT",
    key=("pull_date", "step"),
)

JUMPS_STEP = IngestStep(
    "jumps", (PULLED_JUMPS,), ("activities", "participants", "events")
)
DASHBOARD_STEP = IngestStep("dashboard", ())
NIGHTLY_STEPS = (ingest.TRACKING, ingest.STRENGTH, WEARABLE, JUMPS_STEP)


def load_jumps(
    lake: Lake, landed: DataFrame, index: LandingIndex | None = None
) -> DataFrame | None:
    """Load jumps from pending pulls, replacing all earlier jumps of the same activity and athlete.

    Returns the inserted jumps, or ``None`` if no pull was pending.
    """
    if (pulls := JUMPS_STEP.pending(lake, landed, index)) is None:
        return None
    responses = pulls.responses
    key_cols = ["activity_id", "athlete_id"]
    pull_cols = ["pull_date", "pull_id"]
    activities = load_index.window_activities(
        responses, load_index.pull_windows(pulls.dates)
    )
    parsed_jumps = written_out(
        load_index.jump_details(responses, written_out(activities), labels=())
    )
    incoming = (
        filter_valid_records(parsed_jumps)
        .join(pulls.dates, "pull_id")
        .withColumns(
            {"activity_id": as_uuid("activity_id"), "athlete_id": lowered("athlete_id")}
        )
        .filter("activity_id IS NOT NULL")
    )
    stored_jumps_table = replace(PULLED_JUMPS, delivered=False)
    existing = merging.find_matching_rows(
        lake, stored_jumps_table, incoming, JUMP_EVENTS.lookup
    )
    latest_pulls = (
        union_by_name([incoming, existing])
        .groupBy(*key_cols)
        .agg(F.max(F.struct(*pull_cols)).alias("latest"))
    )
    with lake.load(JUMPS_STEP.label) as load:
        events = written_out(
            incoming.join(
                latest_pulls.select(*key_cols, "latest.*"), [*key_cols, *pull_cols]
            )
            .withColumn("event_time", from_epoch("start_time"))
            .groupBy(
                *key_cols, *pull_cols, "event_time", "jump_attribute", "jump_height"
            )
            .agg(F.max("fetched_at").alias("synced_at"))
        )
        merging.replace_matching(load, PULLED_JUMPS, events, events, JUMP_EVENTS.lookup)
        pulls.tally(PULLED_JUMPS, events)
        pulls.finish(load, [get_fault_rejects(parsed_jumps)])
    return JUMP_EVENTS.conformed(events)


def _build_nightly_report(nightly_pulls: PendingPulls, pull_date: date) -> DataFrame:
    """Count the inserted rows and failed API calls per step for one night's pulls."""
    step_rows = (
        union_by_name(
            [
                nightly_pulls.stored(step.tables[0]).selectExpr("1 AS inserted"),
                nightly_pulls.stored(step.rejects)
                .filter(
                    "skipped_in IS NULL AND (response_id IS NOT NULL OR user_id IS NOT NULL)"
                )
                .selectExpr("1 AS failed_calls"),
                NIGHTLY_REPORT.constant_rows(nightly_pulls.lake.spark, [{}]),
            ]
        ).withColumn("step", F.lit(step.name))
        for step in NIGHTLY_STEPS
    )
    count_exprs = (F.count(name).alias(name) for name in ("inserted", "failed_calls"))
    return (
        union_by_name(step_rows)
        .groupBy(F.lit(pull_date).alias("pull_date"), "step")
        .agg(*count_exprs)
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the landed pulls one night at a time and incrementally update the athlete-day mart.

    Corrections may update or delete rows for any earlier day. ``is_new`` flags rows that were not
    in the mart before the first pull. Nightly counts are written to ``dashboard_nights``. Rows
    appended by other jobs are merged too. A restarted job resumes where it stopped, and a run with
    no new data writes nothing.
    """
    lake = Lake(spark, data_dir, store_dir)
    landed = lake.read(API_RESPONSES)
    allowlist = load_allowlist(lake)
    for kind in ("strength", allowlist.tracking_kind):
        allowlist.require(kind)
    athlete_days.sync_mart_with_owners(lake)
    pending = DASHBOARD_STEP.pending(lake, landed)
    for pull_date, nightly_pulls in pending.by_date(NIGHTLY_STEPS) if pending else ():
        # After an interrupted run, the mart may be missing jumps besides those loaded below.
        has_unmerged_jumps = JUMP_EVENTS in athlete_days.read_new_raw_rows(lake)
        index = LandingIndex(nightly_pulls.responses, NIGHTLY_STEPS)
        *_, jumps = run_concurrently(
            spark,
            [
                partial(
                    ingest.load_tracking,
                    lake,
                    nightly_pulls.responses,
                    allowlist,
                    index=index,
                ),
                partial(
                    ingest.load_strength,
                    lake,
                    nightly_pulls.responses,
                    allowlist,
                    index=index,
                ),
                partial(
                    load_wearable,
                    lake,
                    nightly_pulls.responses,
                    allowlist,
                    WearableSync(),
                    index=index,
                ),
                partial(load_jumps, lake, nightly_pulls.responses, index),
            ],
        )
        with lake.load(DASHBOARD_STEP.label) as load:
            report = merging.upsert(
                load, NIGHTLY_REPORT, _build_nightly_report(nightly_pulls, pull_date)
            )
            nightly_pulls.finish(load, [])
            if new_rows := athlete_days.read_new_raw_rows(lake):
                athlete_days.merge_raw_increments(
                    load, new_rows, None if has_unmerged_jumps else jumps
                )
        log.info("night of %s: %s", pull_date, report.drop("pull_date").collect())
    athlete_days.run_incremental_mart_load(lake)
    initial_keys = lake.read(INITIAL_MART).selectExpr(
        *ATHLETE_DAY_KEY, "false AS is_new"
    )
    return (
        lake.read(DASHBOARD_MART)
        .join(initial_keys, ATHLETE_DAY_KEY, "left")
        .fillna(True, ["is_new"])
    )
