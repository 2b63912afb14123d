"""Propagate a new roster workbook to the dashboards and report restated athlete history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from squadlake.domain import marts
from squadlake.plans import athlete_days, people, roster
from squadlake.plans.athlete_days import DASHBOARD_MART
from squadlake.plans.increments import table_checksum
from squadlake.plans.marts import ATHLETE_DAYS
from squadlake.sources.lake import Lake, Load
from squadlake.sources.tables import ACCOUNT_LINKS, ROSTER_SHEET, Table

log = logging.getLogger(__name__)

MART_BEFORE = Table("rollout_mart_before", ATHLETE_DAYS.ddl)
UNMATCHED_ROW_COUNTS = Table(
    "rollout_unowned_rows", "source STRING, n_rows BIGINT, without_owner BIGINT"
)
PROGRESS = Table("rollout_progress", "workbook BIGINT, finished BOOLEAN")


def _refresh_mart(lake: Lake) -> None:
    athlete_days.sync_mart_with_owners(lake)
    athlete_days.run_incremental_mart_load(lake)


def _record_progress(load: Load, checksum: int, finished: bool) -> None:
    progress = [{"workbook": checksum, "finished": finished}]
    load.replace(PROGRESS, PROGRESS.constant_rows(load.lake.spark, progress))


def _run_rollout(lake: Lake, checksum: int, has_begun: bool) -> None:
    if not has_begun:
        _refresh_mart(lake)
        with lake.load("rollout-begun") as load:
            load.replace(MART_BEFORE, lake.read(DASHBOARD_MART))
            _record_progress(load, checksum, finished=False)
    for job in (roster.roster_sync, people.crosswalk_import):
        job(lake.spark, lake.data_dir, lake.store_dir)
    _refresh_mart(lake)
    with lake.load("rollout-finished") as load:
        load.replace(
            UNMATCHED_ROW_COUNTS,
            marts.count_unassigned_rows(athlete_days.aggregate_contributions(lake)),
        )
        _record_progress(load, checksum, finished=True)
    log.info(
        "rows still without an owner: %s", load.written(UNMATCHED_ROW_COUNTS).collect()
    )


def roster_change_rollout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Propagate the roster sheets to the roster, the crosswalk and the stored athlete-day mart.

    Raw rows are not modified, but a row from any date may gain, lose or change its owner. Returns
    every athlete in the old or new mart, with their added, removed and changed days and their
    totals. Rows that still match no athlete are counted per source in ``rollout_unowned_rows``.

    An interrupted rollout resumes with its original mart snapshot. The job is idempotent: a rerun
    with the same sheets and wearable links writes nothing and returns the same rows.
    """
    lake = Lake(spark, data_dir, store_dir)
    links_df = lake.read(ACCOUNT_LINKS).select("user_id", "state_label")
    checksum = table_checksum(lake.read(ROSTER_SHEET), links_df)
    last_run = lake.read(PROGRESS).first()
    if last_run == (checksum, True):
        _refresh_mart(lake)
    else:
        _run_rollout(
            lake, checksum, has_begun=last_run is not None and not last_run.finished
        )
    return marts.restated_athletes(lake.read(MART_BEFORE), lake.read(DASHBOARD_MART))
