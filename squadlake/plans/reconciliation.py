"""Nightly reconciliation: verify that every landed record is stored or excluded with a reason."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import accounts, outcomes, sightings, tracking, wearable
from squadlake.domain.allowlist import Allowlist
from squadlake.operators.frames import union_by_name
from squadlake.operators.keys import KeySet
from squadlake.plans.catch_up import RAW_STEPS, load_raw_tables
from squadlake.plans.inputs import load_allowlist
from squadlake.plans.pulls import LandingIndex
from squadlake.plans.wearable_sync import WearableSync
from squadlake.session import run_concurrently, written_out
from squadlake.sources.lake import Lake
from squadlake.sources.responses import LINEAGE_COLUMNS, select_responses
from squadlake.sources.tables import ACCOUNT_LINKS, API_RESPONSES, Table

EXCLUDED_RECORDS = Table(
    "reconciliation_left_out",
    "pull_id BIGINT, response_id BIGINT, pos INT, resource STRING, outcome STRING",
)
DIFFERENCES = Table(
    "reconciliation_differences",
    f"{EXCLUDED_RECORDS.ddl}, expected BIGINT, found BIGINT",
)
OUTCOME_COUNTS = Table(
    "reconciliation_counts",
    "pull_id BIGINT, resource STRING, outcome STRING, n_records BIGINT, n_responses BIGINT",
)


class ReconciliationError(RuntimeError):
    """Raised when the raw tables do not match the records expected under the ingestion rules."""


def _parse_bodies(
    lake: Lake, responses_df: DataFrame, calls_df: DataFrame, allowlist: Allowlist
) -> outcomes.ParsedBodies:
    parsed_dfs = (
        tracking.extract_activity_ids(responses_df),
        sightings.sightings(select_responses(responses_df, "profiles")),
        WearableSync().records(lake, responses_df, allowlist, calls_df),
    )
    write_tasks = [partial(written_out, df) for df in parsed_dfs]
    activity_ids_df, profiles_df, wearable_df = run_concurrently(
        lake.spark, write_tasks
    )
    user_outcomes_df = written_out(wearable.summarize_user_outcomes(wearable_df))
    return outcomes.ParsedBodies(
        activity_ids_df, profiles_df, wearable_df, user_outcomes_df
    )


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    night: date | None = None,
) -> DataFrame:
    """Run the four raw loads and classify each landed record as stored or excluded with a reason.

    ``night`` limits the check to the pulls of that date. Excluded records are listed by lineage key
    in ``reconciliation_left_out``. Each record is also checked against the raw tables; missing,
    duplicate or unexpected records are written to ``reconciliation_differences`` and fail the job.
    Dates that were loaded with a different roster will show mismatches. Returns the counts per
    pull, resource and outcome.
    """
    lake = Lake(spark, data_dir, store_dir)
    responses_df, allowlist = lake.read(API_RESPONSES), load_allowlist(lake)
    if night is not None:
        pull_dates_df = responses_df.groupBy("pull_id").agg(
            F.max("pull_date").alias("night")
        )
        responses_df = KeySet(
            pull_dates_df.filter(F.col("night") == night), ["pull_id"]
        ).keep(responses_df)
    allowed_users = accounts.allowed_users(lake.read(ACCOUNT_LINKS), allowlist)
    index = LandingIndex(responses_df, RAW_STEPS)
    pull_keys, calls_df = index.pulls, index.calls
    parsed = _parse_bodies(lake, responses_df, calls_df, allowlist)
    _, outcomes_df = run_concurrently(
        spark,
        [
            lambda: load_raw_tables(
                lake, responses_df, allowlist, index=index, parsed=parsed
            ),
            lambda: written_out(
                outcomes.record_outcomes(
                    responses_df, calls_df, parsed, allowlist, allowed_users
                )
            ),
        ],
    )
    raw_lineage_df = pull_keys.keep(
        union_by_name(
            lake.read(step.tables[0]).select(*LINEAGE_COLUMNS) for step in RAW_STEPS
        )
    )
    with lake.load("reconciliation") as load:
        load.replace(
            EXCLUDED_RECORDS, outcomes_df.filter(F.col("outcome") != outcomes.STORED)
        )
        load.replace(DIFFERENCES, outcomes.differences(outcomes_df, raw_lineage_df))
        load.replace(OUTCOME_COUNTS, outcomes.outcome_counts(outcomes_df))
    if mismatch_count := load.row_counts()[DIFFERENCES.name]:
        raise ReconciliationError(
            f"{mismatch_count} records are not stored as they should be; see {DIFFERENCES.name}, which"
            f" starts with {load.written(DIFFERENCES).first()}"
        )
    return load.written(OUTCOME_COUNTS)
