"""Sync logic and raw table transformations for sleep, workout, cycle and recovery records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import documents, fields
from squadlake.functions.text import as_uuid, null_if_empty, stripped
from squadlake.functions.times import MICROS_PER_HOUR
from squadlake.operators.latest import LOAD_ORDER, get_current_rows
from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    PAGED_RESOURCES,
    is_good,
    page_records,
)

RECORD_KEY = ("resource", "user_id", "record_id")
PULL_USER_KEY = ["pull_id", "user_id"]
COUNT_COLUMNS = tuple(f"n_{resource}" for resource in PAGED_RESOURCES)

LOOKBACK_DAYS = 14

_RECOVERY_SCORES = ("recovery_score", "resting_heart_rate", "hrv")

TIME_FIELDS = {
    "start": fields.timestamp("start"),
    "end": fields.timestamp("end"),
    "created_at": fields.timestamp("created_at"),
    "nap": fields.boolean("nap"),
}


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record. Empty pages keep one row so no user is dropped.

    ``good`` is the page's success flag. ``record_key`` is null for a record without a key.
    ``record_id`` is the stored key, which for sleeps and workouts is null unless it is a UUID.
    """
    parsed_pages = documents.with_materialized_column(pages, "records", page_records())
    flagged_pages = parsed_pages.withColumn(
        "good", F.col("records").isNotNull() | is_good()
    )
    records = fields.with_fields(
        flagged_pages.select(
            "*", F.posexplode_outer("records").alias("pos", "payload")
        ),
        "payload",
        text_id=fields.text("id"),
        number_id=fields.integer("id"),
        cycle_id=fields.integer("cycle_id"),
    )
    has_uuid = F.col("resource").isin("sleep", "workout")
    numeric_key = F.expr("string(IF(resource = 'cycle', number_id, cycle_id))")
    record_key = F.when(has_uuid, null_if_empty(stripped("text_id"))).otherwise(
        numeric_key
    )
    record_id = F.when(has_uuid, as_uuid("record_key")).otherwise(F.col("record_key"))
    return records.withColumn("record_key", record_key).select(
        *LINEAGE_COLUMNS,
        "page",
        "resource",
        "user_id",
        "status",
        "good",
        "record_key",
        record_id.alias("record_id"),
        "payload",
    )


def summarize_user_outcomes(records: DataFrame, check_keys: bool = True) -> DataFrame:
    """Summarize each pull and user as either an ``error`` or keyed record counts per resource.

    A failed page is an error, as is an invalid UUID key when ``check_keys`` is set. If there are
    several errors, the first in sort order is reported.
    """
    invalid_key_sql = (
        "record_key IS NOT NULL AND record_id IS NULL" if check_keys else "false"
    )
    error_sql = f"""CASE
        WHEN NOT good THEN format_string('%s call failed (status %s)', resource, status)
        WHEN {invalid_key_sql} THEN format_string('%s key %s is no UUID', resource, record_key)
    END"""
    counts = (
        F.expr(
            f"count(record_key) FILTER (WHERE resource = '{resource}') AS n_{resource}"
        )
        for resource in PAGED_RESOURCES
    )
    return (
        records.groupBy(*PULL_USER_KEY)
        .agg(F.expr(f"min({error_sql}) AS error"), *counts)
        .selectExpr(
            *PULL_USER_KEY,
            "error",
            *(f"IF(error IS NULL, {name}, NULL) AS {name}" for name in COUNT_COLUMNS),
        )
    )


def filter_storable_records(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Keep records with a ``record_id`` whose user had no error in that pull."""
    failed = outcomes.filter("error IS NOT NULL")
    return records.filter("record_id IS NOT NULL").join(
        failed, PULL_USER_KEY, "left_anti"
    )


def build_sync_audit(
    responses: DataFrame, outcomes: DataFrame, lookback_days: int
) -> DataFrame:
    """Build one audit row per pull that has users: sync window, failures and record counts."""
    lookback_days = max(lookback_days, 1)
    pull_starts = responses.groupBy("pull_id").agg(
        F.min("fetched_at").alias("window_end")
    )
    totals = outcomes.groupBy("pull_id").agg(
        F.count("*").alias("n_users"),
        F.count("error").alias("n_failed"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS),
    )
    return totals.join(pull_starts, "pull_id").selectExpr(
        "pull_id",
        f"{lookback_days} AS lookback_days",
        f"window_end - make_dt_interval({lookback_days}) AS window_start",
        "window_end",
        "n_failed = 0 AS ok",
        "n_users",
        "n_failed",
        *COUNT_COLUMNS,
    )


def get_latest_records(
    wearable: DataFrame, resources: Sequence[str], *score_names: str
) -> DataFrame:
    """Return the latest version of each record of ``resources``, with time and score fields."""
    latest = get_current_rows(
        wearable.filter(F.col("resource").isin(*resources)), RECORD_KEY
    )
    score_fields = {name: fields.number(f"score.{name}") for name in score_names}
    return fields.with_fields(latest, "payload", **TIME_FIELDS, **score_fields)


def is_main_sleep() -> Column:
    """Return whether a record is a sleep that starts before it ends and is not marked as a nap."""
    return F.expr("resource = 'sleep' AND start < end AND nap IS NOT TRUE")


def sleep_hours() -> Column:
    """Return an aggregate of total main sleep duration in hours, null if there is none."""
    duration_micros = F.when(
        is_main_sleep(), F.unix_micros("end") - F.unix_micros("start")
    )
    return F.sum(duration_micros) / MICROS_PER_HOUR


def record_day() -> Column:
    """Return the date a record is attributed to.

    Main sleeps use ``end``, recoveries use ``created_at`` and other resources use ``start``.
    Any other sleep gets null.
    """
    event_time = (
        F.when(F.col("resource") == "sleep", F.when(is_main_sleep(), F.col("end")))
        .when(F.col("resource") == "recovery", F.col("created_at"))
        .otherwise(F.col("start"))
    )
    return F.to_date(event_time)


def build_daily_records(wearable: DataFrame) -> DataFrame:
    """Return the latest records with ``day`` and the inputs to :func:`aggregate_daily_metrics`."""
    records = get_latest_records(wearable, PAGED_RESOURCES, *_RECOVERY_SCORES, "strain")
    return records.withColumn("day", record_day()).select(
        *RECORD_KEY,
        *LOAD_ORDER,
        "day",
        "start",
        "end",
        "nap",
        *_RECOVERY_SCORES,
        "strain",
    )


def aggregate_daily_metrics(records: DataFrame) -> DataFrame:
    """Aggregate :func:`build_daily_records` output to sleep, recovery and strain per user and day.

    Scores come from the day's most recently ingested recovery and cycle records.
    """

    def latest_scores(resource: str, *score_names: str) -> Column:
        scores = F.when(
            F.col("resource") == resource, F.struct(*LOAD_ORDER, *score_names)
        )
        return F.max(scores).alias(resource)

    return (
        records.filter("day IS NOT NULL")
        .groupBy("user_id", "day")
        .agg(
            sleep_hours().alias("sleep_hours"),
            latest_scores("recovery", *_RECOVERY_SCORES),
            latest_scores("cycle", "strain"),
            F.expr("count_if(resource = 'workout') AS n_workouts"),
        )
        .select(
            "user_id",
            "day",
            "sleep_hours",
            *(f"recovery.{name}" for name in _RECOVERY_SCORES),
            F.col("cycle.strain").alias("day_strain"),
            "n_workouts",
        )
    )
