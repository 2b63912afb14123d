"""Common schema and helpers for the records that jobs reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.sources.responses import (
    LINEAGE_COLUMNS,
    select_responses,
    parse_list_records,
)
from squadlake.sources.tables import Table

_REQUEST_COLUMNS = ("resource", "activity_id", "athlete_id", "tenant_id", "user_id")


def build_rejects_table(job_name: str) -> Table:
    """Define a job's rejects table. ``skipped_in`` names the table the row was excluded from."""
    return Table(
        f"{job_name}_rejects",
        """pull_id BIGINT, response_id BIGINT, pos INT, resource STRING, activity_id STRING,
        athlete_id STRING, tenant_id STRING, user_id STRING, status INT, reason STRING,
        content STRING, skipped_in STRING, fails_pull BOOLEAN""",
    )


def to_rejects(
    df: DataFrame,
    reason: Column | str,
    content_column: str | None = None,
    *,
    skipped_in: Table | None = None,
    fails_pull: Column | bool = False,
) -> DataFrame:
    """Convert ``df`` to rejects, keeping any lineage and request columns and ``content_column``."""
    return df.select(
        *(
            name
            for name in (*LINEAGE_COLUMNS, *_REQUEST_COLUMNS, "status")
            if name in df.columns
        ),
        F.lit(reason).alias("reason"),
        F.expr(f"string({content_column or 'NULL'}) AS content"),
        F.lit(skipped_in and skipped_in.name).cast("string").alias("skipped_in"),
        F.lit(fails_pull).alias("fails_pull"),
    )


def get_fault_rejects(
    records_df: DataFrame, skipped_in: Table | None = None
) -> DataFrame:
    """Return rejects for the failed calls and malformed lines in records parsed ``with_faults``."""
    faulty_df = records_df.filter("fault IS NOT NULL")
    return to_rejects(faulty_df, F.col("fault"), "faulty_body", skipped_in=skipped_in)


def get_activity_list_rejects(responses_df: DataFrame) -> DataFrame:
    """Return rejects for activities responses with an error status, a malformed body or no list."""
    return get_fault_rejects(
        parse_list_records(
            select_responses(responses_df, "activities"), with_faults=True
        )
    )


def get_chunk_rejects(responses_df: DataFrame, resource: str) -> DataFrame:
    """Return rejects for non-200 responses of a line-delimited resource; these fail their pull."""
    failed_df = select_responses(responses_df, resource).filter(
        "status IS DISTINCT FROM 200"
    )
    return to_rejects(failed_df, "status", fails_pull=True)
