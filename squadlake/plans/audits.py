"""Audit reports for checking loads and profiling vendor payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import audits, profiles, stats, wearable
from squadlake.functions.text import digits_as_number
from squadlake.operators.frames import union_by_name
from squadlake.operators.spreading import spread
from squadlake.sources.files import json_files
from squadlake.sources.lake import Lake
from squadlake.sources.responses import parse_all_records
from squadlake.sources.tables import (
    API_RESPONSES,
    PROFILES_RAW,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
)

KEY_PROFILE = json_files(
    "payload_key_profile",
    """dataset STRING, field STRING, n_rows BIGINT, n_null BIGINT, n_number BIGINT,
    n_string BIGINT, n_boolean BIGINT, n_nested BIGINT, share DOUBLE""",
)


def stats_revision_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the sessions where a later pull revised an athlete's player load."""
    return stats.find_load_revisions(Lake(spark, data_dir, store_dir).read(STATS_RAW))


def payload_key_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a JSON report of the keys in the vendors' documents, with their counts and types."""
    lake = Lake(spark, data_dir, store_dir)
    documents = union_by_name(
        spread(lake.read(table), "ingest_id").selectExpr(
            f"{dataset_expr} AS dataset", f"{document_col} AS document"
        )
        for table, dataset_expr, document_col in (
            (STATS_RAW, "'stats'", "stats_payload"),
            (STRENGTH_SETS, "'sets'", "raw"),
            (PROFILES_RAW, "'profiles'", "raw"),
            (WEARABLE_RAW, "'wearable:' || resource", "payload"),
        )
    )
    return lake.publish(KEY_PROFILE, audits.profile_json_keys(documents))


def landed_key_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Profile the keys and types of landed records to detect vendor schema drift before loading."""
    records = parse_all_records(Lake(spark, data_dir, store_dir).read(API_RESPONSES))
    return audits.profile_json_keys(
        records.selectExpr("resource AS dataset", "record AS document")
    )


def load_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report what each completed load in the store wrote to each table, and when."""
    return Lake(spark, data_dir, store_dir).history()


def raw_table_freshness(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the row count, new record count and last load time per raw table and load day."""
    lake = Lake(spark, data_dir, store_dir)
    return audits.summarize_daily_loads(
        {
            STATS_RAW.name: (
                stats.with_athlete_tag(lake.read(STATS_RAW)),
                stats.STATS_KEY,
            ),
            STRENGTH_SETS.name: (lake.read(STRENGTH_SETS), ["set_reference"]),
            PROFILES_RAW.name: (
                profiles.with_lowered_id(lake.read(PROFILES_RAW)),
                profiles.PROFILE_KEY,
            ),
            WEARABLE_RAW.name: (lake.read(WEARABLE_RAW), wearable.RECORD_KEY),
        }
    )


def approx_source_reach(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct athletes and records delivered by each source, per week and overall."""
    lake = Lake(spark, data_dir, store_dir)
    return audits.estimate_source_cardinality(
        {
            "tracking": (
                stats.with_athlete_tag(lake.read(STATS_RAW)),
                F.col("athlete_tag"),
                stats.STATS_KEY,
            ),
            "strength": (
                lake.read(STRENGTH_SETS),
                digits_as_number("athlete_reference"),
                ["set_reference"],
            ),
            "wearable": (
                lake.read(WEARABLE_RAW),
                F.col("user_id"),
                wearable.RECORD_KEY,
            ),
        }
    )
