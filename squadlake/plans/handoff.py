"""File-based handoff: write the exports, then load the stored tables from those same files."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import load_index, stats
from squadlake.filesystem import StoragePath
from squadlake.functions import documents
from squadlake.operators.changes import with_versions
from squadlake.operators.frames import union_by_name
from squadlake.operators.latest import LOAD_ORDER
from squadlake.plans import exports, ingest
from squadlake.plans.inputs import load_allowlist
from squadlake.plans.load_index import (
    LOAD_INDEX,
    RESULT_DOCUMENTS,
    RUN_ACTIVITIES,
    RUNS,
    load_given_runs,
    read_result_documents,
)
from squadlake.plans.pulls import read_appended_rows
from squadlake.session import checkpointed_with_totals, run_concurrently, written_out
from squadlake.sources.files import read_record_lines
from squadlake.sources.lake import Lake
from squadlake.sources.tables import API_RESPONSES, Table

log = logging.getLogger(__name__)

RUN_EXPORT = replace(
    RESULT_DOCUMENTS,
    name="load_index_export",
    partition="pull_id",
    options={**documents.JSON_WRITE_OPTIONS, "pretty": "true"},
    read_options={"multiLine": "true"},
)
HANDOFF_COUNTS = Table(
    "handoff_counts",
    "table_name STRING, exported BIGINT, inserted BIGINT, skipped BIGINT",
)


class UnreadableExportError(OSError):
    """An export is missing, truncated or corrupt. Never treat this as "nothing to load"."""


def _read_validated_export(lake: Lake, export: Table) -> tuple[DataFrame, int]:
    """Return an export's records or documents and their count, raising if any are lost or invalid."""
    loads = lake.history().filter(F.col("table_name") == export.name)
    latest_load = loads.orderBy(F.desc("load")).first()
    folder = f"{lake.store_dir}/{export.name}/load={latest_load and latest_load.load}"
    if latest_load is None or not StoragePath(lake.spark, folder).exists():
        raise UnreadableExportError(f"{lake.store_dir} holds no {export.name}")
    if export is RUN_EXPORT:
        rows = read_result_documents(lake.spark, folder)
        valid_condition = "activities IS NOT NULL"
    else:
        rows = read_record_lines(lake.spark, folder)
        valid_condition = "fault IS NULL"
    rows, counts = checkpointed_with_totals(
        rows, written_out, found=F.count("*"), sound=F.count_if(F.expr(valid_condition))
    )
    if set(counts.values()) != {latest_load.n_rows}:
        raise UnreadableExportError(
            f"{export.name} was written with {latest_load.n_rows} rows: {counts}"
        )
    return rows, latest_load.n_rows


def _report_counts(lake: Lake, exported_counts: dict[Table, int]) -> None:
    count_rows = [
        {"table_name": table.name, "exported": count}
        for table, count in exported_counts.items()
    ]
    logs = (
        lake.read(step.log) for step in (ingest.TRACKING, ingest.STRENGTH, LOAD_INDEX)
    )
    counts = (
        union_by_name([HANDOFF_COUNTS.constant_rows(lake.spark, count_rows), *logs])
        .groupBy("table_name")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in HANDOFF_COUNTS.columns[1:]
            )
        )
    )
    log.info("handed over %s", lake.publish(HANDOFF_COUNTS, counts).collect())


def _read_uploaded_rows(lake: Lake) -> DataFrame:
    def select_report_columns(
        rows: DataFrame, document_col: str, *expressions: str
    ) -> DataFrame:
        with_key_count = rows.withColumn(
            "n_keys", F.size(documents.distinct_keys(document_col))
        )
        return with_key_count.selectExpr("pull_id", *LOAD_ORDER, "n_keys", *expressions)

    sessions = select_report_columns(
        stats.with_stats_day(
            read_appended_rows(lake, ingest.LOADED_STATS), "total_player_load"
        ),
        "stats_payload",
        *("'stats' AS kind", "activity_id AS record_key"),
        *("athlete_tag AS athlete", "total_player_load AS value"),
    )
    sets = select_report_columns(
        read_appended_rows(lake, ingest.LOADED_SETS),
        "raw",
        *("'set' AS kind", "set_reference AS record_key"),
        *("coalesce(athlete_reference, '') AS athlete", "bar_weight AS value"),
    )
    # Runs have no ingest ids, so order them by their pull's date, then by pull id.
    run_dates = lake.read(RUNS).select("run_id", "end_date")
    run_activities = (
        lake.read(RUN_ACTIVITIES)
        .join(run_dates, "run_id")
        .selectExpr(
            *(
                "'load_index' AS kind",
                "activity_id AS record_key",
                "'' AS athlete",
                "pull_id",
            ),
            *("timestamp(end_date) AS etl_ingested_at", "pull_id AS ingest_id"),
            "load_index_local AS value",
        )
    )
    key_cols = ("kind", "record_key", "athlete")
    value_cols = ("pull_id", "value", "n_keys")
    # Compare the id too, so that an unchanged duplicate still counts as a new version.
    rows = union_by_name([sessions, sets, run_activities]).withColumn(
        "row_id", F.col("ingest_id")
    )
    versions = with_versions(rows, key_cols, ["row_id", *value_cols])
    return versions.select(*key_cols, F.col("version").cast("int"), *value_cols)


def upload_exports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the raw, metrics and run tables from the export files in the store.

    No API responses are read. All three exports are validated against their recorded row counts
    before anything is written, and ``handoff_counts`` reports the outcome. Returns each stored row
    with its ``version``, numbered oldest first per record and athlete.
    """
    lake = Lake(spark, data_dir, store_dir)
    export_tables = (exports.STATS_EXPORT, exports.SETS_EXPORT, RUN_EXPORT)
    (sessions, n_sessions), (sets, n_sets), (runs, n_runs) = run_concurrently(
        spark,
        [partial(_read_validated_export, lake, export) for export in export_tables],
    )
    run_concurrently(
        spark,
        [
            partial(ingest.load_tracking, lake, sessions, None, from_files=True),
            partial(ingest.load_strength, lake, sets, None, from_files=True),
            partial(load_given_runs, lake, runs),
        ],
    )
    _report_counts(
        lake,
        {
            ingest.LOADED_STATS: n_sessions,
            ingest.SESSION_METRICS: n_sessions,
            ingest.LOADED_SETS: n_sets,
            RUNS: n_runs,
            RUN_ACTIVITIES: runs.select(F.explode("activities")).count(),
        },
    )
    return _read_uploaded_rows(lake)


def export_upload_handoff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export stats, sets and one pretty-printed load-index document per run, then upload the files.

    See :func:`upload_exports`, which can also run standalone. A restarted job exports again and
    inserts only the missing rows.
    """
    lake = Lake(spark, data_dir, store_dir)
    responses = lake.read(API_RESPONSES)
    allowlist = load_allowlist(lake)

    def export_runs() -> None:
        windows = load_index.pull_windows(responses)
        with lake.load(RUN_EXPORT.name) as load:
            load.replace(
                RUN_EXPORT, load_index.run_documents(responses, windows, allowlist)
            )

    run_concurrently(
        spark,
        [
            partial(exports.export_stats, lake, allowlist),
            partial(
                exports.export_strength,
                lake,
                allowlist,
                "summaries",
                exports.SETS_EXPORT,
            ),
            export_runs,
        ],
    )
    return upload_exports(spark, data_dir, lake.store_dir)
