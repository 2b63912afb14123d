"""Table definitions, including the twelve source tables that the jobs read."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Global sort key for pulled rows. It takes precedence over load time when picking the latest row.
PULL_ORDER_DDL = """pull_order STRUCT<pull_date: STRING, pull_id: BIGINT, page: INT,
    response_id: BIGINT, pos: INT>"""

# Size Bloom filters per row group, with a false-positive rate low enough to probe hundreds of keys.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.fpp#{}": "0.0001",
    "parquet.enable.dictionary#{}": "false",
    "parquet.bloom.filter.max.bytes": str(4 * 2**20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "8",
}


def week_partition_expr(time_expr: str) -> str:
    """Return a weekly :attr:`Table.partition` expression for a date, timestamp or epoch seconds."""
    return f"bigint(timestamp({time_expr})) DIV {7 * 24 * 3600}"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``key`` is the primary key, if any. A ``delivered`` table is a source table whose initial rows
    come from ``<data_dir>/<name>.parquet``, with the ``added`` columns set to null.

    ``partition`` is an integer SQL expression that selects each row's partition directory.
    ``lookup`` holds SQL expressions for lookup keys that do not determine the partition; these are
    indexed in :attr:`directory`. ``bloom_filtered`` names a column whose Bloom filter lets
    selective lookups skip most files. ``verbatim`` names a column of a JSON table that holds JSON
    text and is written unchanged. With ``for_other_tools``, the table's path contains only its
    current files, for external readers. If ``gathered`` is false, rows are not shuffled by
    partition before writing, so each task writes its own rows and more files are produced.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    delivered: bool = False
    added: str | None = None
    partition: str | None = None
    lookup: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()
    bloom_filtered: str | None = None
    verbatim: str | None = None
    for_other_tools: bool = False
    gathered: bool = True
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_ddl(self) -> str:
        return f"{self.ddl}, {self.added}" if self.added else self.ddl

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.stored_ddl)

    @cached_property
    def added_fields(self) -> StructType:
        return StructType.fromDDL(self.added) if self.added else StructType()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def write_options(self) -> dict[str, str]:
        bloom_options = _BLOOM_FILTER_OPTIONS.items() if self.bloom_filtered else ()
        return {
            name.format(self.bloom_filtered): value for name, value in bloom_options
        } | self.options

    @cached_property
    def directory(self) -> Table:
        """Index table mapping each ``lookup`` hash to the partitions that have contained it."""
        ddl = "lookup_hash BIGINT, home BIGINT"
        return Table(f"{self.name}_directory", ddl, bloom_filtered="lookup_hash")

    def part(self) -> Column:
        """Return each row's partition number, or 0 if ``partition`` is unset or yields null."""
        return F.expr(f"coalesce(bigint({self.partition or 0}), 0)")

    def conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema by column name, filling missing columns with null."""
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def constant_rows(
        self, spark: SparkSession, rows: Sequence[Mapping[str, object]]
    ) -> DataFrame:
        """Build a DataFrame with this schema from a few literal rows, such as model weights."""
        parsed = F.from_json(
            F.lit(json.dumps(rows, default=str)), ArrayType(self.schema)
        )
        return spark.range(1, numPartitions=1).select(F.inline(parsed))

    def no_rows(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. Spark optimizes it out of joins and unions."""
        return self.constant_rows(spark, []).limit(0)

    def loaded_rows(self) -> Table:
        """Return the definition for rows that jobs append to a raw table, with lineage columns."""
        lineage_ddl = "pull_id BIGINT, response_id BIGINT, pos INT"
        return replace(self, added=f"{self.added}, {lineage_ddl}", delivered=False)


API_RESPONSES = Table(
    "api_responses",
    """response_id BIGINT, pull_id BIGINT, pull_date DATE, source STRING, resource STRING,
    activity_id STRING, athlete_id STRING, tenant_id STRING, user_id STRING, page INT,
    status INT, body STRING, fetched_at TIMESTAMP""",
    delivered=True,
)

ROSTER_SHEET = Table(
    "roster_sheet", "sheet_id BIGINT, row_no INT, cells ARRAY<STRING>", delivered=True
)

ROSTER = Table(
    "roster",
    """strength_id BIGINT, profile_id STRING, display_label STRING, jersey STRING,
    updated_at TIMESTAMP""",
    key=("strength_id",),
    delivered=True,
)

ATHLETE_IDENTITY = Table(
    "athlete_identity",
    """internal_key STRING, identity_id STRING, display_name STRING, tracking_id STRING,
    strength_id BIGINT, profile_id STRING, wearable_user_id STRING, management_id STRING,
    notes STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
    key=("internal_key",),
    delivered=True,
)

ACCOUNT_LINKS = Table(
    "account_links",
    """user_id STRING, link_id STRING, state_label STRING, has_refresh_token BOOLEAN,
    expires_at TIMESTAMP, scope STRING, needs_reconnect BOOLEAN, created_at TIMESTAMP,
    updated_at TIMESTAMP""",
    key=("user_id",),
    delivered=True,
)

STATS_RAW = Table(
    "stats_raw",
    """ingest_id BIGINT, activity_id STRING, athlete_id STRING, athlete_key STRING,
    stats_payload STRING, synced_at TIMESTAMP, etl_ingested_at TIMESTAMP""",
    delivered=True,
    added=PULL_ORDER_DDL,
)

STRENGTH_SETS = Table(
    "strength_sets",
    """ingest_id BIGINT, set_reference STRING, recorded DOUBLE, modified DOUBLE,
    athlete_reference STRING, athlete_name STRING, athlete_weight DOUBLE, exercise_name STRING,
    bar_weight DOUBLE, rep_count INT, targets STRING, height DOUBLE, dip DOUBLE,
    mean_velocity DOUBLE, peak_velocity DOUBLE, mean_power DOUBLE, peak_power DOUBLE,
    mean_watts_per_kg DOUBLE, peak_watts_per_kg DOUBLE, velocity_zone STRING,
    activity_name STRING, activity_reference STRING, raw STRING, etl_ingested_at TIMESTAMP""",
    delivered=True,
    added=PULL_ORDER_DDL,
)

PROFILES_RAW = Table(
    "profiles_raw",
    """ingest_id BIGINT, tenant_id STRING, profile_id STRING, sync_id STRING, given_name STRING,
    family_name STRING, date_of_birth TIMESTAMP, external_id STRING, email STRING,
    group_id STRING, being_merged_with_profile_id STRING, being_merged_with_expiry_utc TIMESTAMP,
    raw STRING, etl_ingested_at TIMESTAMP""",
    delivered=True,
    added=PULL_ORDER_DDL,
)

WEARABLE_RAW = Table(
    "wearable_raw",
    """ingest_id BIGINT, resource STRING, user_id STRING, record_id STRING, payload STRING,
    etl_ingested_at TIMESTAMP""",
    delivered=True,
    added=PULL_ORDER_DDL,
)

JUMP_EVENTS = Table(
    "jump_events",
    """activity_id STRING, athlete_id STRING, event_time TIMESTAMP, jump_attribute DOUBLE,
    jump_height DOUBLE, synced_at TIMESTAMP""",
    delivered=True,
    partition=week_partition_expr("event_time"),
    lookup=("lower(trim(activity_id))", "lower(trim(athlete_id))"),
)

SENSOR_SAMPLES = Table(
    "sensor_samples",
    """athlete_id STRING, activity_id STRING, device_id STRING, stream_type STRING, ts BIGINT,
    cs INT, lat DOUBLE, lon DOUBLE, o DOUBLE, v DOUBLE, a DOUBLE, hr DOUBLE, pl DOUBLE,
    mp DOUBLE, sl DOUBLE, x DOUBLE, y DOUBLE, synced_at TIMESTAMP""",
    delivered=True,
)

WELLNESS_DAILY = Table(
    "wellness_daily",
    """internal_key STRING, survey_date DATE, metric STRING, score INT, source STRING,
    submitted_at TIMESTAMP""",
    delivered=True,
)

DELIVERED_TABLES = (
    API_RESPONSES,
    ROSTER_SHEET,
    ROSTER,
    ATHLETE_IDENTITY,
    ACCOUNT_LINKS,
    STATS_RAW,
    STRENGTH_SETS,
    PROFILES_RAW,
    WEARABLE_RAW,
    JUMP_EVENTS,
    SENSOR_SAMPLES,
    WELLNESS_DAILY,
)
