"""Transformations of the raw stats table: payload parsing, deduplication and revision history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions import documents, fields
from squadlake.functions.numbers import positive_or_null
from squadlake.functions.text import as_uuid
from squadlake.functions.times import from_epoch
from squadlake.operators.changes import with_versions
from squadlake.operators.latest import LOAD_ORDER, get_current_rows, latest_with_totals
from squadlake.operators.spreading import spread

# Common fields of the stats JSON payload.
LABEL_FIELDS = (
    "date_id",
    "date_name",
    "date",
    "activity_name",
    "period_name",
    "team_name",
    "position_name",
    "athlete_jersey",
)
MEASURE_FIELDS = (
    "start_time",
    "end_time",
    "field_time",
    "bench_time",
    "total_distance",
    "total_duration",
    "total_player_load",
    "peak_player_load",
    "total_2d_player_load",
    "max_vel",
    "max_heart_rate",
    "min_heart_rate",
    "hsr",
    "velocity_exertion",
    "heart_rate_exertion",
    "equivalent_distance",
    "total_acceleration_load",
)
FLAG_FIELDS = ("is_injected", "is_demo_data")
NARROW_METRICS = ("total_distance", "total_player_load", "field_time")

PAYLOAD_FIELDS = {
    **{
        "stats_date" if name == "date" else name: fields.text(name)
        for name in LABEL_FIELDS
    },
    **{name: fields.number(name) for name in MEASURE_FIELDS},
    **{name: fields.flag(name) for name in FLAG_FIELDS},
    "athlete_weight": fields.number("athlete_weight"),
    "nested_athlete_id": fields.text("participating_athlete.id"),
    "flat_athlete_id": fields.text("participating_athlete_id"),
    "source_activity_id": fields.text("source_activity_id"),
}

STATS_KEY = ("activity_id", "athlete_tag")


def with_payload_fields(stats: DataFrame, *field_names: str) -> DataFrame:
    """Parse the requested :data:`PAYLOAD_FIELDS` from ``stats_payload`` into columns."""
    selected_fields = {name: PAYLOAD_FIELDS[name] for name in field_names}
    return fields.with_fields(
        spread(stats, "ingest_id"), "stats_payload", **selected_fields
    )


def _athlete_tag() -> Column:
    return F.expr(
        "coalesce(athlete_id, 'jersey:' || coalesce(lower(trim(athlete_jersey)), ''))"
    )


def with_athlete_tag(stats: DataFrame) -> DataFrame:
    """Add ``athlete_tag``: the athlete ID, falling back to the jersey.

    The payload is parsed only for rows with a null athlete ID.
    """
    payload = F.expr("IF(athlete_id IS NULL, stats_payload, NULL)")
    parsed = fields.with_fields(
        stats, payload, athlete_jersey=PAYLOAD_FIELDS["athlete_jersey"]
    )
    return parsed.withColumn("athlete_tag", _athlete_tag()).drop("athlete_jersey")


def with_stats_day(stats: DataFrame, *field_names: str) -> DataFrame:
    """Add ``day``, ``athlete_tag``, their source fields and the requested payload fields.

    ``day`` is ``stats_date`` if it is a valid YYYY-MM-DD date, otherwise the ``start_time`` date.
    """
    is_iso_date = F.col("stats_date").rlike(r"^ *(?!0000)\d{4}-\d\d-\d\d *\z")
    day = F.coalesce(
        F.when(is_iso_date, F.col("stats_date").try_cast("date")),
        F.to_date(from_epoch(positive_or_null("start_time"))),
    )
    parsed = with_payload_fields(
        stats, "stats_date", "start_time", "athlete_jersey", *field_names
    )
    return parsed.withColumns({"day": day, "athlete_tag": _athlete_tag()})


def get_latest_stats(stats: DataFrame, *field_names: str) -> DataFrame:
    """Return the latest :func:`with_stats_day` row per activity and athlete.

    The payload is dropped before deduplication to keep it out of that shuffle.
    """
    return get_current_rows(
        with_stats_day(stats, *field_names).drop("stats_payload"), STATS_KEY
    )


def flatten_stats(stats: DataFrame) -> DataFrame:
    """Flatten the common payload fields of every raw row into typed columns."""
    id_fields = ("nested_athlete_id", "flat_athlete_id", "source_activity_id")
    return with_payload_fields(stats, *PAYLOAD_FIELDS).select(
        *(name for name in stats.columns if name != "stats_payload"),
        *(name for name in PAYLOAD_FIELDS if name not in id_fields),
        as_uuid("nested_athlete_id").alias("participating_athlete_id"),
        as_uuid("source_activity_id").alias("source_activity_id"),
        "stats_payload",
    )


def with_narrow_metrics(stats: DataFrame) -> DataFrame:
    """Add the narrow table's three metrics and ``offending_field``, set on rows to reject.

    A missing key defaults to 0.0 and a JSON null stays null. Any other value must be a finite
    number or a string that parses to one. A payload that is not a JSON object is also invalid.
    """
    parsed = fields.with_fields(
        stats,
        "stats_payload",
        _is_object=fields.is_object(),
        **{name: fields.number(name, booleans=False) for name in NARROW_METRICS},
        **{f"_has_{name}": fields.is_not_null(name) for name in NARROW_METRICS},
    )
    invalid_field = F.when(~F.col("_is_object"), "stats_payload")
    metrics = []
    for name in NARROW_METRICS:
        has_value = F.col(f"_has_{name}")
        invalid_field = invalid_field.when(has_value & F.col(name).isNull(), name)
        has_key = has_value | F.array_contains(
            documents.distinct_keys("stats_payload"), name
        )
        metrics.append(F.when(has_key, F.col(name)).otherwise(0.0).alias(name))
    return parsed.select(
        *stats.columns, *metrics, invalid_field.alias("offending_field")
    )


def build_silver_stats(stats: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per activity and athlete, with its version count."""
    value_columns = ("athlete_id", "day", "total_player_load", "total_distance")
    df = with_stats_day(stats, "total_player_load", "total_distance")
    return latest_with_totals(
        df.select(*STATS_KEY, *LOAD_ORDER, *value_columns),
        STATS_KEY,
        n_versions=F.count("*"),
        first_ingested_at=F.min("etl_ingested_at"),
    )


def find_load_revisions(stats: DataFrame) -> DataFrame:
    """Return the raw rows whose player load changed from the previous version."""
    df = with_stats_day(stats, "total_player_load")
    return (
        with_versions(df, STATS_KEY, ["total_player_load"])
        .filter("is_change AND version > 1")
        .selectExpr(
            "ingest_id",
            *STATS_KEY,
            "previous.ingest_id AS previous_ingest_id",
            "previous.total_player_load AS old_load",
            "total_player_load AS new_load",
            "etl_ingested_at AS revised_at",
            "int(version - 1) AS revision",
        )
    )
