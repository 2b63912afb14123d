"""Strength sets: staging vendor responses for the raw table, and views derived from that table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlake.domain.allowlist import Allowlist
from squadlake.functions import documents, fields
from squadlake.functions.numbers import snap_to_zero, finite_or_null, positive_or_null
from squadlake.functions.text import digits_as_number, has_text, lowered
from squadlake.functions.times import (
    LOOKBACK_MODES,
    MICROS_PER_DAY,
    DateRange,
    as_utc,
    from_epoch,
    from_mixed_epoch,
    in_lookback,
)
from squadlake.operators.keys import KeySet
from squadlake.operators.latest import (
    LOAD_ORDER,
    get_current_rows,
    first_per_key,
    latest_with_totals,
)
from squadlake.sources.responses import (
    CATALOG_RESOURCES,
    LINEAGE_COLUMNS,
    RESPONSE_ORDER,
    select_responses,
    parse_line_records,
    filter_valid_records,
)

# Raw table columns, grouped by type. The vendor's field names are the camelCase equivalents.
TEXT_COLUMNS = (
    "athlete_reference",
    "athlete_name",
    "exercise_name",
    "velocity_zone",
    "activity_name",
    "activity_reference",
)
NUMBER_COLUMNS = (
    "recorded",
    "modified",
    "athlete_weight",
    "bar_weight",
    "height",
    "dip",
    "mean_velocity",
    "peak_velocity",
    "mean_power",
    "peak_power",
    "mean_watts_per_kg",
    "peak_watts_per_kg",
)
SET_FIELDS = {
    "set_reference": fields.first_non_empty(fields.text, "reference", skip_zero=True),
    **{name: fields.text(fields.to_camel_case(name)) for name in TEXT_COLUMNS},
    **{name: fields.number(fields.to_camel_case(name)) for name in NUMBER_COLUMNS},
    "rep_count": fields.integer("repCount", "INT"),
    "targets": fields.json_object("targets"),
}
RECORD_ID_FIELDS = {
    "reference": fields.text("reference"),
    "strength_id": fields.integer("athleteReference"),
}

# Maximum date range the vendor API supports in a single request.
CHUNK_DAYS = 28

# Assumed bar velocity, in m/s, of a one-rep max.
MIN_VELOCITY_THRESHOLD = 0.3


def find_incomplete_pulls(responses: DataFrame, resource: str) -> DataFrame:
    """Return the ``pull_id`` of each pull with a failed chunk for the resource."""
    failed = select_responses(responses, resource).filter("status IS DISTINCT FROM 200")
    return failed.select("pull_id").distinct()


def fallback_dedup_key() -> Column:
    """Return the canonical JSON of ``record`` when ``reference`` is null, otherwise null."""
    return F.when(F.col("reference").isNull(), documents.canonical("record"))


def extract_pull_records(
    responses: DataFrame, resource: str, response_metadata: DataFrame | None = None
) -> DataFrame:
    """Parse the records of a chunked resource, including fault rows.

    A pull with a failed chunk is incomplete, so only its fault rows are kept. If provided,
    ``response_metadata`` (a copy of the responses, bodies optional) is used to find such pulls.
    """
    chunks = select_responses(responses, resource)
    incomplete_pulls = find_incomplete_pulls(
        responses if response_metadata is None else response_metadata, resource
    ).toDF("holed")
    should_drop = F.expr("pull_id = holed AND fault IS NULL")
    return parse_line_records(chunks, with_faults=True).join(
        incomplete_pulls, should_drop, "left_anti"
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per pull and ``reference``, and extract its ``strength_id``.

    Overlapping chunks produce duplicates. Records without a reference are duplicates only if
    they are equal as JSON values.
    """
    records = fields.with_fields(
        filter_valid_records(records), "record", **RECORD_ID_FIELDS
    )
    deduped = first_per_key(
        records, ["pull_id", "reference", fallback_dedup_key()], RESPONSE_ORDER
    )
    return deduped.select(
        *LINEAGE_COLUMNS, "page", "fetched_at", *RECORD_ID_FIELDS, "record"
    )


def in_scope(records: DataFrame, allowlist: Allowlist | None) -> DataFrame:
    """Filter records to allowlisted athletes, or return all records if there is no allowlist."""
    key = F.col("strength_id").cast("string")
    return allowlist.keep(records, "strength", key) if allowlist else records


def stage_sets(records: DataFrame) -> DataFrame:
    """Map set records to the raw table schema. ``set_reference`` is null when missing."""
    parsed = fields.with_fields(records, "record", **SET_FIELDS)
    return parsed.selectExpr(*LINEAGE_COLUMNS, "page", *SET_FIELDS, "record AS raw")


def summarize_reps(records: DataFrame) -> DataFrame:
    """Return each record's set and athlete IDs, rep count, and first and last rep velocity."""
    parsed = fields.with_fields(
        records, "record", **RECORD_ID_FIELDS, reps=fields.json_list("reps")
    )
    reps = documents.split_json_array(documents.mark_json_like_strings("reps", "{"))

    def velocity_sql(rep_expr: str) -> str:
        return (
            fields.fields_sql(rep_expr, speed=fields.number("meanVelocity")) + ".speed"
        )

    return parsed.withColumn("reps", reps).selectExpr(
        *LINEAGE_COLUMNS,
        *RECORD_ID_FIELDS,
        "array_size(reps) AS n_reps",
        f"{velocity_sql('try_element_at(reps, 1)')} AS first_velocity",
        f"{velocity_sql('try_element_at(reps, -1)')} AS last_velocity",
    )


def build_catalog(responses: DataFrame) -> DataFrame:
    """Return one row per entry in the vendor's five catalogs, with its latest name."""
    records = parse_line_records(select_responses(responses, *CATALOG_RESOURCES))
    catalog_key = ("resource", "reference")
    return (
        fields.with_fields(
            records,
            "record",
            reference=fields.text("reference"),
            name=fields.text("name"),
        )
        .filter(has_text("reference"))
        .groupBy(*catalog_key)
        .agg(
            F.max_by("name", F.struct("response_id", "pos")).alias("name"),
            F.count_distinct("pull_id").alias("n_pulls"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def typed_sets(sets: DataFrame) -> DataFrame:
    """Add ``recorded_at``, ``day``, ``strength_id`` and the lowercased ``exercise``."""
    recorded_at = from_mixed_epoch("recorded")
    return sets.withColumns(
        {
            "recorded_at": recorded_at,
            "day": F.to_date(recorded_at),
            "strength_id": digits_as_number("athlete_reference"),
            "exercise": lowered("exercise_name"),
        }
    )


def get_latest_sets(sets: DataFrame) -> DataFrame:
    """Return the latest version of each set, with the columns added by :func:`typed_sets`."""
    return typed_sets(get_current_rows(sets, ["set_reference"]))


def _get_latest_sets_near_range(
    sets: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the latest row of each set with any version recorded in the padded time range.

    The range filter covers both epoch seconds and milliseconds and is pushed down to the scan.
    Other sets are never shuffled.
    """
    low = start.timestamp() - 1
    high = end.timestamp() + 1
    recorded = F.col("recorded")
    candidates = sets.filter(
        recorded.between(low, high) | recorded.between(low * 1e3, high * 1e3)
    )
    return get_latest_sets(KeySet(candidates.select("set_reference")).keep(sets))


def build_silver_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate to the latest cleaned row per set, with its version count."""
    df = typed_sets(sets).select(
        "set_reference",
        *LOAD_ORDER,
        "recorded_at",
        "day",
        "strength_id",
        "exercise",
        "bar_weight",
        "rep_count",
        "mean_velocity",
        "peak_velocity",
    )
    return latest_with_totals(df, ["set_reference"], n_versions=F.count("*"))


def get_sets_changed_since(
    sets: DataFrame, dates: DateRange, cursor: datetime | None
) -> DataFrame:
    """Return the latest sets recorded in ``dates`` and modified at or after ``cursor``, if set."""
    df = _get_latest_sets_near_range(sets, dates.start, dates.end).filter(
        dates.holds("recorded_at")
    )
    df = df.withColumn("modified_at", from_epoch("modified"))
    if cursor is not None:
        df = df.filter(F.col("modified_at") >= as_utc(cursor))
    return df.select(
        "set_reference",
        "recorded_at",
        "modified_at",
        "athlete_reference",
        "exercise_name",
        "bar_weight",
    )


def count_sets_per_chunk(
    sets: DataFrame, dates: DateRange, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Count the sets in each ``chunk_days`` window of ``dates``. The last window may be shorter."""
    if chunk_days < 1:
        raise ValueError("a chunk holds at least one day")
    start_micros = F.unix_micros(F.lit(dates.start))
    chunk_micros = chunk_days * MICROS_PER_DAY
    counts = (
        typed_sets(sets)
        .filter(dates.holds("recorded_at"))
        .withColumn("offset", F.unix_micros("recorded_at") - start_micros)
        .groupBy(F.expr(f"offset div {chunk_micros} AS id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("set_reference").alias("n_sets"),
        )
    )
    chunks = sets.sparkSession.range(0, -(-dates.days // chunk_days), numPartitions=1)
    chunk_start = start_micros + F.col("id") * chunk_micros
    return (
        chunks.join(counts, "id", "left")
        .fillna(0)
        .select(
            F.expr("int(id + 1) AS chunk_no"),
            F.timestamp_micros(chunk_start).alias("chunk_start"),
            F.least(
                F.timestamp_micros(chunk_start + chunk_micros), F.lit(dates.end)
            ).alias("chunk_end"),
            "n_rows",
            "n_sets",
        )
    )


def compute_lookback_volume(sets: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Compute each athlete's set count and volume in kg for each of the three lookback modes."""
    modes = [
        F.when(in_lookback("recorded_at", as_of, days, mode), mode)
        for mode in LOOKBACK_MODES
    ]
    as_of = as_utc(as_of)
    return (
        _get_latest_sets_near_range(
            sets, as_of - timedelta(max(days, 1) + 1), as_of + timedelta(1)
        )
        .filter("strength_id IS NOT NULL")
        .withColumn("mode", F.explode(F.array(*modes)))
        .filter("mode IS NOT NULL")
        .groupBy("mode", "strength_id")
        .agg(
            F.count("*").alias("n_sets"),
            F.sum(finite_or_null("bar_weight") * F.col("rep_count")).alias("volume_kg"),
            F.min("recorded_at").alias("first_at"),
            F.max("recorded_at").alias("last_at"),
        )
    )


def _get_weighted_sets(sets: DataFrame) -> DataFrame:
    has_weight = positive_or_null("bar_weight").isNotNull()
    return get_latest_sets(sets).filter(
        F.col("strength_id").isNotNull() & has_text("exercise") & has_weight
    )


def find_personal_bests(sets: DataFrame) -> DataFrame:
    """Return each set that is heavier than all of the athlete's earlier sets of that exercise.

    An all-time best is also a running best within its day. Days are therefore filtered first, in
    parallel, leaving only a few rows to sort in each athlete and exercise partition.
    """

    def filter_running_bests(df: DataFrame, *extra_keys: str) -> DataFrame:
        preceding_window = (
            Window.partitionBy("strength_id", "exercise", *extra_keys)
            .orderBy("recorded_at", "set_reference")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        df = df.withColumn("previous_best", F.max("bar_weight").over(preceding_window))
        return df.filter("previous_best IS NULL OR bar_weight > previous_best")

    return filter_running_bests(
        filter_running_bests(
            _get_weighted_sets(sets).filter("recorded_at IS NOT NULL"), "day"
        )
    ).select(
        "set_reference",
        "strength_id",
        "exercise",
        "recorded_at",
        "bar_weight",
        "previous_best",
    )


def fit_load_velocity_profiles(
    sets: DataFrame, min_sets: int = 5, min_weights: int = 3
) -> DataFrame:
    """Fit a linear regression of velocity on weight per athlete and exercise with enough data."""
    fitted = (
        _get_weighted_sets(sets)
        .filter(positive_or_null("mean_velocity").isNotNull())
        .groupBy("strength_id", "exercise")
        .agg(
            F.count("*").alias("n_sets"),
            F.count_distinct("bar_weight").alias("n_weights"),
            F.expr("max(mean_velocity) > min(mean_velocity) AS speeds_differ"),
            F.regr_intercept("mean_velocity", "bar_weight").alias("intercept"),
            snap_to_zero(F.regr_slope("mean_velocity", "bar_weight")).alias("slope"),
            F.regr_r2("mean_velocity", "bar_weight").alias("r_squared"),
        )
        .filter(
            f"n_sets >= {min_sets} AND n_weights >= {min_weights} AND speeds_differ"
        )
    )
    return fitted.selectExpr(
        "* EXCEPT (n_weights, speeds_differ)",
        f"IF(slope < 0, ({MIN_VELOCITY_THRESHOLD} - intercept) / slope, NULL) AS estimated_max",
    )
