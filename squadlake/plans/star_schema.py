"""Star schema for dashboards: three fact tables with conformed athlete and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.domain import facts
from squadlake.operators.frames import union_by_name
from squadlake.plans.inputs import load_owners
from squadlake.sources.lake import Lake, Load
from squadlake.sources.tables import (
    ATHLETE_IDENTITY,
    STATS_RAW,
    STRENGTH_SETS,
    WEARABLE_RAW,
    Table,
)

# Surrogate key of the unknown member in both dimensions, used by facts with no athlete or date.
UNKNOWN_SK = 0

DIM_ATHLETE = Table(
    "dim_athlete", "athlete_sk BIGINT, internal_key STRING, display_name STRING"
)
DIM_DAY = Table(
    "dim_day", "day_sk BIGINT, day DATE, week_start DATE, month_start DATE, season INT"
)


def _build_fact_table(name: str, ddl: str) -> Table:
    """Define a fact table partitioned by month."""
    key_ddl = "ingest_id BIGINT, athlete_sk BIGINT, day_sk BIGINT"
    return Table(
        f"fact_{name}",
        f"{key_ddl}, {ddl}",
        partition="day_sk DIV 100",
        sorted_by=("day_sk",),
    )


SESSION_FACTS = _build_fact_table(
    "session",
    """activity_id STRING, activity_name STRING, total_player_load DOUBLE, total_distance DOUBLE,
    field_time DOUBLE""",
)
SET_FACTS = _build_fact_table(
    "set",
    """set_reference STRING, exercise_name STRING, rep_count INT, bar_weight DOUBLE,
    peak_velocity DOUBLE""",
)
SLEEP_FACTS = _build_fact_table("sleep", "record_id STRING, hours DOUBLE")
UNKNOWN_MEMBERS = Table(
    "fact_unknown_members",
    "fact STRING, n_rows BIGINT, unknown_athlete BIGINT, unknown_day BIGINT",
)

# The (label, measure) expressions displayed for each fact table.
_DISPLAY_COLUMNS = {
    SESSION_FACTS: ("activity_name", "total_player_load"),
    SET_FACTS: ("exercise_name", "peak_velocity"),
    SLEEP_FACTS: ("string(NULL)", "hours"),
}

_DAY_SK_EXPR = f"coalesce(year(day) * 10000 + month(day) * 100 + dayofmonth(day), {UNKNOWN_SK}) AS day_sk"


def _add_unknown_member(members_df: DataFrame, dimension: Table) -> DataFrame:
    unknown_df = dimension.constant_rows(
        members_df.sparkSession, [{dimension.columns[0]: UNKNOWN_SK}]
    )
    return union_by_name([members_df, unknown_df])


def _build_date_dimension(days_df: DataFrame) -> DataFrame:
    min_day, max_day = days_df.selectExpr(
        "min(unix_date(day))", "max(unix_date(day))"
    ).first()
    range_df = (
        days_df.sparkSession.range(0)
        if min_day is None
        else days_df.sparkSession.range(min_day, max_day + 1)
    )
    return range_df.selectExpr("date_from_unix_date(int(id)) AS day").selectExpr(
        *(_DAY_SK_EXPR, "day", "year(day) AS season"),
        *("trunc(day, 'week') AS week_start", "trunc(day, 'month') AS month_start"),
    )


def _join_facts_to_dimensions(load: Load) -> DataFrame:
    facts_df = union_by_name(
        load.written(table).selectExpr(
            f"'{table.name.removeprefix('fact_')}' AS fact",
            *(
                "ingest_id",
                "athlete_sk",
                "day_sk",
                f"{label} AS label",
                f"{value} AS value",
            ),
        )
        for table, (label, value) in _DISPLAY_COLUMNS.items()
    )
    dim_athlete_df, dim_day_df = (
        load.written(dim).withColumn(dim.name, F.lit(True))
        for dim in (DIM_ATHLETE, DIM_DAY)
    )
    return facts_df.join(dim_athlete_df, "athlete_sk", "left").join(
        dim_day_df, "day_sk", "left"
    )


def _validate_fact_counts(load: Load, joined_df: DataFrame) -> list[dict]:
    """Return unknown-member counts per fact table. Raise if a fact is unmatched or duplicated."""
    counts = (
        joined_df.groupBy("fact")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(DIM_ATHLETE.name) & F.col(DIM_DAY.name)).alias(
                "n_matched"
            ),
            F.count_if(F.col("athlete_sk") == UNKNOWN_SK).alias("unknown_athlete"),
            F.count_if(F.col("day_sk") == UNKNOWN_SK).alias("unknown_day"),
        )
        .collect()
    )
    for row in counts:
        if not row.n_rows == row.n_matched == load.row_counts()[f"fact_{row.fact}"]:
            raise ValueError(
                f"some {row.fact} facts do not find exactly one member per dimension"
            )
    return [row.asDict() for row in counts]


def dashboard_star_schema(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the session, set and sleep fact tables and their shared athlete and date dimensions.

    Facts with no athlete or date are retained, reference the unknown member, and are counted in
    ``fact_unknown_members``. All tables are committed atomically, and only if every fact matches
    exactly one member of each dimension. Returns the facts joined to their dimensions.
    """
    lake = Lake(spark, data_dir, store_dir)
    owners = load_owners(lake)
    with lake.load("star_schema") as load:
        athletes_df = (
            lake.read(ATHLETE_IDENTITY)
            .select(DIM_ATHLETE.columns[1:])
            .orderBy("internal_key")
        )
        dim_athlete_df = athletes_df.withColumn(
            "athlete_sk", F.monotonically_increasing_id() + UNKNOWN_SK + 1
        )
        load.replace(DIM_ATHLETE, _add_unknown_member(dim_athlete_df, DIM_ATHLETE))
        fact_dfs = {
            SESSION_FACTS: load.shared(
                facts.build_session_facts(lake.read(STATS_RAW), owners)
            ),
            SET_FACTS: load.shared(
                facts.build_set_facts(lake.read(STRENGTH_SETS), owners)
            ),
            SLEEP_FACTS: load.shared(
                facts.build_sleep_facts(lake.read(WEARABLE_RAW), owners)
            ),
        }
        days_df = union_by_name(fact_df.select("day") for fact_df in fact_dfs.values())
        load.replace(
            DIM_DAY, _add_unknown_member(_build_date_dimension(days_df), DIM_DAY)
        )
        athlete_keys_df = load.written(DIM_ATHLETE).drop("display_name")
        for table, fact_df in fact_dfs.items():
            keyed_df = fact_df.join(athlete_keys_df, "internal_key", "left").fillna(
                UNKNOWN_SK, ["athlete_sk"]
            )
            load.replace(table, keyed_df.selectExpr("*", _DAY_SK_EXPR))
        joined_df = _join_facts_to_dimensions(load)
        counts = _validate_fact_counts(load, joined_df)
        load.replace(UNKNOWN_MEMBERS, UNKNOWN_MEMBERS.constant_rows(spark, counts))
    return joined_df.select(
        *("fact", "ingest_id", "athlete_sk", "day_sk"),
        *(*DIM_ATHLETE.columns[1:], *DIM_DAY.columns[1:], "label", "value"),
    )
