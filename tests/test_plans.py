"""Test the query plan properties that jobs need in order to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.definitions import get_job_sql
from squadlake.operators import keys
from squadlake.operators.frames import left_join_lookup
from squadlake.plans import (
    audits,
    landing,
    marts,
    models,
    people,
    sample_season,
    sensor,
    views,
)
from squadlake.sources.lake import Lake
from squadlake.sources.merging import find_matching_rows, upsert
from squadlake.sources.tables import WEARABLE_RAW
from squadlake.streaming import wearable
from tests.support.compare import assert_same_rows, query


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def get_operators_above_scan(df: DataFrame, scan_pattern: str) -> list[list[str]]:
    """Return the operators from each matching file scan up to the root of the plan."""
    lines = re.split(
        r"\n(?=[ :]*[+:]- )", df._jdf.queryExecution().executedPlan().toString()
    )
    depths = [re.search("[A-Z]", line).start() for line in lines]
    paths = []
    for leaf in (
        n
        for n, line in enumerate(lines)
        if re.search(f"(?s)FileScan.*{scan_pattern}", line)
    ):
        path = [leaf]
        for n in reversed(range(leaf)):
            path += [n] * (depths[n] < depths[path[-1]])
        paths.append([lines[n] for n in path])
    assert paths
    return paths


def operator_precedes(path: list[str], earlier: str, later: str) -> bool:
    first_match = next(node for node in path if earlier in node or later in node)
    return earlier in first_match and any(later in node for node in path)


@pytest.fixture
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.mark.parametrize(
    "job",
    [
        views.wide_athlete_table,
        views.cohort_stats,
        marts.athlete_timeline,
        marts.sleep_before_session,
        marts.workout_session_overlap,
        models.jump_height_baseline,
        sensor.sensor_pulse_zones,
        landing.event_leaves_flatten,
    ],
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, dirty_dir, job
):
    plan = job(spark, dirty_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        audits.stats_revision_audit,
        people.profile_change_history,
        sensor.sensor_peak_minute,
    ],
)
def test_self_join_with_aggregate_scans_table_once(spark, dirty_dir, job):
    assert get_final_plan(job(spark, dirty_dir)).count("FileScan") == 1


def test_stats_payload_is_parsed_once_despite_downstream_filters(spark, dirty_dir):
    plan = get_final_plan(marts.acute_chronic_load(spark, dirty_dir))
    assert plan.count('concat({"frame":') == 1


def test_filters_and_projections_are_pushed_down(spark, dirty_dir):
    scans = re.findall(
        "FileScan.*", get_final_plan(landing.profiles_flatten(spark, dirty_dir))
    )
    assert all("EqualTo(resource,profiles)" in scan for scan in scans)
    assert sum("body:string" in scan for scan in scans) == 1
    plan = get_final_plan(sample_season.strength_chunk_counts(spark, dirty_dir))
    assert "ReadSchema: struct<set_reference:string,recorded:double>" in plan


def test_jump_sample_join_does_not_broadcast_above_threshold(
    spark, dirty_dir, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 0)
    context_df = sensor.jump_sensor_context(spark, dirty_dir)
    assert "Broadcast" not in get_final_plan(context_df)
    assert_same_rows(
        context_df, query(dirty_dir, get_job_sql(sensor.jump_sensor_context))
    )


def test_merge_prunes_partitions_and_does_not_shuffle_target_rows(
    spark, dirty_dir, store
):
    lake = Lake(spark, dirty_dir, store)
    records_df = lake.read(WEARABLE_RAW).dropDuplicates(list(wearable.LATEST.key))
    for _ in range(2):
        with lake.load("latest") as load:
            upsert(load, wearable.LATEST, records_df)
    matched_df = find_matching_rows(
        lake, wearable.LATEST, records_df.limit(1), wearable.LATEST.key
    )
    (path,) = get_operators_above_scan(matched_df, "wearable_latest")
    assert len(matched_df.inputFiles()) == 1 < len(lake.folders(wearable.LATEST))
    assert not any("Exchange" in node or "Window" in node for node in path)
    assert matched_df.count() == 1


def test_wide_table_shuffles_json_payloads_once(spark, dirty_dir):
    paths = get_operators_above_scan(
        views.wide_athlete_table(spark, dirty_dir), "stats_payload:string"
    )
    (unparsed_path,) = (
        path for path in paths if not any("from_json" in node for node in path)
    )
    assert sum("Exchange" in node for node in unparsed_path) == 1


def test_null_join_keys_do_not_cause_partition_skew(spark):
    df = spark.range(8000).selectExpr("id", "IF(id < 10, id, NULL) AS key")
    lookup_df = spark.range(5).selectExpr("nullif(id, 0) AS key", "string(id) AS name")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = left_join_lookup(df, lookup_df, "id", key=F.col("key"))
        counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("name"))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    _, sizes, matches = zip(*counts)
    assert sum(sizes) == 8000 and max(sizes) < 1200 and sum(matches) == 4


@pytest.mark.parametrize(
    "job",
    [sample_season.strength_sets_changed_since, sample_season.strength_lookback_volume],
)
def test_narrow_strength_set_range_uses_predicate_pushdown(
    spark, dirty_dir, monkeypatch, job
):
    checkpoint_inputs = []
    original_checkpoint = keys.checkpointed_with_totals
    monkeypatch.setattr(
        keys,
        "checkpointed_with_totals",
        lambda df, **totals: checkpoint_inputs.append(df)
        or original_checkpoint(df, **totals),
    )
    (path,) = get_operators_above_scan(job(spark, dirty_dir), "strength_sets")
    assert operator_precedes(path, "LeftSemi", "Exchange")
    assert get_operators_above_scan(
        checkpoint_inputs[0], r"PushedFilters: .*GreaterThanOrEqual\(recorded"
    )


@pytest.mark.parametrize(
    "job", [sensor.sensor_session_summary, sensor.sensor_speed_efforts]
)
def test_samples_and_their_aggregates_are_each_shuffled_once(spark, dirty_dir, job):
    assert get_final_plan(job(spark, dirty_dir)).count("Exchange") == 2
