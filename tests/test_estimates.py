"""Test approximate and ML jobs against error bounds and known effects in synthetic data."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from squadlake.definitions import add_shared_definitions
from squadlake.plans import audits, models, sample_season, sensor
from squadlake.sources.lake import Lake
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    query,
    collect_rows,
)
from tests.support.made_up import SEASON_START, write_tables

TRAINING_PARAMS = {"train_before": sample_season.MID_JANUARY.date()}


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    speeds_sql = "SELECT athlete_id, list(v) AS speeds FROM timed_samples WHERE v > 0 GROUP BY ALL"
    speeds = {
        row["athlete_id"]: np.array(row["speeds"])
        for row in query(data_dir, add_shared_definitions(speeds_sql))
    }
    for row in collect_rows(sensor.approx_speed_quantiles(spark, data_dir)):
        v = speeds.pop(row["athlete_id"])
        assert (row["n_samples"], row["max_v"]) == (len(v), v.max())
        for name, p in (("v_p50", 0.5), ("v_p90", 0.9), ("v_p99", 0.99)):
            assert (v < row[name]).sum() <= (p + 0.005) * len(v) + 1
            assert (v <= row[name]).sum() >= (p - 0.005) * len(v) - 1
    assert not speeds


def test_source_reach_is_within_five_percent(spark, data_dir):
    exact_counts = query(
        data_dir,
        add_shared_definitions("""
        SELECT source, coalesce(week::VARCHAR, 'all') AS period, count(*) AS n_rows,
               count(DISTINCT athlete) AS n_athletes, count(DISTINCT record) AS n_records
        FROM (
            SELECT *, date_trunc('week', loaded)::DATE AS week
            FROM (
                SELECT 'tracking', athlete_tag, [activity_id, athlete_tag], etl_ingested_at
                FROM typed_stats
                UNION ALL
                SELECT 'strength', strength_id::VARCHAR, [set_reference], etl_ingested_at
                FROM typed_sets
                UNION ALL
                SELECT 'wearable', user_id, [resource, user_id, record_id], etl_ingested_at
                FROM wearable_rows
            ) AS deliveries(source, athlete, record, loaded)
        )
        GROUP BY source, ROLLUP (week)
    """),
    )
    estimates = {
        (r["source"], r["period"]): r
        for r in collect_rows(audits.approx_source_reach(spark, data_dir))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["source"], row["period"]]
        assert estimate["n_rows"] == row["n_rows"]
        for name in ("n_athletes", "n_records"):
            assert estimate[name] == pytest.approx(row[name], rel=0.05, abs=2)


def test_soreness_forecast_rmse_is_within_ten_percent_of_baseline(
    spark, data_dir, store
):
    examples = query(
        data_dir,
        add_shared_definitions("""
        SELECT s.internal_key, s.day, s.soreness, coalesce(player_load, 0) AS player_load,
               n.soreness AS next_soreness
        FROM daily_scores s
        LEFT JOIN daily_load USING (internal_key, day)
        JOIN daily_scores n ON n.internal_key = s.internal_key AND n.day = s.day + 1
        WHERE s.soreness IS NOT NULL AND n.soreness IS NOT NULL
    """),
    )
    x = np.array([(1, row["soreness"], row["player_load"]) for row in examples])
    y = np.array([row["next_soreness"] for row in examples])
    holdout = np.array([row["day"] >= date(2024, 1, 14) for row in examples])
    baseline_rmse = np.sqrt(
        np.mean(
            (x[holdout] @ np.linalg.lstsq(x[~holdout], y[~holdout])[0] - y[holdout])
            ** 2
        )
    )

    rows = collect_rows(
        models.soreness_forecast(spark, data_dir, store, **TRAINING_PARAMS)
    )
    assert all(1 <= row["predicted"] <= 10 for row in rows)
    rmse = np.sqrt(
        np.mean([(row.pop("predicted") - row["next_soreness"]) ** 2 for row in rows])
    )
    assert rmse <= 1.1 * baseline_rmse
    assert_same_rows(
        rows, [row for row, is_holdout in zip(examples, holdout) if is_holdout]
    )
    reported_rmse = {
        r["predictor"]: r["rmse"]
        for r in collect_rows(Lake(spark, data_dir, store).read(models.SORENESS_ERRORS))
    }
    assert reported_rmse == pytest.approx({"model": rmse, "baseline": baseline_rmse})


def test_forecast_does_not_leak_future_data(spark, tmp_path, dirty_tables, dirty_dir):
    cutoff = date(2024, 1, 20)
    altered_scores = [
        (
            {**row, "score": 11 - row["score"]}
            if row["score"] and (row["survey_date"] or cutoff) > cutoff
            else row
        )
        for row in dirty_tables["wellness_daily"]
    ]
    altered_dir = write_tables(
        tmp_path, **{**dirty_tables, "wellness_daily": altered_scores}
    )
    forecasts = (
        sample_season.soreness_forecast(spark, path)
        for path in (dirty_dir, altered_dir)
    )
    assert_same_rows(
        *(df.filter(f"day <= '{cutoff}'").drop("next_soreness") for df in forecasts)
    )


def test_recovery_model_is_persisted_and_predicts_null_when_untrained(
    spark, sample_dir, store
):
    models.recovery_driver_model(spark, sample_dir, store, **TRAINING_PARAMS)
    lake = Lake(spark, sample_dir, store)
    assert collect_sorted_column(lake.read(models.RECOVERY_MODEL), "term") == [
        "intercept",
        "previous_load",
        "sleep_hours",
    ]
    assert lake.read(models.RECOVERY_ERRORS).first()["rmse"] > 0
    untrained_df = models.recovery_driver_model(
        spark, sample_dir, store, train_before=date(2000, 1, 1)
    )
    assert set(collect_sorted_column(untrained_df, "expected_score")) == {None}


def optimal_sum_of_squares(points: np.ndarray, k: int) -> float:
    rng, best_cost = np.random.default_rng(1), np.inf
    for _ in range(30):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(best_cost, distances.min(axis=1).sum())
    return best_cost


def test_session_type_clusters_are_stable_and_near_optimal(spark, data_dir, store):
    rows = collect_rows(models.session_type_clusters(spark, data_dir, store))
    points = np.array(
        [(r["minutes"], r["load_per_minute"], r["metres_per_minute"]) for r in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster"] for row in rows])
    means = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert list(means[:, 1]) == sorted(means[:, 1])
    assert (
        np.mean(((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels)
        >= 0.98
    )
    assert ((points - means[labels]) ** 2).sum() <= 1.05 * optimal_sum_of_squares(
        points, 4
    )
    lake = Lake(spark, data_dir, store)
    assert lake.read(models.SESSION_TYPES).count() == 12
    assert lake.read(models.SESSION_TYPES_FIT).first()["converged"]


@pytest.mark.parametrize(
    ("loads", "clusters"),
    [([], []), ([5, 5], [0, 0]), ([1, 2, 3, 3, 1e6], [0, 1, 2, 2, 3])],
)
def test_cluster_count_is_capped_by_distinct_points(spark, tmp_path, loads, clusters):
    stats = [
        {
            "ingest_id": n,
            "activity_id": str(n),
            "stats_payload": json.dumps(
                {"field_time": 60, "total_distance": 1, "total_player_load": load}
            ),
        }
        for n, load in enumerate(loads)
    ]
    result_df = models.session_type_clusters(
        spark, write_tables(tmp_path, stats_raw=stats)
    )
    assert [
        row["cluster"] for row in collect_rows(result_df.orderBy("ingest_id"))
    ] == clusters


def test_injected_root_cause_is_ranked_first(spark, tmp_path, store):
    rng, jumps, scores = random.Random(0), [], []
    for athlete in "abc":
        for event_time in (SEASON_START + timedelta(days=n) for n in range(60)):
            survey = {
                "soreness": rng.choice([2, 2, 2, 9]),
                "mental_wellbeing": rng.randint(1, 10),
            }
            height = 0.6 - 0.02 * survey["soreness"] + rng.gauss(0, 0.003)
            jumps.append(
                {
                    "athlete_id": athlete,
                    "event_time": event_time,
                    "jump_attribute": 1,
                    "jump_height": height,
                }
            )
            key = {"internal_key": athlete, "survey_date": event_time.date()}
            scores += [
                {**key, "metric": metric, "score": score}
                for metric, score in survey.items()
            ]
    identity = [{"internal_key": athlete, "tracking_id": athlete} for athlete in "abc"]
    data_dir = write_tables(
        tmp_path, jump_events=jumps, wellness_daily=scores, athlete_identity=identity
    )

    causes_by_day = defaultdict(list)
    for row in collect_rows(
        models.performance_root_causes(spark, data_dir, store, min_change=0.1).orderBy(
            "rank"
        )
    ):
        causes_by_day[row["internal_key"], row["day"]].append(row)
    assert len(causes_by_day) > 30
    assert (
        Lake(spark, data_dir, store).read(models.CAUSE_FIT).first()["r_squared"] > 0.9
    )
    for causes in causes_by_day.values():
        shares = [cause["share_of_change"] for cause in causes[:-1]]
        assert len(shares) == 7 and shares == sorted(shares, reverse=True)
        assert (causes[0]["cause"], causes[-1]["cause"]) == ("soreness", "unexplained")
        assert causes[0]["share_of_change"] > 0.7
        assert sum(cause["effect"] for cause in causes) == pytest.approx(
            causes[0]["change"]
        )


def test_spike_detection_requires_run_up_deceleration_and_height(spark, tmp_path):
    spike_speeds = [3.5 - abs(n - 12) / 4 for n in range(21)]
    approaches = [
        ("spike", spike_speeds, 0.6),
        ("spike", spike_speeds, None),
        ("running", spike_speeds, 0.2),
        ("running", [3.5] * 21, 0.6),
        ("standing", [0.3] * 21, 0.6),
        ("unclassified", [3.5], 0.6),
        ("unclassified", [None] * 21, 0.6),
        (None, [], 0.6),
    ]
    key = {"activity_id": "s", "athlete_id": "a"}
    jumps = []
    samples = []
    for minute, (_, speeds, height) in enumerate(approaches):
        take_off = SEASON_START + timedelta(minutes=minute)
        jumps.append(
            {**key, "event_time": take_off, "jump_attribute": 1, "jump_height": height}
        )
        samples += [
            {**key, "ts": int(take_off.timestamp()) - 2, "cs": 10 * n, "v": v}
            for n, v in enumerate(speeds)
        ]
    identity = [{"internal_key": "K", "tracking_id": "a"}]
    data_dir = write_tables(
        tmp_path,
        jump_events=jumps * 2,
        sensor_samples=samples * 2,
        athlete_identity=identity,
    )

    expected = [kind for kind, _, _ in approaches if kind]
    assert [
        row["kind"]
        for row in collect_rows(
            sensor.spike_detection(spark, data_dir).orderBy("event_time")
        )
    ] == expected
    (daily,) = collect_rows(sensor.daily_spike_load(spark, data_dir))
    assert (daily["n_jumps"], daily["n_with_signal"], daily["n_classified"]) == (
        8,
        7,
        5,
    )
    assert (daily["n_spikes"], daily["spike_height"]) == (
        Counter(expected)["spike"],
        0.6,
    )
