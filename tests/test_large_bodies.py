"""Test that multi-megabyte and deeply nested response bodies are fully parsed (synthetic data)."""

from __future__ import annotations

import pytest

from squadlake.plans import landing, sensor
from squadlake.sources.lake import Lake
from tests.support.by_hand import ReferenceJobs
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    SESSION_ID,
    Landing,
    write_single_athlete_dataset,
    make_uuid,
)

LARGE_RANGE = range(30_000)


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    nested_body = '{"data":[' * 300 + '{"jump_attribute":1}' + "]}" * 300
    leaves = [{"start_time": n, "jump_attribute": n % 3} for n in LARGE_RANGE]
    samples = [{"ts": n, "cs": 0, "v": n / 7} for n in LARGE_RANGE]
    group = {
        "groupId": "g",
        "profiles": [{"profileId": make_uuid(3, n)} for n in LARGE_RANGE],
    }
    long_set = {
        "athleteReference": 1,
        "reps": [{"meanVelocity": n} for n in LARGE_RANGE],
    }
    responses = (
        Landing()
        .add("events", nested_body, athlete_id="deep")
        .add("events", {"data": [{"basketball": leaves}]}, athlete_id="wide")
        .add("sensor", [{"data": samples}], athlete_id="clean")
        .add("sensor", [{"data": [*samples, {"v": "1.5"}]}], athlete_id="misfit")
        .add("profiles", {"club": {"groups": [group]}})
        .add(
            "reps",
            [long_set, *({"reference": n, "athleteReference": 1} for n in LARGE_RANGE)],
        )
        .add("activities", [{"id": SESSION_ID}])
        .add(
            "stats",
            [{"athlete_jersey": "A1", "n": n} for n in LARGE_RANGE],
            activity_id=SESSION_ID,
        )
        .add("cycle", {"records": [{"id": n} for n in LARGE_RANGE]}, user_id="u1")
    )
    return write_single_athlete_dataset(tmp_path_factory.mktemp("large"), responses)


@pytest.mark.parametrize(
    "job",
    [
        landing.event_leaves_flatten,
        landing.profiles_flatten,
        sensor.sensor_samples_ingest,
    ],
)
def test_large_body_is_fully_parsed(spark, large_dir, store, job):
    assert_same_rows(
        job(spark, large_dir, store), getattr(ReferenceJobs(large_dir), job.__name__)()
    )


def test_events_beyond_parser_depth_limit_are_flattened_in_order(
    spark, tmp_path, store
):
    def build_body(depth: int, prefix: str = '{"data":[', suffix: str = " ]}") -> str:
        return prefix * depth + '{"jump_height":1},{"jump_height":2}' + suffix * depth

    bodies = {
        "plain": build_body(2000, ' { "basketball" : ['),
        "readable": f'[{build_body(400)},{{"jump_height":3}}]',
        "labelled": build_body(2000, r'{"n":"]}\"[","data":[', '],"basketball":[{}]}'),
        "branching": f'[{{"jump_height":0}},{build_body(700)},{build_body(900)},"{{"]',
        "combed": build_body(600, '{"data":[{"jump_height":0},'),
        "ignored": f'{{"x":{build_body(2000)},"jump_height":4}}',
        "unclosed": build_body(2000)[:-1],
        "mismatched": build_body(2000).replace(" ]}" * 700, " ]}" * 699 + "}]", 1),
        "misspelled": build_body(2000).replace("2}", "two}"),
    }
    responses = Landing()
    for name, body in bodies.items():
        responses.add("events", body, athlete_id=name)
    data_dir = write_single_athlete_dataset(tmp_path, responses)
    heights = {name: [] for name in bodies}
    for leaf in (
        landing.event_leaves_flatten(spark, data_dir, store).orderBy("pos").collect()
    ):
        heights[leaf.athlete_id].append(leaf.jump_height)
    invalid_cases = ("unclosed", "mismatched", "misspelled")
    assert heights == dict.fromkeys(invalid_cases, []) | {
        "plain": [1, 2],
        "readable": [1, 2, 3],
        "labelled": [1, 2],
        "branching": [0, 1, 2, 1, 2],
        "combed": [0] * 600 + [1, 2],
        "ignored": [4],
    }
    landing.response_quarantine(spark, data_dir, store)
    for table in (landing.EVENT_REJECTS, landing.QUARANTINE):
        reasons_df = Lake(spark, data_dir, store).read(table)["athlete_id", "reason"]
        assert dict(reasons_df.collect()) == dict.fromkeys(invalid_cases, "json")


def test_parent_groups_are_flattened_before_nested_groups(spark, tmp_path):
    def build_node(profile_id: str, **extra_fields) -> dict:
        return {"groups": [{**extra_fields, "profiles": [{"profileId": profile_id}]}]}

    club = {
        "early": build_node("third"),
        **build_node("first", inner=build_node("fourth")),
    }
    club["groups"] += build_node("second")["groups"]
    data_dir = write_single_athlete_dataset(
        tmp_path, Landing().add("profiles", {"club": club})
    )
    profiles = landing.profiles_flatten(spark, data_dir).orderBy("pos").collect()
    assert [row.profile_id for row in profiles] == [
        "first",
        "second",
        "third",
        "fourth",
    ]
