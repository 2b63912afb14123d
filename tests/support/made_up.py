"""Small, deliberately dirty test tables. All IDs, names and corrupted values are synthetic.

IDs and timestamps are drawn from small pools, so key collisions, timestamp ties and adjacent
intervals are far more common than in real data.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from squadlake.sources.tables import DELIVERED_TABLES

ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
SCHEMAS = {
    table.name: pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, table.ddl.split(","))
    )
    for table in DELIVERED_TABLES
}

SEASON_START = datetime(2023, 12, 20, tzinfo=UTC)
PULL_DATE = date(2024, 1, 30)
PULL_TIME = datetime(2024, 1, 30, 2, tzinfo=UTC)
HEADER = [
    "Last Name",
    "First Name",
    "Strength API ID",
    "Profile ID",
    "Tracking Athlete",
    "Tracking Jersey",
]

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "x",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e400",
    "true",
    True,
    False,
    0,
    "0",
    -1,
    7,
    7.0,
    "7.0",
    3.7,
    "3.7",
    " 4 ",
    " 5\t",
    "+6",
    "1e2",
    ".5",
    2**63,
    [],
    {},
    [1],
    {"id": 1},
    "[1]",
    '{"id":1}',
    'a "quoted", odd\\ näme\n',
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
MALFORMED_RECORDS = [
    None,
    17,
    "stray",
    '{"id":"in a string"}',
    [{"id": "in a list"}],
    {},
]
JERSEYS = [
    "A1",
    "a1",
    " A1 ",
    "B2",
    "b2\t",
    "Kß3",
    "KSS3",
    "Σς",
    "ı4",
    "I4",
    "7",
    "Z9",
    "",
    " ",
]


def make_uuid(namespace: int, number: int) -> str:
    return f"abcdef0{namespace}-0000-4000-8000-{number:012d}"


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with a delivered table's schema. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(folder: Path, **rows: Sequence[Mapping]) -> str:
    """Write all delivered tables, empty unless rows are given, and return their directory."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def sheet(rows: Sequence[Sequence], sheet_id: int = 1) -> list[dict]:
    return [
        {
            "sheet_id": sheet_id,
            "row_no": n,
            "cells": [c if c is None else json.dumps(c) for c in row],
        }
        for n, row in enumerate(rows)
    ]


class Landing(list):
    """Builds a list of landed API responses with sequential response IDs."""

    def add(
        self, resource: str, body: object, status: int | None = 200, **columns
    ) -> Landing:
        response_id = len(self) + 1
        self.append(
            {
                "response_id": response_id,
                "pull_id": 1,
                "pull_date": PULL_DATE,
                "source": "vendor",
                "resource": resource,
                "page": 0,
                "status": status,
                "body": (
                    body if body is None or isinstance(body, str) else json.dumps(body)
                ),
                "fetched_at": PULL_TIME + timedelta(seconds=response_id),
                **columns,
            }
        )
        return self


SAM_SHEET_ROW = ["Ash", "Sam", 1, make_uuid(3, 1), make_uuid(2, 1), "A1"]
SESSION_ID = make_uuid(1, 1)


def write_single_athlete_dataset(
    folder: Path, responses: Sequence[Mapping], **rows: Sequence[Mapping]
) -> str:
    """Write a dataset with one athlete, :data:`SAM_SHEET_ROW`, linked to wearable accounts u1 and u2."""
    base_link = {
        "state_label": "1",
        "has_refresh_token": True,
        "needs_reconnect": False,
    }
    links = [
        {**base_link, "user_id": user_id, "link_id": user_id}
        for user_id in ("u1", "u2")
    ]
    default_tables = {
        "api_responses": responses,
        "roster_sheet": sheet([HEADER, SAM_SHEET_ROW]),
        "account_links": links,
    }
    return write_tables(folder, **{**default_tables, **rows})


def add_valid_pull(
    responses: Landing, pull_id: int = 1, load: float = 100.0
) -> Landing:
    """Add a successful pull from every source, with data for :data:`SAM_SHEET_ROW` and a guest athlete."""
    session_params = {"pull_id": pull_id, "activity_id": SESSION_ID}
    sam_id = make_uuid(2, 1)
    guest_id = make_uuid(2, 2)
    stats = [
        {"athlete_id": sam_id, "athlete_jersey": "a1", "total_player_load": load},
        {"athlete_id": guest_id, "athlete_jersey": "G", "total_player_load": 50},
    ]
    sets = [
        {"reference": "s1", "athleteReference": 1, "barWeight": load},
        {"reference": "s2", "athleteReference": 2},
    ]
    return (
        responses.add(
            "activities",
            [{"id": SESSION_ID, "name": "Match", "start_time": PULL_TIME.timestamp()}],
            pull_id=pull_id,
        )
        .add("stats", stats, **session_params)
        .add("participants", [{"id": sam_id, "jersey": "A1"}], **session_params)
        .add("events", [{"jump_attribute": 1}] * 4, athlete_id=sam_id, **session_params)
        .add("summaries", sets, pull_id=pull_id)
        .add("tenants", [{"id": "t1"}], pull_id=pull_id)
        .add(
            "profiles",
            [{"profileId": make_uuid(3, n)} for n in (1, 2)],
            tenant_id="t1",
            pull_id=pull_id,
        )
        .add("cycle", {"records": [{"id": 7}]}, user_id="u1", pull_id=pull_id)
    )


class DirtyDataGenerator:
    """Generates all twelve tables from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ingest_ids = iter(self.random.sample(range(1, 100_000), 20_000))

    def tables(self) -> dict[str, list[dict]]:
        return {name: getattr(self, name)() for name in SCHEMAS}

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def mostly(
        self, value: object, alternatives: Sequence = (None,), share: float = 0.12
    ) -> object:
        return self.pick(alternatives) if self.chance(share) else value

    def spelled(self, namespace: int, pool_size: int = 8) -> str:
        canonical_id = make_uuid(namespace, self.random.randrange(pool_size))
        variants = [
            canonical_id.upper(),
            f" {canonical_id} ",
            f"{{{canonical_id}}}",
            f"urn:uuid:{canonical_id}",
            canonical_id.replace("-", ""),
        ]
        return self.mostly(canonical_id, [*variants, "", " ", "legacy-1"], 0.2)

    def moment(self, days: int = 40, minutes: int = 180) -> datetime:
        steps = self.random.randrange(days * 24 * 60 // minutes)
        return SEASON_START + timedelta(minutes=steps * minutes)

    def iso(self, timestamp: datetime) -> str:
        naive = timestamp.replace(tzinfo=None)
        return self.pick(
            [
                f"{naive.isoformat()}.000Z",
                naive.isoformat(),
                f"{naive.isoformat()}Z",
                f"{(naive - timedelta(hours=5)).isoformat()}-05:00",
            ]
        )

    def spoiled(self, record: dict, share: float = 0.06) -> dict:
        corrupted = {
            k: self.mostly(v, EDGE_CASE_VALUES, share)
            for k, v in record.items()
            if not self.chance(share / 2)
        }
        return dict(self.random.sample(sorted(corrupted.items()), len(corrupted)))

    def dumped(self, value: object, share: float = 0.04) -> str:
        text = json.dumps(
            value,
            ensure_ascii=self.chance(0.5),
            separators=self.pick([None, (",", ":")]),
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            f"{text} junk",
            f"{text}]",
            "",
            "17",
            "null",
        ]
        return self.mostly(text, [*malformed, f" {text} "], share)

    def with_strays(self, items: list) -> list:
        if self.chance(0.3):
            items.insert(
                self.random.randint(0, len(items)), self.pick(MALFORMED_RECORDS)
            )
        return items

    def loaded(self) -> dict:
        ingested_at = self.moment(minutes=3 * 24 * 60) + timedelta(
            seconds=self.pick([0, 0, 30, 90])
        )
        return {"ingest_id": next(self.ingest_ids), "etl_ingested_at": ingested_at}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def athlete_reference(self) -> str | None:
        n = self.random.randrange(8)
        return self.mostly(
            str(n), [f" 00{n} ", f"+{n}", f"{n}a", f"{n}\t", "", None, "9" * 20], 0.25
        )

    def roster_sheet(self) -> list[dict]:
        def make_row(n: int) -> list:
            cells = [
                self.pick(["Ash", " Birch ", ", Cedar", ""]),
                self.pick(["Sam", "Ré", None]),
                self.pick([n, n + 0.7, f" {n} "]),
                f"see {self.spelled(3)} (new)",
                self.spelled(2),
                self.pick([*JERSEYS[:9], 7, " N/A ", "NA", "tbd"]),
            ]
            return [self.mostly(cell, EDGE_CASE_VALUES, 0.08) for cell in cells][
                : self.pick([6, 6, 6, 4, 0])
            ]

        return [
            *sheet(
                [HEADER, *map(make_row, range(7)), HEADER, *map(make_row, range(3))], 1
            ),
            *sheet([HEADER[::-1], *(make_row(n)[::-1] for n in range(4, 7))], 2),
            *sheet([[n, *make_row(n)] for n in (1, 20, 21)], 3),
            *sheet([HEADER[1:], make_row(30)], 4),
            *sheet([[], [1, "Ash", "Sam", 31]], 5)[1:],
        ]

    def roster(self) -> list[dict]:
        return [
            {
                "strength_id": n,
                "profile_id": self.mostly(self.spelled(3)),
                "display_label": f"Athlete {n}",
                "jersey": self.mostly(self.pick(JERSEYS), share=0.3),
                "updated_at": SEASON_START,
            }
            for n in (0, 1, 2, 3, 5, 7, 9, 40, 41)
        ]

    def athlete_identity(self) -> list[dict]:
        return [
            {
                "internal_key": f"K{n}",
                "identity_id": make_uuid(9, n),
                "display_name": self.mostly(f"Name {n}"),
                "tracking_id": self.mostly(self.spelled(2, 12), share=0.3),
                "strength_id": self.mostly(self.random.randrange(12), share=0.3),
                "profile_id": self.mostly(self.spelled(3, 20), share=0.5),
                "wearable_user_id": self.mostly(
                    f"u{n % 7}", [None, "", " ", f" U{n % 7}"], 0.5
                ),
                "management_id": self.mostly(None, ["m1", "M1 ", "1"]),
                "created_at": SEASON_START,
                "updated_at": SEASON_START,
            }
            for n in range(14)
        ]

    def account_links(self) -> list[dict]:
        expiry_cutoff = datetime(2024, 1, 29, 3, 5, tzinfo=UTC)
        return [
            {
                "user_id": f"u{n}",
                "link_id": make_uuid(8, n),
                "state_label": self.athlete_reference(),
                "has_refresh_token": self.chance(0.9),
                "needs_reconnect": self.chance(0.1),
                "scope": "read",
                "expires_at": self.mostly(
                    expiry_cutoff + timedelta(microseconds=self.pick([-1, 0, 1]))
                ),
                "created_at": SEASON_START,
                "updated_at": SEASON_START,
            }
            for n in range(10)
        ]

    def stats_record(self) -> dict:
        start = self.moment()
        day = start.date().isoformat()
        athlete_id = self.spelled(2)
        return self.spoiled(
            {
                "athlete_id": self.pick([athlete_id, athlete_id, 0, "", None]),
                "participating_athlete": self.pick(
                    [{"id": athlete_id}, {"id": self.spelled(2)}, {}]
                ),
                "participating_athlete_id": self.pick([athlete_id, 0, " 0", None]),
                "source_activity_id": self.pick([self.spelled(1), None]),
                "athlete_jersey": self.pick(JERSEYS),
                "team_name": self.pick(["Sand", None]),
                "position_name": self.pick(["Setter", None]),
                "activity_name": self.pick(["Match", "Drills"]),
                "date": self.mostly(
                    day,
                    [f" {day} ", "02/01/2024", "2024-02-30", "0000-01-01", "2024"],
                    0.3,
                ),
                "start_time": start.timestamp(),
                "end_time": start.timestamp() + 3600 * self.pick([0, 3, 6, 30, 75]),
                "total_player_load": self.pick(
                    [5, "5", round(self.random.uniform(0, 400), 2)]
                ),
                "total_distance": self.random.randrange(4000),
                "field_time": self.random.randrange(600, 6000),
                "is_injected": self.pick(
                    [False, " Yes", "off", 1, 0.0, "1.0", "maybe"]
                ),
            }
        )

    def stats_raw(self) -> list[dict]:
        def make_row() -> dict:
            athlete_id = self.mostly(self.spelled(2), share=0.25)
            return {
                **self.loaded(),
                "activity_id": make_uuid(
                    1, self.mostly(self.random.randrange(60), [0], 0.3)
                ),
                "athlete_id": athlete_id,
                "athlete_key": athlete_id or "none",
                "synced_at": self.moment(3, 1440),
                "stats_payload": self.dumped(self.stats_record()),
            }

        return [make_row() for _ in range(900)]

    def strength_sets(self) -> list[dict]:
        def make_row() -> dict:
            epoch_seconds = self.moment(minutes=120).timestamp()
            weight = self.random.randrange(4, 12) * 10.0
            return {
                **self.loaded(),
                "set_reference": str(self.random.randrange(400)),
                "recorded": self.mostly(
                    self.pick([epoch_seconds, epoch_seconds * 1000 + 1]),
                    [*EDGE_CASE_DOUBLES, 9e11, 1e19],
                ),
                "modified": self.mostly(
                    epoch_seconds + 86400 * self.random.randrange(9),
                    [*EDGE_CASE_DOUBLES, epoch_seconds * 1000],
                ),
                "athlete_reference": self.athlete_reference(),
                "rep_count": self.mostly(5),
                "exercise_name": self.mostly(
                    self.pick(["Squat", " squat", "Développé"]), [None, "", "\t"]
                ),
                "bar_weight": self.mostly(weight, EDGE_CASE_DOUBLES),
                "targets": self.mostly('{"a":1}', [None, ""]),
                "mean_velocity": self.mostly(
                    round(1.6 - weight / 100 + self.random.random() / 5, 2),
                    EDGE_CASE_DOUBLES,
                ),
                "peak_velocity": self.mostly(self.random.random(), EDGE_CASE_DOUBLES),
                "mean_power": self.mostly(300.0),
                "raw": self.mostly(None, [self.dumped(self.set_record())]),
            }

        return [make_row() for _ in range(700)]

    def profiles_raw(self) -> list[dict]:
        return [
            {
                **self.loaded(),
                "tenant_id": self.pick(["t1", "t2"]),
                "profile_id": self.spelled(3, 30),
                "given_name": self.mostly("Sam"),
                "family_name": self.mostly("Ash", ["ash"]),
                "email": None,
                "date_of_birth": self.mostly(SEASON_START),
                "raw": self.dumped(self.profile()),
                "group_id": self.mostly("g1", [None, "", "g2, g1,g2", " ,G1 "], 0.3),
                "being_merged_with_profile_id": self.mostly(
                    self.spelled(3, 33), share=0.2
                ),
            }
            for _ in range(300)
        ]

    def wearable_record(self) -> dict:
        start = self.moment()
        score = {
            "strain": self.random.randrange(20),
            "recovery_score": self.random.randrange(100),
            "resting_heart_rate": 50,
            "hrv": 61.5,
        }
        return self.spoiled(
            {
                "start": self.iso(start),
                "end": self.iso(start + timedelta(hours=self.pick([0, 3, 6, 9, 27]))),
                "created_at": self.pick([self.iso(start), start.date().isoformat()]),
                "nap": self.chance(0.1),
                "score_state": "SCORED",
                "score": self.mostly(self.spoiled(score), [None, json.dumps(score)]),
            }
        )

    def wearable_raw(self) -> list[dict]:
        rows = [
            {
                "resource": self.pick(
                    ["sleep", "sleep", "workout", "cycle", "recovery"]
                ),
                "user_id": self.mostly(
                    f"u{self.random.randrange(8)}", ["U1", " "], 0.05
                ),
                "record_id": str(self.random.randrange(60)),
                "payload": self.dumped(self.wearable_record()),
            }
            for _ in range(1200)
        ]
        return [{**row, **self.loaded()} for row in self.with_copies(rows)]

    def jump_events(self) -> list[dict]:
        def make_row(event_time: datetime, num_athletes: int) -> dict:
            return {
                "activity_id": make_uuid(1, self.random.randrange(2)),
                "athlete_id": self.spelled(2, num_athletes),
                "event_time": self.mostly(event_time, share=0.03),
                "jump_attribute": self.mostly(1.0, EDGE_CASE_DOUBLES),
                "jump_height": self.mostly(
                    self.random.randrange(30, 60) / 100, EDGE_CASE_DOUBLES
                ),
                "synced_at": self.moment(2, 1440),
            }

        times_near_samples = [
            SEASON_START + timedelta(seconds=self.random.randrange(11_900, 12_200) / 20)
            for _ in range(80)
        ]
        times_in_bouts = [
            SEASON_START + timedelta(seconds=10 * self.random.randrange(120))
            for _ in range(200)
        ]
        season_rows = [make_row(self.moment(), 8) for _ in range(600)]
        return self.with_copies(
            season_rows
            + [
                make_row(event_time, 2)
                for event_time in times_near_samples + times_in_bouts
            ]
        )

    def sensor_samples(self) -> list[dict]:
        rows = []
        for activity, athlete in ((0, 0), (0, 1), (1, 0), (1, 1), (2, 2)):
            epoch_cs = int(SEASON_START.timestamp()) * 100 + 59_000
            speed = 3.0
            odometer = 0.0
            for _ in range(500):
                epoch_cs += self.mostly(
                    10, [0, 0, 20, 30, 100, 110], 0.1
                ) + self.mostly(0, [5_900, 57_000], 0.006)
                speed = self.mostly(speed, [0.0, 1.5, 3.0, 4.25, 6.0], 0.06)
                odometer = self.mostly(odometer + speed / 10, [0.0], 0.02)
                readings = {
                    "v": speed,
                    "o": odometer,
                    "pl": odometer / 7,
                    "a": self.random.uniform(-5, 5),
                    "hr": float(self.random.randrange(100, 210, 10)),
                    "x": 1.0,
                    "y": self.random.random(),
                }
                overflow_seconds = self.mostly(0, [1], 0.02)
                rows.append(
                    {
                        "activity_id": make_uuid(1, activity),
                        "athlete_id": make_uuid(2, athlete),
                        "ts": self.mostly(
                            epoch_cs // 100 - overflow_seconds, [None, 2**62], 0.01
                        ),
                        "cs": self.mostly(
                            epoch_cs % 100 + 100 * overflow_seconds, share=0.01
                        ),
                        "stream_type": self.mostly("gps", [None, "lps"]),
                        "synced_at": self.moment(2, 1440),
                        **{
                            name: self.mostly(value, EDGE_CASE_DOUBLES, 0.02)
                            for name, value in readings.items()
                        },
                    }
                )
        return self.with_copies(rows)

    def wellness_daily(self) -> list[dict]:
        metrics = [
            "soreness",
            "soreness",
            " Soreness",
            "mental_wellbeing",
            "physical_wellbeing",
        ]
        return self.with_copies(
            [
                {
                    "internal_key": self.mostly(
                        f"K{self.random.randrange(12)}", [None, "k1", "nobody"], 0.05
                    ),
                    "survey_date": self.mostly(self.moment().date(), share=0.02),
                    "source": "app",
                    "metric": self.mostly(self.pick(metrics), [None, "mood"], 0.05),
                    "score": self.mostly(self.random.randint(1, 10), [None, 0, 11]),
                    "submitted_at": self.mostly(self.moment(3, 1440)),
                }
                for _ in range(1500)
            ]
        )

    def set_record(self) -> dict:
        reps = self.with_strays(
            [
                self.spoiled({"meanVelocity": 0.5 + n / 8})
                for n in range(self.random.randrange(3))
            ]
        )
        if self.chance(0.15):
            return self.spoiled(
                {"reference": None, "athleteReference": 1, "recorded": 1706222177.0}, 0
            )
        return self.spoiled(
            {
                "reference": self.pick(
                    [self.random.randrange(25), str(self.random.randrange(25))]
                ),
                "athleteReference": self.pick(
                    [self.athlete_reference(), self.random.randrange(8)]
                ),
                "recorded": 1706222177.0,
                "exerciseName": " Squat",
                "repCount": self.pick([5, 3.7, "3.7", "4", 2**31]),
                "barWeight": 62.5,
                "dip": True,
                "targets": self.pick([{"meanVelocity": 0.6}, [], None]),
                "reps": reps,
            }
        )

    def profile(self) -> dict:
        group_id = self.pick([None, None, "g1", "g2, g1", "", [], ["g3", "g1"], 5])
        birth_date = self.pick(
            [
                "2001-02-03",
                "2001-02-03T04:05Z",
                "2001-02-03 04:05:06.5+0530",
                "2001-13-01",
                "2001",
                "",
            ]
        )
        if self.chance(0.25):
            return {
                "profile_id": self.spelled(3),
                "profileId": self.pick([None, ""]),
                "givenName": "",
                "given_name": "Sam",
                "group_id": group_id,
                "date_of_birth": birth_date,
            }
        details = {
            "givenName": "Ré",
            "email": self.pick(["a@club.invalid", ""]),
            "dateOfBirth": birth_date,
            "syncId": 12,
            "beingMergedWithProfileExpiryDateUtc": birth_date,
        }
        return {
            "profileId": self.mostly(self.spelled(3)),
            "groupId": group_id,
            **self.spoiled(details),
        }

    def profiles_body(self, depth: int = 0) -> object:
        def make_profiles() -> list:
            return self.with_strays(
                [self.profile() for _ in range(self.random.randrange(5))]
            )

        def make_groups() -> list:
            groups = [
                {
                    self.pick(["groupId", "group_id"]): self.pick(["p1", 2, None]),
                    "profiles": make_profiles(),
                }
                for _ in range(self.random.randrange(3))
            ]
            return self.with_strays(groups)

        if depth == 0 and self.chance(0.4):
            return self.pick(
                [
                    make_profiles(),
                    {"items": [], "value": make_profiles(), "data": make_profiles()},
                ]
            )
        if depth >= 10 or self.chance(0.15):
            return {"groups": make_groups()}
        child = self.profiles_body(depth + 1)
        nested_fields = {
            "west": self.mostly(
                self.pick([child, [child]]), [[1, child], json.dumps(child)], 0.05
            )
        }
        return {
            **nested_fields,
            "groups": self.mostly([], [make_groups()], 0.2),
            "east": self.mostly(1, [{"groups": make_groups()}], 0.3),
        }

    def events_body(self, depth: int) -> object:
        if depth <= 0:
            leaf = {
                "start_time": 1706716806.6,
                "jump_attribute": self.pick([0, 1, 2]),
                "jump_height": 0.4,
            }
            return self.spoiled(
                {**leaf, **self.mostly({}, [{"data": None}, {"note": "data"}])}, 0.15
            )
        if self.chance(0.4):
            return self.with_strays(
                [
                    self.events_body(depth - self.pick([1, 3]))
                    for _ in range(self.pick([1, 2, 3]))
                ]
            )
        child = self.mostly(
            self.events_body(depth - 1), [[], 5, '[{"jump_attribute":1}]'], 0.04
        )
        wrapper = self.pick(
            [
                {"data": child, "basketball": [{"jump_attribute": 9}]},
                {"data": None, "basketball": child},
            ]
        )
        return {
            **self.spoiled(
                {"device_id": f"unit-{depth}", "jersey": self.pick(JERSEYS)}, 0.2
            ),
            **wrapper,
        }

    def any_events_body(self) -> object:
        def make_standard_block() -> dict:
            leaves = [self.events_body(self.mostly(0, [2], 0.05)) for _ in range(3)]
            return {
                "device_id": self.pick(EDGE_CASE_VALUES),
                "data": {"basketball": self.with_strays(leaves)},
            }

        if self.chance(0.5):
            return [make_standard_block() for _ in range(self.pick([1, 1, 2]))]
        return self.events_body(self.pick([0, 4, 6, 12]))

    def sensor_body(self) -> object:
        corruption_rate = self.pick([0, 0, 0.2])
        samples = [
            self.spoiled(
                {"ts": 1706110203, "cs": 10 * n, "long": -1.5, "v": n / 4, "hr": 90},
                corruption_rate,
            )
            for n in range(4)
        ]
        block = self.spoiled(
            {
                "stream_type": "gps",
                "device_id": self.pick(["unit-1", 12]),
                "data": self.with_strays(samples),
            }
        )
        return self.mostly(self.with_strays([block, {"data": [{"v": 9}]}]), [[], block])

    def api_responses(self) -> list[dict]:
        responses = Landing()
        for pull_id in range(1, 9):
            self.pull(responses, pull_id)
        return self.random.sample(responses, len(responses))

    def pull(self, responses: Landing, pull_id: int) -> None:
        def simulate_request(resource: str, make_body, **request_params) -> None:
            for _ in range(self.pick([1, 1, 1, 2])):
                body = make_body()
                body = self.mostly(
                    body if isinstance(body, str) else self.dumped(body, 0.03),
                    share=0.005,
                )
                pull_date = self.mostly(PULL_DATE, [PULL_DATE - timedelta(days=1)])
                status = self.mostly(200, [None, 429, 500], 0.03)
                responses.add(
                    resource,
                    body,
                    status,
                    pull_id=pull_id,
                    pull_date=pull_date,
                    **request_params,
                )

        def list_body_factory(make_record, size: int):
            def make_body() -> object:
                records = self.with_strays([make_record() for _ in range(size)])
                return self.mostly(
                    self.pick([records, {"data": records}]),
                    [{"rows": records}, {"data": {}}],
                    0.05,
                )

            return make_body

        def ndjson_body_factory(make_record, size: int):
            def make_body() -> str:
                values = self.with_strays(
                    [
                        self.pick([make_record(), [make_record(), 1]])
                        for _ in range(size)
                    ]
                )
                return "".join(
                    self.dumped(value) + self.pick(["\n", "\r\n", "\n \n"])
                    for value in values
                )

            return make_body

        def make_activity() -> dict:
            start = PULL_TIME.replace(hour=0) + timedelta(
                days=self.pick([-7, -6, -3, -1, 0, 1])
            )
            name = self.pick(['Match, "B" (extérieur)', " Drills ", ""])
            return self.spoiled(
                {
                    "id": self.spelled(1, 4),
                    "name": name,
                    "start_time": start.timestamp() - self.pick([0, 1]),
                }
            )

        def make_participant() -> dict:
            jersey_field = self.pick(
                ["jersey", "jersey_number", "player_jersey", "athleteJersey"]
            )
            return self.spoiled(
                {
                    "id": self.spelled(2, 3),
                    "athlete_jersey": self.pick([" ", None, "Z9"]),
                    jersey_field: self.pick(JERSEYS),
                }
            )

        def make_tenants_body() -> object:
            tenants = self.with_strays(
                [{"id": self.pick(["t1", "t2", 3, None, "t9"])} for _ in range(4)]
            )
            return self.pick(
                [
                    tenants,
                    {"tenants": [], "items": tenants, "data": [{"id": "t4"}]},
                    {"tenants": "none"},
                ]
            )

        def make_token_body() -> dict:
            return self.spoiled(
                {
                    "state": "1",
                    "has_refresh_token": self.chance(0.7),
                    "expires_in": 3600,
                    "scope": "all",
                },
                0.3,
            )

        for page in range(2):
            simulate_request(
                "activities", list_body_factory(make_activity, 6), page=page
            )
            simulate_request(
                "summaries", ndjson_body_factory(self.set_record, 12), page=page
            )
            simulate_request(
                "reps", ndjson_body_factory(self.set_record, 12), page=page
            )
            for tenant_id in ("t1", "t2", "3", "t4"):
                simulate_request(
                    "profiles", self.profiles_body, tenant_id=tenant_id, page=page
                )
        simulate_request("tenants", make_tenants_body)
        simulate_request(
            self.pick(["staff", "exercises"]),
            ndjson_body_factory(
                lambda: self.spoiled({"reference": 7, "name": f"n{pull_id}"}, 0.4), 5
            ),
        )
        for activity_id in (
            *(make_uuid(1, n) for n in range(4)),
            make_uuid(1, 0).upper(),
            "legacy-1",
            "",
            None,
        ):
            simulate_request(
                "stats",
                list_body_factory(self.stats_record, 5),
                activity_id=activity_id,
            )
            simulate_request(
                "participants",
                list_body_factory(make_participant, 6),
                activity_id=activity_id,
            )
            simulate_request(
                "sensor",
                self.sensor_body,
                activity_id=activity_id,
                athlete_id=make_uuid(2, 0),
            )
            for n in range(3):
                simulate_request(
                    "events",
                    self.any_events_body,
                    activity_id=activity_id,
                    athlete_id=make_uuid(2, n),
                )
        for n in range(11):
            simulate_request(
                "token",
                make_token_body,
                user_id=self.mostly(f"u{n + pull_id % 3}", [None, " "]),
            )
            for resource in self.random.sample(
                ["sleep", "workout", "cycle", "recovery"], 2
            ):
                for page in count():
                    simulate_request(
                        resource,
                        lambda: self.wearable_page(resource),
                        user_id=f"u{n}",
                        page=page,
                    )
                    if self.chance(0.5):
                        break

    def wearable_page(self, resource: str) -> dict:
        def make_record() -> dict:
            canonical_id = make_uuid(4, self.random.randrange(9))
            string_id = self.mostly(
                self.pick([canonical_id, f" {canonical_id.upper()} "]),
                [None, " ", "tmp-1"],
                0.06,
            )
            cycle_id = self.mostly(self.random.randrange(3), EDGE_CASE_VALUES, 0.3)
            return {
                **self.wearable_record(),
                "id": cycle_id if resource == "cycle" else string_id,
                "cycle_id": cycle_id,
            }

        records = self.mostly(
            self.with_strays([make_record(), make_record()]), [None, {}, []]
        )
        return {
            "records": records,
            "next_token": self.pick(["more", "more", "", None]),
            "nextToken": self.pick(["more", None]),
        }
