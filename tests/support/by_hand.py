"""Pure-Python reference implementations of the jobs that read landed API responses."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from functools import cached_property

import pyarrow.parquet as pq

from tests.support.compare import plain

INVALID = object()
ZERO_UUID = "00000000-0000-0000-0000-000000000000"
PAGED_RESOURCES = ("sleep", "workout", "cycle", "recovery")
CATALOG_RESOURCES = (
    "athletes",
    "staff",
    "exercises",
    "analysis_types",
    "activity_types",
)
MART_INPUTS = (
    "stats_raw",
    "strength_sets",
    "wearable_raw",
    "jump_events",
    "athlete_identity",
    "roster",
)
PLACEHOLDERS = {
    "n/a",
    "n.a.",
    "n.a",
    "none",
    "null",
    "-",
    "--",
    "not available",
    "tbd",
    "tba",
    "nan",
}


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return INVALID


def get_field(value, key):
    return value.get(key) if isinstance(value, dict) else None


def as_list(value) -> list:
    return value if isinstance(value, list) else []


def filter_objects(values) -> list[dict]:
    return [value for value in as_list(values) if isinstance(value, dict)]


def as_text(value):
    if isinstance(value, str):
        return value
    return (
        str(int(value)) if type(value) in (int, float) and value == int(value) else None
    )


def as_double(value):
    if isinstance(value, str):
        match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip())
        value = float(match[0]) if match else None
    return (
        float(value)
        if isinstance(value, int | float) and math.isfinite(value)
        else None
    )


def as_integer(value, bits=64):
    if isinstance(value, str):
        value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value.strip()) else None
    in_range = isinstance(value, int | float) and -(2 ** (bits - 1)) <= int(
        value
    ) < 2 ** (bits - 1)
    return int(value) if in_range else None


def as_timestamp(value):
    try:
        return plain(datetime.fromisoformat(value))
    except (TypeError, ValueError):
        return None


def as_uuid(text):
    digits = re.sub("urn:uuid:|[{}-]", "", text or "").lower()
    match = re.fullmatch(
        "([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})", digits
    )
    return "-".join(match.groups()) if match else None


def epoch_to_date(epoch):
    try:
        return datetime.fromtimestamp(as_double(epoch), UTC).date()
    except (TypeError, ValueError, OverflowError, OSError):
        return None


def fold(text) -> str:
    return (text or "").strip().casefold()


def to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


def first_non_empty(*values):
    return next((value for value in values if value not in (None, "")), None)


def build_lineage(response: dict, pos: int) -> dict:
    return {
        "pull_id": response["pull_id"],
        "response_id": response["response_id"],
        "pos": pos,
    }


def select_columns(rows, *names: str) -> list[dict]:
    return [{name: row[name] for name in names} for row in rows]


def stated_id(record: dict):
    nested_id = get_field(record.get("participating_athlete"), "id")
    ids = (record.get("athlete_id"), nested_id, record.get("participating_athlete_id"))
    return as_text(first_non_empty(*(i for i in ids if i != 0 or i is False)))


def jersey_tag(row: dict) -> str:
    return f"jersey:{(row['athlete_jersey'] or '').strip(' ').lower()}"


def participant_jersey(record: dict):
    aliases = (
        "athlete_jersey",
        "jersey",
        "jersey_number",
        "player_jersey",
        "athleteJersey",
    )
    return next(
        (j for j in (as_text(record.get(alias)) for alias in aliases) if fold(j)), None
    )


def parse_list_records(response: dict) -> list[dict]:
    content = response["content"]
    return filter_objects(
        content if isinstance(content, list) else get_field(content, "data")
    )


def parse_line_records(response: dict) -> list[dict]:
    values = (
        map(parse, (response["body"] or "").split("\n"))
        if response["status"] == 200
        else []
    )
    return [
        record
        for value in values
        for record in filter_objects(as_list(value) or [value])
    ]


def iter_leaves(content) -> Iterator[tuple[dict, dict]]:
    """Yield each leaf object with its outermost enclosing object, depth first."""
    stack = [(content, None)]
    while stack:
        value, outer = stack.pop()
        if isinstance(value, list):
            stack += [(item, outer) for item in reversed(value)]
        elif isinstance(value, dict):
            outer = value if outer is None else outer
            children = [
                value[key]
                for key in ("data", "basketball")
                if value.get(key) is not None
            ]
            if children:
                stack.append((children[0], outer))
            else:
                yield value, outer


def is_profile(value) -> bool:
    return isinstance(value, dict) and bool({"profileId", "profile_id"} & set(value))


def flatten_profile_groups(content) -> list[tuple[tuple, int, dict, dict]]:
    """Return (path, depth, group, profile) per grouped profile, direct groups before nested."""
    entries = []
    level = [((), content)] if isinstance(content, dict) else []
    for depth in range(9):
        next_level = []
        for path, node in level:
            for k, (key, value) in enumerate(node.items()):
                items = value if isinstance(value, list) else [value]
                if filter_objects(items[:1]):
                    next_level += [
                        ((*path, k, n), item)
                        for n, item in enumerate(filter_objects(items))
                    ]
                for n, group in enumerate(
                    filter_objects(value) if key == "groups" else []
                ):
                    profiles = filter(is_profile, as_list(group.get("profiles")))
                    entries += [
                        ((*path, -1, n, m), depth, group, p)
                        for m, p in enumerate(profiles)
                    ]
        level = next_level
    return sorted(entries, key=lambda entry: entry[0])


def to_comma_separated(group_ids):
    return (
        (",".join(map(str, group_ids)) if group_ids else None)
        if isinstance(group_ids, list)
        else as_text(group_ids)
    )


def sightings(response: dict) -> list[dict]:
    content = response["content"]
    candidates = (
        as_list(get_field(content, key))
        for key in ("profiles", "items", "data", "results", "value")
    )
    wrapped = next(
        (items for items in candidates if items and is_profile(items[0])), None
    )
    if isinstance(content, list) or wrapped:
        shape = "wrapped" if wrapped else "list"
        pairs = [({}, profile) for profile in filter(is_profile, wrapped or content)]
    else:
        entries = flatten_profile_groups(content)
        top_level = [entry for entry in entries if entry[1] == 0]
        shape = "grouped" if top_level else "nested"
        pairs = [entry[2:] for entry in top_level or entries]
    rows = []
    for group, profile in pairs:
        profile_id = as_text(
            first_non_empty(profile.get("profileId"), profile.get("profile_id"))
        )
        group_id = profile.get("groupId")
        if group_id is None and (shape == "nested" or profile.get("group_id") is None):
            group_id = first_non_empty(group.get("groupId"), group.get("group_id"))
        if profile_id is not None:
            rows.append(
                {
                    **build_lineage(response, len(rows)),
                    "tenant_id": response["tenant_id"],
                    "shape": shape,
                    "profile_id": profile_id,
                    "group_id": to_comma_separated(group_id),
                    "record": profile,
                }
            )
    return rows


def find_column_positions(first_row: list) -> dict | None:
    """Map column names to their indexes, or return None if the row is not a header."""
    headers = [(as_text(cell) or "").lower() for cell in first_row]
    if not all(word in " ".join(headers) for word in ("strength", "api")):
        return None

    def find_column(*words):
        return next(
            (n for n, header in enumerate(headers) if all(w in header for w in words)),
            None,
        )

    return {
        "last_name": find_column("last", "name"),
        "first_name": find_column("first", "name"),
        "strength_id": first_non_empty(
            find_column("strength", "api"), find_column("strength")
        ),
        "profile_id": find_column("profile"),
        "tracking_id": find_column("tracking", "athlete"),
        "jersey": find_column("tracking", "jersey"),
    }


class ReferenceJobs:
    """Compute expected job output. A method named after a job returns that job's rows."""

    def __init__(self, data_dir: str, window_days: int = 7) -> None:
        self.data_dir = data_dir
        self.window_days = window_days
        self.responses = sorted(
            self._table("api_responses"), key=lambda r: (r["page"], r["response_id"])
        )
        last_attempts = {}
        for response in self.responses:
            content = parse(response["body"]) if response["status"] == 200 else INVALID
            response.update(good=content is not INVALID, content=content)
            request_key = (
                "pull_id",
                "resource",
                "activity_id",
                "athlete_id",
                "tenant_id",
                "user_id",
                "page",
            )
            last_attempts[tuple(response[name] for name in request_key)] = response[
                "response_id"
            ]
        self.answer_ids = set(last_attempts.values())
        self.pulls = defaultdict(list)
        for response in self.responses:
            self.pulls[response["pull_id"]].append(response)

    def _table(self, name: str) -> list[dict]:
        return plain(pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist())

    def _answers(
        self, *resources: str, pull_id: int | None = None, **filters
    ) -> list[dict]:
        return [
            r
            for r in (self.responses if pull_id is None else self.pulls[pull_id])
            if r["resource"] in resources
            and r["response_id"] in self.answer_ids
            and all(r[name] == value for name, value in filters.items())
        ]

    def roster_sheet_entries(self) -> list[dict]:
        sheets = defaultdict(dict)
        for row in self._table("roster_sheet"):
            sheets[row["sheet_id"]][row["row_no"]] = [
                parse(cell) for cell in row["cells"]
            ]
        entries = []
        for sheet_id, rows in sorted(sheets.items()):
            header = find_column_positions(rows.get(0, []))
            columns = header or {"last_name": 1, "first_name": 2, "strength_id": 3}
            for row_no, cells in sorted(rows.items()):
                values = {
                    name: cells[n]
                    for name, n in columns.items()
                    if n is not None and n < len(cells)
                }
                text = defaultdict(
                    str,
                    {name: (as_text(c) or "").strip() for name, c in values.items()},
                )
                strength_id = values.get("strength_id")
                if isinstance(strength_id, bool) or as_integer(strength_id) is None:
                    continue
                if header and (
                    row_no == 0 or None in (columns["last_name"], columns["first_name"])
                ):
                    continue
                uuid_matches = {
                    name: re.search(
                        "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text[name].lower()
                    )
                    for name in ("profile_id", "tracking_id")
                }
                entries.append(
                    {
                        "sheet_id": sheet_id,
                        "row_no": row_no,
                        "layout": "header" if header else "legacy",
                        "strength_id": as_integer(strength_id),
                        "last_name": text["last_name"],
                        "first_name": text["first_name"],
                        **{n: match and match[0] for n, match in uuid_matches.items()},
                        "jersey": (
                            None
                            if fold(text["jersey"]) in {"", *PLACEHOLDERS}
                            else text["jersey"]
                        ),
                    }
                )
        return entries

    @cached_property
    def _allowed(self) -> dict[str, dict[str, set]]:
        allowlists = {
            kind: defaultdict(set)
            for kind in ("strength", "profile", "jersey", "tracking")
        }
        entries = self.roster_sheet_entries()
        roster_ids = {entry["strength_id"] for entry in entries}
        candidates = [
            ("tracking", row["tracking_id"], row)
            for row in self._table("athlete_identity")
        ]
        for e in entries:
            candidates += [
                ("strength", str(e["strength_id"]), e),
                ("profile", e["profile_id"], e),
                ("jersey", e["jersey"], e),
                ("tracking", e["tracking_id"], e),
            ]
        for kind, key, row in candidates:
            if fold(key) and row["strength_id"] in roster_ids:
                allowlists[kind][fold(key)].add(row["strength_id"])
        return allowlists

    def _in_scope(self, athlete_id, jersey) -> bool:
        if self._allowed["jersey"]:
            return fold(jersey) in self._allowed["jersey"]
        return fold(athlete_id) in self._allowed["tracking"]

    def roster_allowlists(self) -> list[dict]:
        inactive_kind = "tracking" if self._allowed["jersey"] else "jersey"
        return [
            {
                "kind": kind,
                "match_key": key,
                "n_athletes": len(ids),
                "active": kind != inactive_kind,
            }
            for kind, keys in self._allowed.items()
            for key, ids in keys.items()
        ]

    def roster_sync(self) -> list[dict]:
        existing = {
            row["strength_id"]: {**row, "action": "kept"}
            for row in self._table("roster")
        }
        merged = dict(existing)
        for entry in self.roster_sheet_entries():
            merged[entry["strength_id"]] = {
                "strength_id": entry["strength_id"],
                "profile_id": entry["profile_id"],
                "display_label": f"{entry['last_name']}, {entry['first_name']}".strip(
                    ", "
                )
                or None,
                "jersey": entry["jersey"],
                "updated_at": datetime(2024, 2, 1),
                "action": "updated" if entry["strength_id"] in existing else "inserted",
            }
        return list(merged.values())

    def eligible_accounts(self) -> list[dict]:
        return [
            {
                "user_id": link["user_id"],
                "state_label": link["state_label"],
                "expires_at": link["expires_at"],
                "stale": link["expires_at"] is None
                or link["expires_at"] <= datetime(2024, 1, 29, 3, 5),
                "on_sheet": (link["state_label"] or "").strip()
                in self._allowed["strength"],
            }
            for link in self._table("account_links")
            if link["has_refresh_token"] and not link["needs_reconnect"]
        ]

    def account_links_upsert(self) -> list[dict]:
        links = {link["user_id"]: link for link in self._table("account_links")}
        for response in sorted(self._answers("token"), key=lambda r: r["response_id"]):
            user_id = response["user_id"]
            fetched_at = response["fetched_at"]
            body = response["content"]
            if fold(user_id) and response["good"]:
                new_link = {
                    "user_id": user_id,
                    "state_label": None,
                    "has_refresh_token": False,
                    "created_at": fetched_at,
                }
                link, ttl = links.setdefault(user_id, new_link), as_integer(
                    get_field(body, "expires_in")
                )
                link.update(
                    scope=as_text(get_field(body, "scope")),
                    needs_reconnect=False,
                    updated_at=fetched_at,
                    expires_at=(
                        None if ttl is None else fetched_at + timedelta(seconds=ttl)
                    ),
                )
                if as_text(get_field(body, "state")) is not None:
                    link["state_label"] = as_text(body["state"])
                if isinstance(get_field(body, "has_refresh_token"), bool):
                    link["has_refresh_token"] = body["has_refresh_token"]
            elif fold(user_id) and user_id in links:
                links[user_id].update(
                    scope=None, needs_reconnect=True, updated_at=fetched_at
                )
        return [
            {name: value for name, value in link.items() if name != "link_id"}
            for link in links.values()
        ]

    def response_quarantine(self) -> list[dict]:
        rows = []
        for r in self.responses:
            content, bad_lines = r["content"], None
            if r["response_id"] not in self.answer_ids:
                reason = "superseded"
            elif r["status"] != 200:
                reason = "status"
            elif r["resource"] in ("summaries", "reps", *CATALOG_RESOURCES):
                bad_lines = sum(
                    parse(line) is INVALID
                    for line in (r["body"] or "").split("\n")
                    if line.strip()
                )
                reason = bad_lines and "lines"
            elif not r["good"]:
                reason = "json"
            elif r["resource"] in ("activities", "stats", "participants"):
                reason = (
                    list not in (type(content), type(get_field(content, "data")))
                    and "shape"
                )
            else:
                has_records = isinstance(get_field(content, "records"), list)
                reason = (
                    r["resource"] in PAGED_RESOURCES and not has_records and "shape"
                )
            if reason:
                rows.append({**r, "reason": reason, "bad_lines": bad_lines})
        return select_columns(
            rows, "response_id", "pull_id", "resource", "status", "reason", "bad_lines"
        )

    def _activities(self, pull_id: int) -> list[dict]:
        return [
            {
                "pull_id": pull_id,
                "activity_id": as_text(record.get("id")),
                "activity_name": as_text(record.get("name")),
                "day": epoch_to_date(record.get("start_time")),
            }
            for response in self._answers("activities", pull_id=pull_id)
            for record in parse_list_records(response)
            if fold(as_text(record.get("id")))
        ]

    def first_listed_activities(self, limit: int = 100) -> list[dict]:
        return [
            {**activity, "place": rank}
            for pull_id in self.pulls
            for rank, activity in enumerate(self._activities(pull_id)[:limit], 1)
        ]

    def _scoped_stats(self, responses: list[dict]) -> list[dict]:
        return [
            {
                **build_lineage(r, pos),
                "source_activity_id": r["activity_id"],
                "stated_id": stated_id(record),
                "athlete_jersey": as_text(record.get("athlete_jersey")),
                "total_player_load": as_double(record.get("total_player_load")),
                "n_keys": len({*record, "source_activity_id"}),
                "synced_at": r["fetched_at"],
                "activity_id": as_uuid(r["activity_id"]),
                "athlete_id": as_uuid(stated_id(record)),
                "athlete_key": as_uuid(stated_id(record)) or ZERO_UUID,
                "stats_payload": {**record, "source_activity_id": r["activity_id"]},
            }
            for r in responses
            for pos, record in enumerate(parse_list_records(r))
            if self._in_scope(stated_id(record), as_text(record.get("athlete_jersey")))
        ]

    def listed_stats(self) -> list[dict]:
        listed_keys = {
            (pull_id, a["activity_id"])
            for pull_id in self.pulls
            for a in self._activities(pull_id)
        }
        return self._scoped_stats(
            [
                r
                for r in self._answers("stats")
                if (r["pull_id"], r["activity_id"]) in listed_keys
            ]
        )

    def tracking_stats_export(self) -> list[dict]:
        return select_columns(
            self.listed_stats(),
            "pull_id",
            "response_id",
            "pos",
            "source_activity_id",
            "stated_id",
            "athlete_jersey",
            "total_player_load",
            "n_keys",
        )

    def tracking_stats_ingest(self) -> list[dict]:
        return select_columns(
            (row for row in self.listed_stats() if row["activity_id"]),
            "pull_id",
            "response_id",
            "pos",
            "activity_id",
            "athlete_id",
            "athlete_key",
            "athlete_jersey",
            "total_player_load",
        )

    def stream_stats_ingest(self) -> list[dict]:
        rows = self._scoped_stats(
            [r for r in self.responses if r["resource"] == "stats"]
        )
        return select_columns(
            (row for row in rows if row["activity_id"]),
            "pull_id",
            "response_id",
            "pos",
            "activity_id",
            "athlete_id",
            "athlete_key",
            "total_player_load",
            "synced_at",
        )

    def tracking_scope_by_id(self) -> list[dict]:
        rows = [
            {
                **build_lineage(r, pos),
                "resource": r["resource"],
                "activity_id": r["activity_id"],
                "tracking_id": fold(
                    stated_id(record)
                    if r["resource"] == "stats"
                    else as_text(record.get("id"))
                ),
            }
            for r in self._answers("stats", "participants")
            for pos, record in enumerate(parse_list_records(r))
        ]
        return [row for row in rows if row["tracking_id"] in self._allowed["tracking"]]

    @staticmethod
    def _events(responses: list[dict]) -> list[dict]:
        return [
            {
                **build_lineage(r, pos),
                "activity_id": r["activity_id"],
                "athlete_id": r["athlete_id"],
                **{
                    name: as_double(leaf.get(name))
                    for name in ("start_time", "jump_attribute", "jump_height")
                },
                **{name: as_text(outer.get(name)) for name in ("device_id", "jersey")},
                "is_jump": (as_double(leaf.get("jump_attribute")) or 0) > 0,
            }
            for r in responses
            for pos, (leaf, outer) in enumerate(iter_leaves(r["content"]))
        ]

    def event_leaves_flatten(self) -> list[dict]:
        return select_columns(
            self._events(self._answers("events")),
            "pull_id",
            "response_id",
            "pos",
            "activity_id",
            "athlete_id",
            "start_time",
            "jump_attribute",
            "jump_height",
            "is_jump",
        )

    def _window(self, pull_id: int) -> dict:
        end = max(r["pull_date"] for r in self.pulls[pull_id])
        return {
            "start_date": end - timedelta(days=self.window_days - 1),
            "end_date": end,
        }

    def _week(self, pull_id: int) -> dict[str, str | None]:
        """Map activity ID to name for the activities in the pull's date window."""
        start, end = self._window(pull_id).values()
        in_window = [
            a
            for a in self._activities(pull_id)
            if a["day"] and start <= a["day"] <= end
        ]
        return {
            activity["activity_id"]: activity["activity_name"]
            for activity in reversed(in_window)
        }

    def _jumps(self, roster_only: bool, **filters) -> list[dict]:
        participants = [
            record
            for r in self._answers("participants", **filters)
            for record in parse_list_records(r)
        ]
        athlete_ids = {
            as_text(record.get("id"))
            for record in participants
            if not roster_only
            or self._in_scope(as_text(record.get("id")), participant_jersey(record))
        }
        responses = [
            r
            for r in self._answers("events", **filters)
            if fold(r["athlete_id"]) and r["athlete_id"] in athlete_ids
        ]
        return [event for event in self._events(responses) if event.pop("is_jump")]

    def jump_detail_export(self) -> list[dict]:
        return [
            {**jump, "activity_name": name or None}
            for pull_id in self.pulls
            for activity_id, name in self._week(pull_id).items()
            for jump in self._jumps(False, pull_id=pull_id, activity_id=activity_id)
        ]

    def load_index_by_activity(self) -> list[dict]:
        rows = []
        for pull_id in self.pulls:
            for activity_id, name in self._week(pull_id).items():
                activity_key = {"pull_id": pull_id, "activity_id": activity_id}
                stats = self._scoped_stats(self._answers("stats", **activity_key))
                load = sum((s["total_player_load"] or 0 for s in stats), 0.0)
                jump_count = len(self._jumps(True, **activity_key))
                rows.append(
                    {
                        **activity_key,
                        "activity_name": name or "",
                        "sum_player_load": load,
                        "jump_count": jump_count,
                        "load_index_local": load / jump_count if jump_count else None,
                    }
                )
        return rows

    def load_index_runs(self) -> list[dict]:
        load_totals = defaultdict(float)
        jump_counts = Counter()
        for row in self.load_index_by_activity():
            load_totals[row["pull_id"]] += row["sum_player_load"]
            jump_counts[row["pull_id"]] += row["jump_count"]
        return [
            {
                "pull_id": p,
                **self._window(p),
                "sum_player_load": load_totals[p],
                "total_jump_count": jump_counts[p],
                "load_index": (
                    load_totals[p] / jump_counts[p] if jump_counts[p] else None
                ),
            }
            for p in {r["pull_id"] for r in self._answers("activities") if r["good"]}
        ]

    stream_load_index = load_index_runs

    def load_index_upload(self) -> list[dict]:
        activities_by_pull = defaultdict(dict)
        for row in sorted(
            self.load_index_by_activity(), key=lambda row: row["activity_id"]
        ):
            if uuid := as_uuid(row["activity_id"]):
                activities_by_pull[row["pull_id"]].setdefault(
                    uuid, {**row, "activity_id": uuid}
                )
        empty_activity = {
            "activity_id": "",
            **dict.fromkeys(
                ("activity_name", "sum_player_load", "jump_count", "load_index_local")
            ),
        }
        return [
            {**run, "run_player_load": run["sum_player_load"], **activity}
            for run in self.load_index_runs()
            for activity in list(activities_by_pull[run["pull_id"]].values())
            or [empty_activity]
        ]

    def load_index_history(self) -> list[dict]:
        uploads = (
            self.load_index_upload()
            + ReferenceJobs(self.data_dir, 8).load_index_upload()
        )
        versions = defaultdict(list)
        for row in sorted(uploads, key=lambda row: (row["end_date"], row["pull_id"])):
            row.update(version=None, previous_index=None, is_latest=None)
            versions[row["activity_id"]] += [row] if row["activity_id"] else []
        for rows in versions.values():
            for version, (prev_row, row) in enumerate(zip([{}, *rows], rows), 1):
                prev_index = prev_row.get("load_index_local")
                row.update(
                    version=version,
                    previous_index=prev_index,
                    is_latest=version == len(rows),
                )
        drop_columns = ("run_player_load", "total_jump_count", "activity_name")
        return select_columns(
            uploads, *(name for name in uploads[0] if name not in drop_columns)
        )

    def _chunks_ok(self, resource: str, pull_id: int) -> bool:
        return all(r["status"] == 200 for r in self._answers(resource, pull_id=pull_id))

    def strength_records(self, resource: str) -> Iterator[tuple[dict, dict]]:
        seen = set()
        for response in self._answers(resource):
            for pos, record in enumerate(
                parse_line_records(response)
                if self._chunks_ok(resource, response["pull_id"])
                else []
            ):
                reference = as_text(record.get("reference"))
                strength_id = as_integer(record.get("athleteReference"))
                dedup_key = (
                    response["pull_id"],
                    reference,
                    json.dumps(record, sort_keys=True) if reference is None else "",
                )
                if (
                    dedup_key not in seen
                    and str(strength_id) in self._allowed["strength"]
                ):
                    yield {
                        **build_lineage(response, pos),
                        "reference": reference,
                        "strength_id": strength_id,
                    }, record
                seen.add(dedup_key)

    def strength_sets_export(self) -> list[dict]:
        return [
            {
                **row,
                "recorded": as_double(record.get("recorded")),
                "exercise_name": as_text(record.get("exerciseName")),
                "rep_count": as_integer(record.get("repCount"), 32),
            }
            for row, record in self.strength_records("summaries")
        ]

    def strength_reps_export(self) -> list[dict]:
        rows = []
        for row, record in self.strength_records("reps"):
            velocities = [
                as_double(get_field(rep, "meanVelocity"))
                for rep in as_list(record.get("reps"))
            ]
            rows.append(
                {
                    **row,
                    "n_reps": (
                        len(velocities)
                        if isinstance(record.get("reps"), list)
                        else None
                    ),
                    "first_velocity": (velocities or [None])[0],
                    "last_velocity": (velocities or [None])[-1],
                }
            )
        return rows

    def strength_sets_ingest(self) -> list[dict]:
        string_columns = """athlete_reference athlete_name exercise_name velocity_zone activity_name
            activity_reference"""
        double_columns = """recorded modified athlete_weight bar_weight height dip mean_velocity
            peak_velocity mean_power peak_power mean_watts_per_kg peak_watts_per_kg"""
        return [
            {
                "pull_id": row["pull_id"],
                "set_reference": row["reference"],
                "raw": record,
                "targets": (
                    record.get("targets")
                    if isinstance(record.get("targets"), dict)
                    else None
                ),
                "rep_count": as_integer(record.get("repCount"), 32),
                **{
                    name: as_text(record.get(to_camel_case(name)))
                    for name in string_columns.split()
                },
                **{
                    name: as_double(record.get(to_camel_case(name)))
                    for name in double_columns.split()
                },
            }
            for row, record in self.strength_records("summaries")
            if row["reference"] and record["reference"] != 0
        ]

    def strength_catalog_scan(self) -> list[dict]:
        entries = defaultdict(list)
        for response in sorted(
            self._answers(*CATALOG_RESOURCES), key=lambda r: r["response_id"]
        ):
            for record in parse_line_records(response):
                entries[response["resource"], as_text(record.get("reference"))].append(
                    {**response, "record": record}
                )
        return [
            {
                "resource": resource,
                "reference": reference,
                "name": as_text(versions[-1]["record"].get("name")),
                "n_pulls": len({r["pull_id"] for r in versions}),
                "last_seen": max(r["fetched_at"] for r in versions),
            }
            for (resource, reference), versions in entries.items()
            if fold(reference)
        ]

    def _tenants(self, pull_id: int) -> set[str]:
        ids = set()
        for response in self._answers("tenants", pull_id=pull_id):
            body = response["content"]
            candidates = map(
                as_list,
                (body, *(get_field(body, key) for key in ("tenants", "items", "data"))),
            )
            ids |= {
                as_text(tenant.get("id"))
                for tenant in filter_objects(next(filter(None, candidates), []))
            }
        return ids - {None}

    def pulled_tenants(self) -> list[dict]:
        return [tenant for tenant, _ in self._tenant_answers()]

    def landed_key_profile(self) -> list[dict]:
        records_by_dataset = defaultdict(list)
        for r in self._answers("activities", "stats", "participants"):
            records_by_dataset[r["resource"]] += parse_list_records(r)
        for r in self._answers("summaries", "reps", *CATALOG_RESOURCES):
            records_by_dataset[r["resource"]] += parse_line_records(r)
        for r in self._answers(*PAGED_RESOURCES):
            records_by_dataset[r["resource"]] += filter_objects(
                get_field(r["content"], "records")
            )
        rows = []
        for dataset, records in records_by_dataset.items():
            for key in {key for record in records for key in record}:
                type_counts = Counter(
                    type(record[key]) for record in records if key in record
                )
                rows.append(
                    {
                        "dataset": dataset,
                        "field": key,
                        "n_rows": type_counts.total(),
                        "n_null": type_counts[type(None)],
                        "n_number": type_counts[int] + type_counts[float],
                        "n_string": type_counts[str],
                        "n_boolean": type_counts[bool],
                        "n_nested": type_counts[dict] + type_counts[list],
                        "share": type_counts.total() / len(records),
                    }
                )
        return rows

    def profiles_flatten(self) -> list[dict]:
        rows = [
            profile
            for response in self._answers("profiles")
            for profile in sightings(response)
        ]
        return select_columns(
            rows,
            "pull_id",
            "response_id",
            "pos",
            "tenant_id",
            "shape",
            "profile_id",
            "group_id",
        )

    def _tenant_answers(self) -> Iterator[tuple[dict, list[dict]]]:
        for pull_id in self.pulls:
            for tenant_id in self._tenants(pull_id):
                tenant = {"pull_id": pull_id, "tenant_id": tenant_id}
                yield tenant, [
                    r for r in self._answers("profiles", **tenant) if r["good"]
                ]

    def profile_snapshot_export(self) -> list[dict]:
        return [
            {
                **tenant,
                "failed": not valid_responses,
                "n_profiles": (
                    len(
                        {p["profile_id"] for r in valid_responses for p in sightings(r)}
                    )
                    if valid_responses
                    else None
                ),
            }
            for tenant, valid_responses in self._tenant_answers()
        ]

    def profiles_ingest(self) -> list[dict]:
        rows = []
        for tenant, valid_responses in self._tenant_answers():
            profiles_by_id = defaultdict(list)
            for profile in (
                p for response in valid_responses for p in sightings(response)
            ):
                if profile["profile_id"].strip().lower() in self._allowed["profile"]:
                    profiles_by_id[profile["profile_id"]].append(profile)
            rows += [
                {**tenant, "profile_id": key, **self._merged_profile(profiles)}
                for key, profiles in profiles_by_id.items()
            ]
        return rows

    @staticmethod
    def _merged_profile(profiles: list[dict]) -> dict:
        def read_field(name: str):
            value = profiles[0]["record"].get(to_camel_case(name))
            return profiles[0]["record"].get(name) if value in (None, "") else value

        raw_groups = (
            p["group_id"] or to_comma_separated(p["record"].get("group_id")) or ""
            for p in profiles
        )
        groups = [
            [part.strip() for part in text.split(",") if part.strip()]
            for text in raw_groups
        ]
        string_columns = (
            "sync_id",
            "given_name",
            "family_name",
            "external_id",
            "email",
            "being_merged_with_profile_id",
        )
        return {
            **{name: as_text(read_field(name)) for name in string_columns},
            "date_of_birth": as_timestamp(read_field("date_of_birth")),
            "being_merged_with_expiry_utc": as_timestamp(
                read_field("being_merged_with_profile_expiry_date_utc")
            ),
            "group_id": (
                ",".join(Counter(sum(groups, [])))
                if any(groups[1:])
                else profiles[0]["group_id"]
            ),
        }

    def _synced_users(self) -> list[dict]:
        """Return the keyed, paginated records and sync status per pull and allowlisted user."""
        allowed_users = {
            link["user_id"] for link in self.eligible_accounts() if link["on_sheet"]
        }
        users, exhausted = {}, set()
        for r in self._answers(*PAGED_RESOURCES):
            pagination_key = (r["pull_id"], r["user_id"], r["resource"])
            body = r["content"]
            if r["user_id"] not in allowed_users or pagination_key in exhausted:
                continue
            user = users.setdefault(
                pagination_key[:2],
                {
                    "pull_id": pagination_key[0],
                    "user_id": pagination_key[1],
                    "failed": False,
                    "rows": [],
                },
            )
            user["failed"] |= not r["good"]
            next_token = (
                get_field(body, "nextToken")
                if get_field(body, "next_token") is None
                else body["next_token"]
            )
            if not next_token or not isinstance(get_field(body, "records"), list):
                exhausted.add(pagination_key)
            for pos, record in enumerate(filter_objects(get_field(body, "records"))):
                if r["resource"] in ("sleep", "workout"):
                    key = (as_text(record.get("id")) or "").strip() or None
                    record_id = as_uuid(key)
                else:
                    key = as_integer(
                        record.get("id" if r["resource"] == "cycle" else "cycle_id")
                    )
                    record_id = str(key)
                if key is not None:
                    user["rows"].append(
                        {
                            **build_lineage(r, pos),
                            "resource": r["resource"],
                            "user_id": r["user_id"],
                            "record_id": record_id,
                            "start_at": as_timestamp(record.get("start")),
                            "score_state": as_text(record.get("score_state")),
                        }
                    )
        return [
            {
                **u,
                "stored": not u["failed"]
                and all(row["record_id"] for row in u["rows"]),
            }
            for u in users.values()
        ]

    @staticmethod
    def _counts(rows: list[dict]) -> dict[str, int]:
        return {
            f"n_{resource}": sum(row["resource"] == resource for row in rows)
            for resource in PAGED_RESOURCES
        }

    def wearable_ingest(self) -> list[dict]:
        return [
            row
            for user in self._synced_users()
            if user["stored"]
            for row in user["rows"]
        ]

    def raw_origins(self) -> list[dict]:
        """Return the lineage, table and natural ``key`` of each row the four raw loads append."""
        first_profiles = {}
        for tenant, valid_responses in self._tenant_answers():
            for profile in (
                p for response in valid_responses for p in sightings(response)
            ):
                if profile["profile_id"].strip().lower() in self._allowed["profile"]:
                    first_profiles.setdefault(
                        (*tenant.values(), profile["profile_id"]), profile
                    )
        keyed_rows = {
            "stats_raw": [
                (row, row["activity_id"], row["athlete_id"] or jersey_tag(row))
                for row in self.tracking_stats_ingest()
            ],
            "strength_sets": [
                (row, row["reference"])
                for row, record in self.strength_records("summaries")
                if row["reference"] and record["reference"] != 0
            ],
            "profiles_raw": [
                (row, row["tenant_id"], row["profile_id"].strip(" ").lower())
                for row in first_profiles.values()
            ],
            "wearable_raw": [
                (row, row["resource"], row["user_id"], row["record_id"])
                for row in self.wearable_ingest()
            ],
        }
        return [
            {**build_lineage(row, row["pos"]), "table_name": name, "key": (name, *key)}
            for name, rows in keyed_rows.items()
            for row, *key in rows
        ]

    def _chain_answers(self) -> Iterator[dict]:
        exhausted = set()
        for r in self._answers(*PAGED_RESOURCES):
            pagination_key = (r["pull_id"], r["user_id"], r["resource"])
            body = r["content"]
            if pagination_key not in exhausted:
                yield r
            token_field = (
                "nextToken" if get_field(body, "next_token") is None else "next_token"
            )
            if not get_field(body, token_field) or not isinstance(
                get_field(body, "records"), list
            ):
                exhausted.add(pagination_key)

    def _reasons(self) -> Iterator[tuple[dict, int, dict[str, bool]]]:
        """Yield each record's response, position and rejection reason flags."""
        for r in self._answers("stats"):
            listed_ids = {
                activity["activity_id"] for activity in self._activities(r["pull_id"])
            }
            for pos, _ in enumerate(parse_list_records(r)):
                unlisted = r["activity_id"] not in listed_ids
                no_key = not as_uuid(r["activity_id"])
                yield r, pos, {
                    "unlisted": unlisted,
                    "no_key": no_key,
                    "off_roster": True,
                }
        for r in self._answers("summaries"):
            for pos, record in enumerate(parse_line_records(r)):
                strength_id = str(as_integer(record.get("athleteReference")))
                yield r, pos, {
                    "no_key": not as_text(record.get("reference"))
                    or record["reference"] == 0,
                    "off_roster": strength_id not in self._allowed["strength"],
                    "failed": not self._chunks_ok("summaries", r["pull_id"]),
                }
        for r in self._answers("profiles"):
            for profile in sightings(r):
                profile_id = profile["profile_id"].strip().lower()
                yield r, profile["pos"], {
                    "unlisted": r["tenant_id"] not in self._tenants(r["pull_id"]),
                    "off_roster": profile_id not in self._allowed["profile"],
                }
        allowed_users = {
            link["user_id"] for link in self.eligible_accounts() if link["on_sheet"]
        }
        for r in self._chain_answers():
            for pos, record in enumerate(
                filter_objects(get_field(r["content"], "records"))
            ):
                key = as_integer(
                    record.get("id" if r["resource"] == "cycle" else "cycle_id")
                )
                if r["resource"] in ("sleep", "workout"):
                    key = fold(as_text(record.get("id"))) or None
                off_roster = r["user_id"] not in allowed_users
                yield r, pos, {
                    "no_key": key is None,
                    "off_roster": off_roster,
                    "failed": True,
                }

    def load_reconciliation(self) -> list[dict]:
        stored_keys = {(row["response_id"], row["pos"]) for row in self.raw_origins()}
        groups = defaultdict(list)
        for r, pos, reasons in self._reasons():
            conditions = {
                "stored": (r["response_id"], pos) in stored_keys,
                **reasons,
                "repeat": True,
            }
            outcome = next(name for name, applies in conditions.items() if applies)
            groups[r["pull_id"], r["resource"], outcome].append(r["response_id"])
        columns = ("pull_id", "resource", "outcome", "n_records", "n_responses")
        return [
            dict(zip(columns, (*key, len(ids), len(set(ids)))))
            for key, ids in groups.items()
        ]

    def wearable_dry_run(self) -> list[dict]:
        return [
            {
                "pull_id": u["pull_id"],
                "user_id": u["user_id"],
                "failed": u["failed"],
                **{
                    name: None if u["failed"] else n
                    for name, n in self._counts(u["rows"]).items()
                },
            }
            for u in self._synced_users()
        ]

    def wearable_run_audit(self) -> list[dict]:
        users_by_pull, runs = defaultdict(list), []
        for user in self._synced_users():
            users_by_pull[user["pull_id"]].append(user)
        for pull_id, users in users_by_pull.items():
            end, stored_users = min(r["fetched_at"] for r in self.pulls[pull_id]), [
                u for u in users if u["stored"]
            ]
            runs.append(
                {
                    "pull_id": pull_id,
                    "lookback_days": 14,
                    "window_start": end - timedelta(days=14),
                    "window_end": end,
                    "ok": stored_users == users,
                    "n_users": len(users),
                    "n_failed": len(users) - len(stored_users),
                    **self._counts([r for u in stored_users for r in u["rows"]]),
                }
            )
        return runs

    def nightly_refresh(self) -> list[dict]:
        steps = {
            "tracking": (self.tracking_stats_ingest(), set(self.pulls)),
            "strength": (
                self.strength_sets_ingest(),
                {p for p in self.pulls if self._chunks_ok("summaries", p)},
            ),
            "profiles": (
                self.profiles_ingest(),
                {p for p in self.pulls if self._tenants(p)},
            ),
            "wearable": (
                self.wearable_ingest(),
                {run["pull_id"] for run in self.wearable_run_audit() if run["ok"]},
            ),
            "load_index": (
                [row for row in self.load_index_upload() if row["activity_id"]],
                {run["pull_id"] for run in self.load_index_runs()},
            ),
        }
        return [
            {
                "pull_id": p,
                "step": step,
                "ok": p in ok_pulls,
                "rows_written": sum(row["pull_id"] == p for row in rows),
                "pull_ok": all(
                    p in step_ok_pulls for _, step_ok_pulls in steps.values()
                ),
            }
            for step, (rows, ok_pulls) in steps.items()
            for p in self.pulls
        ]

    def nightly_run_summary(self) -> list[dict]:
        step_results = self.nightly_refresh()
        users = self.wearable_dry_run()
        tenants, rows = self.profile_snapshot_export(), []
        for pull_id in self.pulls:
            pull_users, pull_tenants, steps = (
                [row for row in table if row["pull_id"] == pull_id]
                for table in (users, tenants, step_results)
            )
            steps[3] |= {
                "ok": pull_users and not any(u["failed"] for u in pull_users),
                "rows_written": 0,
            }
            steps_run = steps[
                : next((n + 1 for n, step in enumerate(steps) if not step["ok"]), 5)
            ]
            start, end = self._window(pull_id).values()
            snapshot_counts = (
                len(pull_tenants),
                sum(tenant["n_profiles"] or 0 for tenant in pull_tenants),
            )
            n_records = sum(
                user[f"n_{resource}"] or 0
                for user in pull_users
                for resource in PAGED_RESOURCES
            )
            rows.append(
                {
                    "pull_id": pull_id,
                    **dict.fromkeys(("strength_start", "load_index_start"), start),
                    **dict.fromkeys(("strength_end", "load_index_end"), end),
                    "wearable_lookback_days": 14,
                    "steps_run": ",".join(step["step"] for step in steps_run),
                    "failed_step": (
                        None if steps_run[-1]["ok"] else steps_run[-1]["step"]
                    ),
                    "rows_written": sum(step["rows_written"] for step in steps_run),
                    "snapshot_tenants": (
                        snapshot_counts[0] if len(steps_run) > 2 else None
                    ),
                    "snapshot_profiles": (
                        snapshot_counts[1] if len(steps_run) > 2 else None
                    ),
                    "wearable_records": n_records if len(steps_run) > 3 else None,
                }
            )
        return rows

    def in_load_order(self, rows: Iterable[dict]) -> list[dict]:
        """Sort rows by pull date and pull ID, then by page, response ID and position."""
        pages = {
            response["response_id"]: response["page"] for response in self.responses
        }

        def sort_key(row: dict) -> tuple:
            response_order = (
                (pages[row["response_id"]], row["response_id"], row["pos"])
                if "pos" in row
                else ()
            )
            return (
                self._window(row["pull_id"])["end_date"],
                row["pull_id"],
                response_order,
            )

        return sorted(rows, key=sort_key)

    def export_upload_handoff(self) -> list[dict]:
        uploaded = [
            *(
                {
                    **row,
                    "key": (
                        "stats",
                        row["activity_id"],
                        row["athlete_id"] or jersey_tag(row),
                    ),
                    "value": row["total_player_load"],
                }
                for row in self.listed_stats()
            ),
            *(
                {
                    **row,
                    "key": (
                        "set",
                        row["reference"],
                        as_text(record.get("athleteReference")) or "",
                    ),
                    "value": as_double(record.get("barWeight")),
                    "n_keys": len(record),
                }
                for row, record in self.strength_records("summaries")
                if record.get("reference") != 0
            ),
            *(
                {
                    **row,
                    "key": ("load_index", row["activity_id"], ""),
                    "value": row["load_index_local"],
                }
                for row in self.load_index_upload()
            ),
        ]
        versions, rows = Counter(), []
        for row in self.in_load_order(row for row in uploaded if row["key"][1]):
            versions[row["key"]] += 1
            values = {name: row.get(name) for name in ("pull_id", "value", "n_keys")}
            key = dict(zip(("kind", "record_key", "athlete"), row["key"]))
            rows.append({**key, "version": versions[row["key"]], **values})
        return rows

    def crosswalk_import(self) -> list[dict]:
        id_columns = ("tracking_id", "profile_id", "wearable_user_id")
        existing = self._table("athlete_identity")
        links = self._table("account_links")
        candidates = {}

        def get_vendor_ids(row: dict) -> set[tuple]:
            return {
                (name, row[name].strip(" ").lower())
                for name in id_columns
                if fold(row[name])
            }

        for entry in self.roster_sheet_entries():
            label = str(entry["strength_id"])
            user_ids = (
                k["user_id"] for k in links if (k["state_label"] or "").strip() == label
            )
            candidates[entry["strength_id"]] = entry | {
                "display_name": f"{entry['first_name']} {entry['last_name']}".strip(),
                "wearable_user_id": min(user_ids, default=None),
            }
        assigned_ids = set().union(*map(get_vendor_ids, existing))
        id_counts = Counter(
            id_
            for candidate in candidates.values()
            for id_ in get_vendor_ids(candidate)
        )
        rows = {row["internal_key"]: row | {"action": "kept"} for row in existing}
        for strength_id, candidate in candidates.items():
            key = min(
                (
                    r["internal_key"]
                    for r in existing
                    if r["strength_id"] == strength_id
                ),
                default=None,
            )
            if key is None:
                if (key := f"SHEET-{strength_id}") in rows or get_vendor_ids(
                    candidate
                ) & assigned_ids:
                    continue
                rows[key] = defaultdict(
                    lambda: None, internal_key=key, strength_id=strength_id
                )
            conflicts = {
                name
                for name, id_ in get_vendor_ids(candidate)
                if (name, id_) in assigned_ids or id_counts[name, id_] > 1
            }
            fillable_columns = [
                name for name in ("display_name", *id_columns) if name not in conflicts
            ]
            updates = {
                name: candidate[name]
                for name in fillable_columns
                if fold(candidate[name]) and not fold(rows[key][name])
            }
            action = (
                "inserted"
                if not rows[key]["action"]
                else "filled" if updates else "kept"
            )
            rows[key].update(updates, action=action)
        columns = (
            "internal_key",
            "display_name",
            "strength_id",
            *id_columns,
            "management_id",
            "action",
        )
        return select_columns(rows.values(), *columns)

    def tables_after_pulls(self) -> dict[str, list[dict]]:
        """Return the input tables of the athlete-day mart after loading every pull."""
        tables = {name: self._table(name) for name in MART_INPUTS}
        bodies = {
            response["response_id"]: response["content"] for response in self.responses
        }
        lineage = {
            (r["pull_id"], r["reference"]): r
            for r, _ in self.strength_records("summaries")
        }
        new_rows = {
            "stats_raw": [
                row | {"stats_payload": json.dumps(row["stats_payload"])}
                for row in self.listed_stats()
                if row["activity_id"]
            ],
            "strength_sets": [
                lineage[row["pull_id"], row["set_reference"]]
                | row
                | {"raw": None, "targets": None}
                for row in self.strength_sets_ingest()
            ],
            "wearable_raw": [
                row
                | {
                    "payload": json.dumps(
                        filter_objects(bodies[row["response_id"]]["records"])[
                            row["pos"]
                        ]
                    )
                }
                for row in self.wearable_ingest()
            ],
        }
        for name, rows in new_rows.items():
            tables[name] += [
                row | {"ingest_id": 10**15 + n, "etl_ingested_at": datetime(2100, 1, 1)}
                for n, row in enumerate(self.in_load_order(rows))
            ]
        latest = {}
        for jump in self.in_load_order(self.jump_detail_export()):
            key = (as_uuid(jump["activity_id"]), jump["athlete_id"].strip(" ").lower())
            if latest.get(key, [None])[0] != jump["pull_id"]:
                latest[key] = (jump["pull_id"], set())
            event_time = epoch_to_date(jump["start_time"]) and datetime.fromtimestamp(
                jump["start_time"], UTC
            )
            latest[key][1].add(
                (*key, event_time, jump["jump_attribute"], jump["jump_height"])
            )
        columns = (
            "activity_id",
            "athlete_id",
            "event_time",
            "jump_attribute",
            "jump_height",
        )
        tables["jump_events"] = [
            *(
                e
                for e in tables["jump_events"]
                if tuple(e[n].strip(" ").lower() for n in columns[:2]) not in latest
            ),
            *(
                dict(zip(columns, jump))
                for _, jumps in latest.values()
                for jump in jumps
                if jump[0]
            ),
        ]
        return tables

    def _first_blocks(self) -> Iterator[tuple[dict, dict, dict | None]]:
        for r in self._answers("sensor"):
            block = next(iter(filter_objects(as_list(r["content"])[:1])), None)
            metadata = {
                name: as_text(get_field(block, name))
                for name in ("stream_type", "device_id")
            }
            yield r, {
                **select_columns([r], "response_id", "activity_id", "athlete_id")[0],
                **metadata,
            }, block

    def sensor_samples_ingest(self) -> list[dict]:
        return [
            {
                "pull_id": r["pull_id"],
                **stream,
                "sample_no": n,
                "ts": as_integer(sample.get("ts")),
                "cs": as_integer(sample.get("cs"), 32),
                "lon": as_double(sample.get("long")),
                **{
                    name: as_double(sample.get(name))
                    for name in "lat o v a hr pl mp sl x y".split()
                },
            }
            for r, stream, block in self._first_blocks()
            for n, sample in enumerate(as_list(get_field(block, "data")))
            if isinstance(sample, dict)
        ]

    def sensor_stream_profile(self) -> list[dict]:
        rows = []
        for r, stream, block in self._first_blocks():
            samples = as_list(get_field(block, "data"))
            has_block = block is not None
            rows.append(
                {
                    **stream,
                    "outcome": (
                        "ok" if has_block else "empty" if r["good"] else "failed"
                    ),
                    "n_samples": len(samples) if has_block else None,
                    "sample_columns": (
                        ",".join(sorted(*filter_objects(samples[:1]) or [[]]))
                        if has_block
                        else None
                    ),
                }
            )
        return rows
