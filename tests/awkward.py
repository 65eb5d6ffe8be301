"""A small synthetic snapshot of edge cases: nulls, ties, duplicates, boundary values and unusual strings."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from forgepulse.functions import hours
from tests.support import make_event

EVENT_TYPES = (
    ["WatchEvent"] * 8
    + ["PushEvent"] * 3
    + ["PullRequestEvent"] * 3
    + ["ForkEvent"] * 3
)
EVENT_TYPES += ["IssuesEvent", "watchevent", "WatchEvent ", "", "x' OR '1'='1", None]
# The last two names sort in opposite orders by code point and by UTF-16 code unit.
REPO_NAMES = [
    "a/b",
    "A/b",
    "a/b ",
    "/rootless",
    "slashless",
    "",
    "x/y/z",
    "<&\"'>/q",
    "café/x",
    "café/x",
]
REPO_NAMES += [None, "o/～", "o/\U0001f680"]
PAYLOADS = [
    None,
    "{}",
    "[1]",
    '[{"action": "listed"}]',
    "null",
    '{"action": "started"}',
    ' {"action": "opened", "number": 3, "Action": true} ',
    '{"action": 7, "number": "3"}',
    '{"action": {"action": "inner"}, "number": null}',
    '{"a.b": 1.5, "a": {"b": 1e3, "c": {"d": {"e": {"f": [{"unseen": 1}]}}}}}',
    '{"\\u0061ction": "closed", "pull_request": {"merged": true, "additions": 3, "deletions": "4"}}',
    '{"action": "closed", "pull_request": {"merged": "true", "additions": 1.5}}',
    '{"action": "closed", "number": 3, "pull_request": {"merged": true}}',
    '{"ref": "main", "commits": [{"sha": "a", "message": "é"}, {"sha": "a"}, {"sha": 1}, "b", null, [{"sha": "c"}]]}',
    '{"ref": 1, "commits": [{"sha": "a", "message": 2}, {"sha": "A"}]}',
    '{"commits": {"sha": "d"}}',
    '{"action": "cut',
    '{"action": "trailing"} text',
    "{'action': 'quoted'}",
]
BAD_LINES = ["", " \t ", "null", "[]", '[{"id": "1"}]']
BAD_LINES += ['{"id": "1"} x', '{"id": "1"}{"id": "2"}', '{"id": "1"', "<html>"]
EDGE_CASE_IDS = [
    "",
    "12a",
    "-4",
    " 5",
    1.5,
    True,
    "9223372036854775808",
    "٣",
    None,
    "9223372036854775807",
    "007",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30T10:00:00Z",
    "2025-03-31T24:00:00Z",
    "2025-03-31 09:00:00Z",
    "2025-03-31T09:00:00",
    "",
    17,
    None,
]
EDGE_CASE_TIMESTAMPS += [
    "2025-04-01T07:59:59.9999+08:00",
    "2025-03-31T19:00:00-05:00",
    "2025-03-09T02:30:00.5Z",
]
DAYS = [
    date(2025, 1, 5),
    date(2025, 2, 9),
    date(2025, 2, 10),
    date(2025, 2, 26),
    date(2025, 2, 28),
]
DAYS += [
    date(2025, 3, day) for day in (1, 9, 10, 11, 12, 16, 17, 18, 24, 25, 26, 27, 28)
]
SECONDS = [
    0,
    0,
    599,
    600,
    900,
    901,
    1800,
    3600,
    5401,
    9000,
    9 * 3600 - 1,
    9 * 3600,
    84600,
    86399,
]


def generate_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "activity_events": _events(rng),
        "landed_events": _generate_landed_events(rng),
        "archive_lines": _generate_archive_lines(rng),
        "watch_counts": [
            (name, rng.randint(1, 3))
            for name in [*REPO_NAMES[::2], *"pqrstuvw"]
            if name is not None
        ],
        "watch_batches": [
            (f"2025-01-05-{hour}.parquet", rng.choice(REPO_NAMES), rng.randint(1, 2))
            for hour in (0, 2, 9, 10, 11, 23)
            for _ in range(9)
        ],
        "dashboard_requests": [
            (
                n,
                rng.choice(DAYS),
                *rng.choices([*DAYS, None, None], k=2),
                rng.choice([*EVENT_TYPES, *[None] * 9]),
            )
            for n in range(40)
        ],
        "redelivered_lines": [
            (*row, rng.choice([None, *rng.sample(range(0, 850, 3), 9)]))
            for row in _generate_archive_lines(rng)
            if row[1] != "2025-03-31-0.json.gz"
            and (row[1] != "2025-03-31-10.json.gz" or "Watch" not in row[2])
        ],
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _generate_flat_event(rng: Random) -> dict:
    actor_id = rng.choice([0, *rng.sample(range(-3, 30), 2)])
    repo_id = rng.randrange(-2, 24)
    login = (
        f"helper{actor_id}[bot]"
        if actor_id % 7 == 3 and rng.random() < 0.3
        else f"{rng.choice('uU')}{actor_id}"
    )
    created_at = datetime.fromordinal(rng.choice(DAYS).toordinal()) + timedelta(
        seconds=rng.choice(SECONDS)
    )
    repo_name = REPO_NAMES[
        (repo_id + (repo_id % 2) * rng.choice([0, 0, 0, 1])) % len(REPO_NAMES)
    ]
    row = make_event(
        rng.randrange(1500),
        rng.choice(EVENT_TYPES),
        actor_id,
        repo_id,
        created_at,
        actor_login=login,
        repo_name=repo_name,
    )
    return {column: _maybe_null(rng, value) for column, value in row.items()}


def _events(rng: Random) -> list[dict]:
    rows = [_generate_flat_event(rng) for _ in range(1200)]
    start = datetime(2025, 3, 12)
    for actor_id in range(100, 108):
        delay = timedelta(seconds=rng.choice([0, 900, 1800, 1801, 5000]))
        rows += [
            make_event(None, "WatchEvent", actor_id, repo_id, start + delay)
            for repo_id in rng.sample(range(100, 105), 4)
        ]
        rows += [
            make_event(None, "PushEvent", actor_id, repo_id, None)
            for repo_id in (actor_id, actor_id + 1)
            if actor_id != 104
        ]
    return rows + rng.choices(rows, k=300)


def _generate_landed_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(400):
        delivery_hour = datetime(2025, 3, 28) + timedelta(
            hours=rng.choice([0, 1, 9, 10, 13, 23, 24, 26, 37])
        )
        delay = timedelta(hours=rng.choice([-1, 0, 0, 0, 0, 1, 2, 3, 30, 454]))
        created_at = (
            delivery_hour
            - delay
            + timedelta(milliseconds=rng.choice([0, 999, 1000, 3_599_999]))
        )
        flat_event = _generate_flat_event(rng)
        row = {
            "id": rng.randrange(1400, 1650),
            "type": flat_event["event_type"],
            "actor": {"id": flat_event["actor_id"], "login": flat_event["actor_login"]},
            "repo": {"id": flat_event["repo_id"], "name": flat_event["repo_name"]},
            "payload": rng.choice(PAYLOADS),
            "public": rng.random() < 0.9,
            "created_at": created_at,
            "org": rng.choice(
                [None, {"id": 1, "login": "org"}, {"id": 2, "login": None}]
            ),
        }
        row = {column: _maybe_null(rng, value) for column, value in row.items()}
        rows.append(
            {**row, "file_name": hours.hour_key(delivery_hour) + hours.LANDED_SUFFIX}
        )
    return rows + rng.choices(rows, k=40)


def _generate_archive_lines(rng: Random) -> list[tuple]:
    def make_line(**overrides: object) -> str:
        fields = {
            "id": rng.choice([int, str])(rng.randrange(1450, 1800)),
            "type": rng.choice(EVENT_TYPES),
            "actor": rng.choice(
                [{"id": 5, "login": "u\n5", "url": "u"}, {"id": None}, None]
            ),
            "repo": {"name": rng.choice(REPO_NAMES), "id": 3, "extra": {"deeper": 1}},
            "payload": rng.choice([{"action": "started"}, {"action": None}, {}, None]),
            "public": True,
            "created_at": f"2025-03-31T09:00:0{rng.randrange(3)}Z",
            "org": rng.choice([{"id": 1, "login": "org"}, None]),
            "ID": [1.5],
        }
        sampled_fields = dict(
            rng.sample(sorted(fields.items(), key=lambda item: item[0]), 8)
        )
        return json.dumps(
            {**sampled_fields, **overrides}, ensure_ascii=rng.random() < 0.5
        )

    edge_case_lines = [
        *BAD_LINES,
        *[make_line(id=value) for value in EDGE_CASE_IDS],
        *[make_line(created_at=value) for value in EDGE_CASE_TIMESTAMPS],
    ]
    hour_line_pairs = [(rng.choice([0, 2, 9, 10]), make_line()) for _ in range(200)]
    hour_line_pairs += [(rng.choice([9, 23]), line) for line in edge_case_lines * 2] + [
        (5, " "),
        (6, "[]"),
    ]
    rng.shuffle(hour_line_pairs)
    return [
        (3 * index, f"2025-03-31-{hour}.json.gz", line)
        for index, (hour, line) in enumerate(hour_line_pairs)
    ]
