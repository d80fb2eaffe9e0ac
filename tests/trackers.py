"""Small issue tracker datasets for tests. All names, text and malformed values are synthetic."""

import random
from datetime import datetime, timedelta

from slipcast.sources.schemas import (
    COMPONENT,
    EPIC,
    ISSUE,
    ISSUE_UPDATE,
    LINK,
    PROJECT,
    SPRINT,
    VERSION,
    WORKLOG,
    WORKLOG_ENTRY,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "\\N",
    "\\n",
    "\\\\,",
    "NULL",
    "#hash",
    "tab\there",
    "one\ntwo\r\nthree\rfour",
    "\b\f\v\x00\x85 ",
    "﻿mark",
    "日本語 🚀",
    "🚀" * 255,
    "x" * 256,
]
EDGE_CASE_DURATIONS = [
    *("1h", "1w 2d 3h 4m 5s", "1H30M", "  2d ", "5m 5m", "0m", "999999999w"),
    *(
        None,
        "",
        "  ",
        "1.5h",
        "2 h",
        "90",
        "-30m",
        "1h\n",
        "\t",
        "1234567890s",
        "١h",
        "1ſ",
    ),
]
CATEGORIES = [
    None,
    "",
    "High",
    "high",
    "High ",
    "High\n",
    "High_4",
    "P1.urgent",
    "Média",
    "Média",
    "～",
    "🚀",
]


def make_records(columns, rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def worked_example_tables():
    """Return a dataset of eleven issues, small enough to calculate the feature table by hand."""
    links = [
        (100, 1),
        (100, 2),
        (101, 2),
        (100, 3),
        (101, 4),
        (102, 5),
        (100, 6),
        (100, 7),
        (103, 9),
        (103, 10),
    ]
    links += [(101, 10), (101, 11), (100, 1)]
    return {
        PROJECT: make_records(
            "cod_project key",
            [(0, "NONE"), (1, "APP"), (2, "APPX"), (3, "OPS"), (4, None)],
        ),
        SPRINT: make_records(
            "cod_sprint name",
            [
                (10, "APP Sprint 1"),
                (11, "APPX Sprint 1"),
                (12, "OPS Sprint 1"),
                (13, "app backlog"),
                (14, None),
            ],
        ),
        VERSION: make_records(
            "cod_version cod_project", [(100, 1), (101, 1), (102, 3), (103, None)]
        ),
        LINK: make_records(
            "cod_version_issue cod_version cod_issue",
            [(n, *link) for n, link in enumerate(links, 1)],
        ),
        ISSUE: make_records(
            "cod_issue time_original_estimate timespent priority issuetype cod_epic cod_sprint",
            [
                (1, 3600, 7200, "High", "Bug", 7, 10),
                (2, 1800, None, None, "Story", 7, 10),
                (3, 600, 300, "Low", "Story", None, 11),
                (4, None, 900, "High", "Task", 8, 12),
                (5, 1200, 1200, "Low", "Bug", 7, 12),
                (6, 500, 900, "Blocker", "Bug", 9, 13),
                (7, 100, 100, "Lowest", "Bug", 7, None),
                (8, 100, 100, "High", "Bug", 7, 10),
                (9, 100, 100, "High", "Bug", 7, 10),
                (10, 2400, 600, "High", "Story", None, 10),
                (11, 900, 300, "Low", "Task", 7, 10),
            ],
        ),
    }


def edge_case_tables(seed=7):
    """Generate random tables with nulls, dangling and negative IDs, ties, cycles and hot keys (a third of the rows)."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_foreign_key(n):
        return 1 if rng.random() < 1 / 3 else choice([None, n + 50, *range(-2, n)])

    def random_timestamp():
        return choice(
            [
                None,
                *[
                    datetime(2024, 3, 10, 2, 30, 0, 123456) + timedelta(hours=263 * n)
                    for n in range(9)
                ],
            ]
        )

    def random_flag():
        return choice([None, True, False])

    def make_issue(cod_issue):
        return {
            "cod_issue": cod_issue,
            "time_original_estimate": choice(
                [None, 0, -60, 600, 1800, 1800, 3600, 7200, 2**33]
            ),
            "timespent": choice([None, 0, -300, 600, 1800, 2400, 3600, 7200, 2**33]),
            **{
                name: choice(EDGE_CASE_TEXTS) for name in ("key", "assignee", "summary")
            },
            **{
                name: choice(CATEGORIES) for name in ("status", "priority", "issuetype")
            },
            **{
                name: random_timestamp()
                for name in ("resolution_date", "updated", "created")
            },
            "flagged": random_flag(),
            "cod_worklog": random_foreign_key(150),
            "cod_epic": random_foreign_key(60),
            "cod_sprint": random_foreign_key(20),
            "cod_parent": choice([None, random_foreign_key(400)]),
        }

    def make_update(cod_update):
        received = datetime(2025, 1, 1) + timedelta(hours=rng.randrange(100))
        cod_issue = 1 if rng.random() < 1 / 3 else rng.randrange(-2, 420)
        return {
            "cod_update": cod_update,
            "received": received,
            "deleted": random_flag(),
            **make_issue(cod_issue),
        }

    project_keys = ["APPX", "APP", "A_P", "A.P", "%", "APP", None, "ç", "OPS", "unused"]
    sprint_names = [
        None,
        "",
        "app 1",
        "AXP",
        "APP 2",
        "APPX OPS",
        "A_P A_P",
        "A.P",
        "50%",
        "açaí",
        "DEVOPS",
    ]
    updates = [make_update(n) for n in range(300)]
    return {
        PROJECT: make_records("cod_project key", enumerate(project_keys, -2)),
        COMPONENT: make_records("cod_component name", enumerate(EDGE_CASE_TEXTS)),
        SPRINT: make_records(
            "cod_sprint name",
            [
                (n, "APP board" if n == 1 else sprint_names[n % 11])
                for n in range(-2, 20)
            ],
        ),
        VERSION: make_records(
            "cod_version name released overdue release_date cod_project",
            [
                (
                    n,
                    choice(EDGE_CASE_TEXTS),
                    random_flag(),
                    random_flag(),
                    random_timestamp(),
                    random_foreign_key(8),
                )
                for n in range(-2, 40)
            ],
        ),
        EPIC: make_records(
            "cod_epic name", [(n, choice(EDGE_CASE_TEXTS)) for n in range(-2, 60)]
        ),
        ISSUE: [make_issue(n) for n in range(-2, 400)],
        LINK: make_records(
            "cod_version_issue cod_version cod_issue",
            [
                (n, random_foreign_key(40), choice([None, *range(-2, 420)]))
                for n in rng.sample(range(5000), 600)
            ],
        ),
        WORKLOG: make_records(
            "cod_worklog total", [(n, choice([None, 0, 3])) for n in range(-2, 150)]
        ),
        WORKLOG_ENTRY: make_records(
            "cod_worklog_entry created time_spent cod_worklog",
            [
                (
                    n,
                    random_timestamp(),
                    choice(EDGE_CASE_DURATIONS),
                    random_foreign_key(150),
                )
                for n in range(3300)
            ],
        ),
        ISSUE_UPDATE: rng.sample(updates + updates[:40], 340),
    }
