"""Random datasets drawn from small value pools so that every edge case occurs.

All names, records and malformed lines here are synthetic test data.
"""

import random
from datetime import date

from peerlake.functions.clock import DAY_US, HOUR_US
from peerlake.schema import ALL_TABLES, RECORD_TABLES, WRITE_REQUESTS
from tests.row_by_row import format_record

PEERS = ["ann", "Ann", "bo ", "", 'c,"d"', "é🦉", "\uffeex", "#hub\\", "two\r\nlines"]
NAMES = [*PEERS[:4] * 4, *PEERS, "stranger", None]
DAYS = [date(2024, 11, 28), date(2024, 11, 29)] * 4 + [
    date(2024, 2, 29),
    date(2024, 9, 15),
    date(2024, 11, 26),
    date(2024, 12, 1),
    None,
]
TIMES = [hour * HOUR_US for hour in range(24)] + [None, None, 1_500_000, -1, DAY_US]
STATUSES = ["Start", "Success"] * 5 + ["Failure"] * 3 + [None, "success", ""]
DIRECTIONS = [1, 2] * 8 + [None, None, 0, 3]
AMOUNTS = [None, -5, 0, 100, 158, 159, 159, 200, 200, 201]
TASKS = [
    ("C1_ByteKit", None, 200),
    ("C2_TextSlicer", "C1_ByteKit", 200),
    ("C3_RingBuffer", "C2_TextSlicer", 100),
    ("A🦉_", "C3_RingBuffer", None),
    ("DO\n_x", None, 0),
    ("SQL1_Lost", "SQL0_Gone", -5),
    ("CPP1_Loop", "CPP2_Loop", 200),
    ("CPP2_Loop", "CPP1_Loop", 200),
    ("C10_Behind", "CPP2_Loop", 200),
    ("c1_Self", "c1_Self", 200),
    ("CPP3_Blank", "", 200),
]
TITLES = [task[0] for task in TASKS[:3] * 6 + TASKS] + [
    "SQL0_Gone",
    "C9_Unlisted",
    None,
]
LAST_CHECK = 150


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(name: str, num_rows: int, *value_pools) -> list[tuple]:
        rows = [
            (2**33 + 3 * index, *map(pick, value_pools)) for index in range(num_rows)
        ]
        rows += rng.choices(rows, k=num_rows // 8) if ALL_TABLES[name].resent else []
        return rng.sample(rows, len(rows))

    # Some events reference checks that exist only after the write requests are applied.
    check_ids = [None, *range(1, LAST_CHECK + 12)]
    birthdays = [date(2000, 11, 28), date(2001, 11, 29), date(2000, 2, 29), None]
    tables = {
        "peers": [(name, pick(birthdays)) for name in PEERS],
        "tasks": TASKS,
        "checks": [
            (n, pick(NAMES), pick(TITLES), pick(DAYS)) for n in range(1, LAST_CHECK + 1)
        ],
        "reviews": generate_rows("reviews", 600, check_ids, NAMES, STATUSES, TIMES),
        "auto_tests": generate_rows(
            "auto_tests", 150, check_ids, STATUSES, TIMES[:4] + TIMES[-5:]
        ),
        "points_ledger": generate_rows(
            "points_ledger", 60, NAMES, NAMES, [None, -2, 0, 1, 3]
        ),
        "friends": generate_rows("friends", 30, NAMES, NAMES),
        "recommendations": generate_rows("recommendations", 40, NAMES, NAMES),
        "xp_awards": generate_rows("xp_awards", 170, check_ids, AMOUNTS),
        "door_events": generate_rows(
            "door_events", 400, NAMES, DAYS, TIMES, DIRECTIONS
        ),
    }
    tables["reviews"] += [(row[0] + 1, *row[1:]) for row in tables["reviews"][:10]]
    return tables | {
        "write_requests": _generate_write_requests(rng),
        "import_lines": _generate_import_lines(rng, tables),
    }


def _generate_write_requests(rng: random.Random) -> list[dict]:
    pick = rng.choice
    weights = {
        "review": 60,
        "auto_test": 25,
        "award": 25,
        "door": 20,
        "friend": 3,
        "recommend": 3,
        "register": 3,
        "delete_check": 6,
        "delete_peer": 1,
        "delete_task": 0.4,
        "ping": 0.5,
        None: 0.5,
    }
    days = [*DAYS[-7:], *[date(2024, 12, 2)] * 4]
    requests = []
    for index, kind in enumerate(
        rng.choices(list(weights), list(weights.values()), k=1200)
    ):
        recent_check_ids = range(
            LAST_CHECK - 20 + index // 14, LAST_CHECK + 6 + index // 10
        )
        values = [
            2**34 + 7 * index,
            kind,
            pick(days),
            pick(NAMES[:2] * 12 + NAMES),
            pick(NAMES[1:3] * 12 + NAMES),
            pick(TITLES[-14:] if kind == "delete_task" else TITLES),
            pick(STATUSES),
            pick(TIMES[:6] * 6 + TIMES),
            pick(DIRECTIONS),
            pick([None, 5, *recent_check_ids]),
            pick(AMOUNTS),
            pick(DAYS),
        ]
        requests.append(dict(zip(WRITE_REQUESTS.columns, values, strict=True)))
    requests += rng.choices(requests, k=40)
    return rng.sample(requests, len(requests))


def _generate_import_lines(rng: random.Random, tables: dict[str, list]) -> list[tuple]:
    """Generate lines for four files per table (the last partly corrupt) and a few edge cases."""
    corruptions = [
        lambda text: None,
        lambda text: "",
        lambda text: text + '"',
        lambda text: " " + text,
        lambda text: text + ",;|\t",
        lambda text: text.replace("-11-", "-13-"),
    ]
    lines = [
        ("lone_header.csv", 1, "peers", ",", "nickname,birthday"),
        ("lockers.csv", 1, "lockers", ",", "id"),
        ("lockers.csv", 2, "lockers", ",", "1"),
        ("colons.csv", 2, "peers", ":", "zed:2000-01-01"),
        ("Newcomers.csv", 2, "peers", ";", '"zed";2000-01-01'),
        ("newcomers.csv", 2, "peers", ";", "zed;1999-01-01"),
        ("newcomers.csv", 3, "peers", ";", "yu;"),
        ("padded.csv", 2, "checks", "|", "007|ann|C1_ByteKit|"),
    ]
    for table, spec in RECORD_TABLES.items():
        for file_index, delimiter in enumerate(rng.sample(",;|\t", 4)):
            rows = rng.sample(tables[table], min(len(tables[table]) - 2, 70))
            texts = [
                format_record(dict(zip(spec.columns, row)), delimiter) for row in rows
            ]
            if file_index == 3:
                texts = [
                    rng.choice(corruptions)(t) if rng.random() < 0.5 else t
                    for t in texts
                ]
            for line_no, text in enumerate(['any "header', *texts], start=1):
                lines.append(
                    (f"{table}_{file_index}.csv", line_no, table, delimiter, text)
                )
    return rng.sample(lines, len(lines))
