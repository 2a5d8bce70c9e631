"""Generate small tables dense with edge cases: ties, duplicates, nulls, hot keys and boundary values.

All names, statements and corrupted values are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from trailkeeper import layouts

# Timestamps cluster just before boundaries that affect the jobs: midnight and a daylight-saving gap.
BASE_TIMESTAMPS = [
    datetime(2025, 10, 1, 23, 50),
    datetime(2025, 10, 5, 1, 50),
    datetime(2025, 10, 20, 23, 50),
    datetime(2025, 10, 21, 23, 50),
    datetime(2025, 10, 25, 9),
]
REPLICA_END = datetime(2025, 10, 21, 0, 20)

ACCOUNTS = ["POOL", "POOL", "POOL", "ANA", "ana", "BO", "db-1", "", None]
HOSTS = [
    "db-1",
    "DB-1",
    "db-1",
    "ws-É",
    "ws-é",
    "\u212aiosk",
    "kiosk",
    "h" * 50,
    "h" * 51,
    None,
]
USERS = ["ana", "ANA", "aná", "ana ", "\U0001f642" * 50, "\uff5e", "", None]
ACTIONS = ["LOGON"] * 5 + [
    "SELECT",
    "INSERT",
    "DELETE",
    "COMMIT",
    "ROLLBACK",
    "LOGOFF",
    "Logon",
    None,
]
STATEMENTS = [
    None,
    "",
    "\0",
    "COMMIT",
    "UNLOCK \t TABLES\0",
    "unlock  x UNLOCK\x85 y UNLOCK\xa0\ufeff z UNLOCK\0 ",
    "select 'it''s', 12 , 3 from PAYROLL.x where a in (1,2, '9') and b = ' 99999999",
    '\U0001f642 \u0130 Drop Table t; drop  table u; unloc\u212a "q" \\ \r\n',
    "\U0001f642" * 3993 + "UNLOCK  payroll. 9999",
]
REQUESTED_TIMES = [
    "2025-02-29 10:00:00",
    "2025-10-05 24:00:00",
    "2025-10-05 02:00:60",
    "2025-10-05 02:00:00\n",
    "2025-10-05 02:00:00.",
    "2025-10-05 02:00:00.0000019",
    "2025-10-05 02:00:00.1234567891",
    "2025-10-05T02:00:00",
    "10/5/2025 0:00:00 AM",
    "10/5/2025 13:00:00 PM",
    "10/5/2025 2:00:00 am",
    "13/5/2025 2:00:00 AM",
    "12/12/2025 12:12:12.5 PM",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1, size: int = 700) -> dict[str, list[dict]]:
    rng = Random(seed)
    trail = _with_duplicates(
        rng,
        [
            _random_event(rng) | rng.choice(_random_event_overrides(rng))
            for _ in range(size)
        ],
    )
    replica_events = [
        row for row in trail if (row["event_timestamp"] or REPLICA_END) <= REPLICA_END
    ]
    mysql_rows = [
        _to_mysql_row(rng, row, f"uuid-{n}")
        for n, row in enumerate(rng.sample(trail, size // 20))
    ]
    return {
        "unified_trail": trail,
        "unified_base": _generate_base_rows(rng, trail),
        "legacy_trail": _generate_legacy_rows(rng, trail),
        "wide_trail": _with_duplicates(
            rng,
            [_random_wide_record(rng) for _ in range(size // 2)]
            + _generate_short_lived_grants(),
        ),
        "mysql_replica": mysql_rows,
        "pg_replica": _generate_pg_replica_rows(rng, replica_events),
        "polled_rows": _with_duplicates(
            rng,
            [
                _random_polled_row(rng, poll_index)
                for poll_index in range(120)
                for _ in range(2)
            ],
        ),
        "replica_dump": [
            {"line_id": n, "line_text": _random_dump_line(rng)}
            for n in range(size // 3)
        ],
        "lookup_requests": [
            _random_lookup_request(rng, n, trail) for n in range(size // 3)
        ],
        "column_dictionary": [
            {
                "owner_name": owner,
                "table_name": table,
                "column_name": name,
                "column_position": None,
            }
            for owner, table in [
                ("A", "UNIFIED_AUDIT_TRAIL"),
                ("B", "UNIFIED_AUDIT_TRAIL"),
                ("B", "other"),
            ]
            for name in ["SESSIONID", "Scn", table]
        ],
        "app_users": [
            {"id": n * 7, "username": "ana", "email": "a@example.com"} for n in range(3)
        ],
        "new_users": [
            {
                "username": name,
                "email": email,
                "created_at": rng.choice([None, BASE_TIMESTAMPS[0]]),
            }
            for name in ["ana", "ana", "", None, "\U0001f642" * 255, "n" * 256]
            for email in [" a@example.com", None, "e" * 256]
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 12
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime | None:
    offset = timedelta(minutes=rng.choice([0, 5, 9, 10, 15, 20, 25, 30, 60, 90, 95]))
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1, 999, 1000]))
    return (
        None if rng.random() < 0.03 else rng.choice(BASE_TIMESTAMPS) + offset + jitter
    )


def _random_event(rng: Random) -> dict:
    timestamp = _random_timestamp(rng)
    return {
        "audit_type": rng.choice(["Standard", "Standard", "XS", None]),
        "sessionid": rng.choice(
            [7, 7, 7, None, 2**62, -3, *(rng.randrange(60) for _ in range(4))]
        ),
        "os_username": rng.choice(USERS),
        "userhost": rng.choice(HOSTS),
        "terminal": rng.choice(["pts/1", None]),
        "instance_id": rng.choice([1, 1, 2, None]),
        "dbid": rng.choice([5, 5, 5, rng.randrange(99), None]),
        "authentication_type": "DATABASE",
        "dbusername": rng.choice(ACCOUNTS),
        "client_program_name": rng.choice(["shell"] * 6 + ["p" * 255, "p" * 256, None]),
        "entry_id": rng.choice(
            [
                None,
                2**20 - 1,
                2**20 + 2,
                2**40,
                *(rng.randrange(-3, 30) for _ in range(9)),
            ]
        ),
        "statement_id": rng.choice([1, 2, None]),
        "event_timestamp": timestamp,
        "event_timestamp_utc": (
            timestamp if rng.random() < 0.8 else _random_timestamp(rng)
        ),
        "action_name": rng.choice(ACTIONS),
        "return_code": rng.choice([0, 0, 1017, 1017, 28000, None]),
        "os_process": "41",
        "transaction_id": rng.choice(["00", "", "0A", "0a", "B0", None]),
        "scn": rng.choice([None, rng.randrange(999)]),
        "object_schema": rng.choice(["LEDGER", "STOCK", None]),
    }


def _random_event_overrides(rng: Random) -> list[dict]:
    """Return candidate event overrides: no change, a failed logon, or an edge in an account-host chain."""
    failed_logon = {
        "action_name": "LOGON",
        "return_code": 1017,
        "userhost": rng.choice(HOSTS[:4]),
    }
    account_index = rng.randrange(60)
    account_host_edge = {
        "dbusername": f"U{account_index}",
        "userhost": f"WS-{account_index + rng.randrange(2)}",
        "return_code": 0,
    }
    return [
        {},
        {},
        {},
        failed_logon | {"dbusername": "POOL"},
        failed_logon,
        account_host_edge,
    ]


def _generate_base_rows(rng: Random, trail: list[dict]) -> list[dict]:
    events = rng.sample(trail, len(trail) // 3) + [
        _random_event(rng) for _ in range(30)
    ]
    return _with_duplicates(
        rng,
        [
            row | {"os_user": "ana", "sql_text": rng.choice(STATEMENTS)}
            for row in events
        ],
    )


def _generate_legacy_rows(rng: Random, trail: list[dict]) -> list[dict]:
    events = _with_duplicates(
        rng, rng.sample(trail, 120) + [_random_event(rng) for _ in range(120)]
    )
    return [
        row
        | {
            "username": row["dbusername"],
            "extended_timestamp": row["event_timestamp"],
            "entryid": row["entry_id"],
        }
        for row in events
    ]


def _random_wide_record(rng: Random) -> dict:
    role_index = rng.randrange(12)
    grant_fields = {
        "action_name": rng.choice(["GRANT"] * 8 + ["REVOKE", "Grant"]),
        "target_user": rng.choice([f"R{role_index}", f"R{role_index}", "ANA", None]),
        "role": rng.choice(
            [f"R{(role_index + 1) % 12}"] * 6 + [f"R{role_index}", None]
        ),
    }
    lock_statements = [
        "x account lock",
        "ACCOUNT LOCK",
        "ACCOUNT LOCK Account Unlock",
        "ACCOUNT  LOCK",
        "ACCOUNT LOC\u212a",
    ]
    lock_fields = {
        "target_user": rng.choice(ACCOUNTS),
        "sql_text": rng.choice(lock_statements),
    }
    return (
        _random_event(rng)
        | rng.choice([grant_fields, lock_fields])
        | {
            "return_code": rng.choice([0, 0, 0, 0, 1, None]),
            "unified_audit_policies": rng.choice(
                ["A", " A , B b,,A", "\tA,a", " , ", "", None]
            ),
            "current_user": rng.choice(ACCOUNTS),
        }
    )


def _generate_short_lived_grants() -> list[dict]:
    """Generate GRANT/REVOKE pairs with lifetimes of zero, exactly one day, and one day plus a microsecond."""
    lifetimes = [timedelta(), timedelta(days=1), timedelta(days=1, microseconds=1)]
    return [
        {
            "action_name": action,
            "event_timestamp_utc": timestamp,
            "target_user": "BO",
            "role": f"T{n}",
            "return_code": 0,
        }
        for n, lifetime in enumerate(lifetimes)
        for action, timestamp in [
            ("GRANT", BASE_TIMESTAMPS[1]),
            ("REVOKE", BASE_TIMESTAMPS[1] + lifetime),
        ]
    ]


def _to_mysql_row(rng: Random, row: dict, uuid: str | None) -> dict:
    id_formats = ["{}"] * 30 + ["0{}", "+{}", "{}e0", " {}", "", "{}" + "0" * 20]
    string_ids = {
        name: rng.choice(id_formats).format(row[name])
        for name in layouts.STRING_ID_COLUMNS
        if row[name] is not None
    }
    return (
        row
        | string_ids
        | {
            "rnum": rng.randrange(1, 9),
            "uuid": uuid,
            "sql_text": rng.choice(STATEMENTS),
        }
    )


def _generate_pg_replica_rows(rng: Random, events: list[dict]) -> list[dict]:
    overrides = [{}] * 8 + [
        {"terminal": None},
        {"scn": -1, "os_process": "41 "},
        {"dbid": -1},
    ]
    return [
        row
        | rng.choice([*overrides, {"entry_id": rng.randrange(-9, 50)}])
        | {
            "sql_text": rng.choice([None, "", "COMMIT"]),
            "rn": rng.randrange(3),
            "rnum": rng.randrange(3),
        }
        for row in rng.choices(events, k=len(events))
    ]


def _random_polled_row(rng: Random, poll_index: int) -> dict:
    timestamp = REPLICA_END + timedelta(
        minutes=poll_index - 10 + rng.randrange(5), microseconds=rng.choice([0, 999])
    )
    row = _random_event(rng) | {
        "event_timestamp": timestamp,
        "sql_text": rng.choice(STATEMENTS[:6]),
        "rn": 1,
        "rnum": 1,
    }
    cells = {
        name.upper(): (
            value.isoformat(" ", "microseconds")
            if isinstance(value, datetime)
            else value
        )
        for name, value in row.items()
    }
    edge_cases = [
        {"SCN": ""},
        {"SCN": "+1"},
        {"SCN": "1\n"},
        {"SCN": "-007"},
        {"RN": str(2**63)},
        {"RETURN_CODE": str(2**31)},
        {"EVENT_TIMESTAMP": None},
        {"EVENT_TIMESTAMP": "2025-10-21 01:00:00"},
        {"EVENT_TIMESTAMP_UTC": "2025-02-30 01:00:00.000000"},
        {"Sessionid": "41", "SITE": "x", None: "unnamed"},
    ]
    pairs = list((cells | rng.choice([{}] * 30 + edge_cases)).items())
    pairs = rng.choice([pairs, rng.sample(pairs, len(pairs) - rng.randrange(2))])
    values = [None if value is None else str(value) for _, value in pairs]
    return {
        "poll_id": poll_index % 50,
        "polled_at": REPLICA_END + timedelta(minutes=poll_index // 2 * 4),
        "column_names": [name for name, _ in pairs],
        "cells": rng.choice([values] * 20 + [values[1:], None]),
    }


def _random_dump_line(rng: Random) -> str | None:
    row = _to_mysql_row(
        rng,
        _random_event(rng),
        rng.choice([None, *(f"uuid-{rng.randrange(150)}" for _ in range(9))]),
    )
    edge_cases = [
        {"rnum": "5"},
        {"rnum": 5.5},
        {"rnum": 2**31},
        {"return_code": True},
        {"scn": 12, "extra": [1]},
        {"event_timestamp": "2025-10-05 02:00:00.000000"},
        {"event_timestamp": "0000-00-00T00:00:00.000000"},
        {"event_timestamp_utc": 1759629600},
    ]
    row |= rng.choice([{}] * 16 + edge_cases)
    line = json.dumps(
        row,
        ensure_ascii=rng.random() < 0.5,
        default=lambda t: t.isoformat("T", "microseconds"),
    )
    return rng.choice(
        [line] * 16
        + [f" {line} ", line[:-1], f"{line} x", line * 2, f"[{line}]", "null", "", None]
    )


def _random_lookup_request(rng: Random, request_id: int, trail: list[dict]) -> dict:
    row = rng.choice(trail)
    timestamp = row["event_timestamp"] or BASE_TIMESTAMPS[0]
    time_strings = [
        str(timestamp),
        f"{timestamp.month}/{timestamp.day}/{timestamp:%Y %I:%M:%S.%f %p}",
        rng.choice(REQUESTED_TIMES),
    ]
    uuid = rng.choice([None, f"uuid-{rng.randrange(70)}"])
    return {
        "request_id": request_id,
        "sessionid": row["sessionid"],
        "event_time": rng.choice(time_strings),
        "uuid": uuid,
    }
