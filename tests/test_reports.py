"""Test reports against hand-computed results, mostly for boundary conditions."""

from collections import Counter

from tests.support import at, to_multiset, make_event, frame
from trailkeeper.layouts import (
    BASE,
    DUMP_LINES,
    LOOKUP_REQUESTS,
    PG_REPLICA,
    POLLED_ROWS,
    TRAIL,
    WIDE,
)
from trailkeeper.reports import activity, context, losses, reconciliation, security
from trailkeeper.sources.dumps import parse_dump

MICROSECOND_IN_SECONDS = 0.000001


def logon(account, seconds, code=1017, **columns):
    return make_event(
        1,
        at(seconds),
        dbusername=account,
        action_name="LOGON",
        return_code=code,
        **columns,
    )


def test_failed_logon_burst_allows_gap_of_exactly_five_minutes(spark):
    events = [
        logon("A", 300 * n, userhost=host)
        for n, host in enumerate(["x", "X", "x", None, "x"])
    ]
    events += [
        logon("B", seconds) for seconds in (0, 1, 2, 3, 303 + MICROSECOND_IN_SECONDS)
    ]
    events += [logon("C", 0)] * 9
    events += [logon("D", n) for n in range(5)]
    events += [
        logon("A", 1500, code=0),
        logon("D", 4, code=0),
        logon("D", 304 + MICROSECOND_IN_SECONDS, code=0),
    ]
    assert set(
        to_multiset(security.failed_logon_bursts(frame(spark, TRAIL, events)))
    ) == {
        ("A", at(0), at(1200), 5, 2, True),
        ("D", at(0), at(4), 5, 0, False),
    }


def test_lock_period_includes_start_and_excludes_end(spark):
    def make_lock_event(seconds, action, code=0):
        return make_event(
            1,
            at(seconds),
            target_user="A",
            sql_text=f"alter user a account {action}",
            return_code=code,
        )

    lock_events = [
        make_lock_event(-5, "unlock"),
        make_lock_event(0, "lock"),
        make_lock_event(5, "LOCK"),
        make_lock_event(7, "unlock", code=1),
    ]
    lock_events += [
        make_lock_event(10, "unlock"),
        make_lock_event(2000, "unlock"),
        make_lock_event(2000, "lock"),
        make_lock_event(9000, "lock"),
    ]
    logons = [
        logon("A", seconds)
        for seconds in (
            -MICROSECOND_IN_SECONDS,
            0,
            0,
            10 - MICROSECOND_IN_SECONDS,
            10,
            2000,
            99_999,
        )
    ] + [logon("a", 1)]
    assert set(
        to_multiset(
            security.account_lock_periods(
                frame(spark, WIDE, lock_events), frame(spark, TRAIL, logons)
            )
        )
    ) == {
        ("A", at(0), at(10), 3),
        ("A", at(2000), at(2000), 0),
        ("A", at(9000), None, 1),
    }


def test_concurrent_sessions_treats_session_end_as_inclusive(spark):
    intervals = {
        (1, 1): (0, 3600),
        (1, 2): (3600, 3600),
        (1, 3): (3600 + MICROSECOND_IN_SECONDS, 7000),
        (2, 1): (10, 20),
        (2, 2): (10, 10),
    }
    events = [
        make_event(session_id, at(seconds), instance_id=instance_id)
        for (instance_id, session_id), bounds in intervals.items()
        for seconds in bounds
    ]
    assert set(
        to_multiset(activity.concurrent_sessions(frame(spark, TRAIL, events)))
    ) == {
        (1, at(0), 1, 1),
        (1, at(3600), 2, 2),
        (2, at(0), 2, 2),
    }


def test_missing_entry_ranges_lie_strictly_between_session_entries(spark):
    def make_entries(schema, **sessions):
        rows = [
            {"sessionid": int(name[1:]), "entry_id": n}
            for name, entry_ids in sessions.items()
            for n in entry_ids
        ]
        return frame(spark, schema, rows)

    source = make_entries(TRAIL, s1=[3, 4, 4, 6, 2**40, None], s2=[9])
    replica = make_entries(PG_REPLICA, s1=[1, 4, 6, 7, 7, 2**40 - 1, 2**40 + 1], s2=[5])
    assert set(to_multiset(reconciliation.missing_entry_ranges(source, replica))) == {
        (1, 5, 5, 0),
        (1, 7, 2**40 - 1, 2),
    }


def test_day_without_polls_reports_all_events_as_missed(spark):
    def make_polled_row(day):
        cells = ["1", at(days=day).isoformat(" ", "microseconds")]
        return {
            "polled_at": at(2, days=day),
            "column_names": ["SESSIONID", "EVENT_TIMESTAMP"],
            "cells": cells,
        }

    trail = frame(
        spark,
        TRAIL,
        [
            make_event(session_id, at(days=day))
            for day in range(-1, 4)
            for session_id in (1, 2)
        ],
    )
    assert set(
        to_multiset(
            losses.missed_by_polls(
                trail,
                frame(
                    spark,
                    POLLED_ROWS,
                    [make_polled_row(0), make_polled_row(2), make_polled_row(2)],
                ),
            )
        )
    ) == {
        (at(days=0).date(), 2, 1, 1, 2_000_000),
        (at(days=1).date(), 2, 2, 0, None),
        (at(days=2).date(), 2, 1, 2, 2_000_000),
    }


def test_event_at_requested_timestamp_is_first_following_event(spark):
    timestamps = [
        at(days=-3),
        at(-MICROSECOND_IN_SECONDS),
        at(-MICROSECOND_IN_SECONDS),
        at(0),
        at(days=2),
        at(days=3),
        None,
    ]
    trail = frame(
        spark,
        TRAIL,
        [make_event(1, timestamp) for timestamp in timestamps] + [make_event(2, at(9))],
    )
    base = frame(
        spark, BASE, [make_event(1, at(0), sql_text=text) for text in ("b", "", "a")]
    )
    request_rows = [
        (1, 1, str(at(0))),
        (2, 2, str(at(0))),
        (3, 3, str(at(0))),
        (4, 1, "soon"),
    ]
    requests = frame(
        spark,
        LOOKUP_REQUESTS,
        [dict(zip(LOOKUP_REQUESTS.names, row)) for row in request_rows],
    )
    context_events = context.events_around_requests(requests, trail, base, count=2)
    expected_before = [(1, -2, timestamps[0], None), (1, -1, timestamps[1], None)]
    expected_after = [
        (1, 1, at(0), "a"),
        (1, 2, timestamps[4], None),
        (2, 1, at(9), None),
    ]
    assert to_multiset(
        context_events, "request_id", "place", "event_timestamp", "sql_text"
    ) == Counter(expected_before + expected_after)


def test_bind_values_are_parsed_by_length_prefix(spark):
    # The malformed bind strings are synthetic test data.
    value_with_bind_marker = " #3(1):\n\U0001f642"
    well_formed = {
        " #1(4):open": [(1, "open")],
        f"#2(0):#02(9):{value_with_bind_marker}  ": [
            (2, ""),
            (2, value_with_bind_marker),
        ],
    }
    malformed = [
        " ",
        "x",
        "#1(5):open",
        "#1(3):open",
        "#1(1):a\n",
        "#1(1):a #2",
        "#1234567890(1):a",
        "\t#1(1):a",
    ]
    texts = [*well_formed, *malformed, "", None]
    records = frame(
        spark,
        WIDE,
        [{"entry_id": n, "sql_binds": text} for n, text in enumerate(texts)],
    )
    expected = [
        (n, item_no, *item, True)
        for n, items in enumerate(well_formed.values())
        for item_no, item in enumerate(items, 1)
    ]
    expected += [(texts.index(text), None, None, None, False) for text in malformed]
    unpacked = context.unpack_bind_values(records)
    assert to_multiset(
        unpacked, "entry_id", "item_no", "bind_position", "bind_value", "well_formed"
    ) == Counter(expected)


def test_parse_dump_preserves_numeric_literals_in_string_fields(spark):
    json_lines = [
        '{"uuid":"u","sessionid":1e3,"scn": -0.50 ,"sql_text":",\\"scn\\":7}"}',
        '{"uuid":"u","scn":01}',
    ]
    parsed = parse_dump(
        frame(
            spark,
            DUMP_LINES,
            [{"line_id": n, "line_text": line} for n, line in enumerate(json_lines)],
        )
    )
    assert to_multiset(
        parsed.filter("reason IS NULL"), "sessionid", "scn", "sql_text"
    ) == {("1e3", "-0.50", ',"scn":7}'): 1}
