from tests.support import at, column, make_event, frame
from trailkeeper.layouts import PG_REPLICA
from trailkeeper.reports.seals import find_checksum_mismatches, compute_daily_checksums


def test_checksums_mismatch_only_for_modified_days(spark):
    rows = [
        make_event(1, at(days=day), os_username="ab", userhost="c") for day in range(6)
    ] + [make_event(None, None)]
    checksums = compute_daily_checksums(frame(spark, PG_REPLICA, rows))
    assert find_checksum_mismatches(
        frame(spark, PG_REPLICA, rows[::-1]).repartition(3), checksums
    ).isEmpty()

    shifted_boundary_row = rows[0] | {"os_username": "a", "userhost": "bc"}
    empty_string_row = rows[1] | {"terminal": ""}
    modified_rows = [
        shifted_boundary_row,
        empty_string_row,
        rows[2],
        rows[2],
        *rows[4:],
        make_event(1, at(days=9)),
    ]
    mismatches = find_checksum_mismatches(
        frame(spark, PG_REPLICA, modified_rows), checksums
    )
    assert column(mismatches, "event_day") == [at(days=day).date() for day in range(4)]


def test_checksums_depend_on_secret(spark):
    replica = frame(spark, PG_REPLICA, [make_event(1, at())])
    # Dummy secret used only in this test.
    assert (
        find_checksum_mismatches(
            replica, compute_daily_checksums(replica, "made-up secret")
        ).count()
        == 1
    )
