from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trailkeeper.functions import text, times, values
from trailkeeper.workspace import create_small_dataframe


@pytest.fixture
def check(spark):
    def assert_cases(func, cases, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"given {data_type}"
        )
        assert dict(df.select("given", func(F.col("given"))).collect()) == cases

    return assert_cases


def test_text_prefix_counts_code_points_and_converts_empty_to_null(check):
    emoji = "\U0001f642"
    check(
        text.text_prefix,
        {
            None: None,
            "": None,
            " ": " ",
            emoji * 4000: emoji * 4000,
            emoji * 4001: emoji * 4000,
        },
    )
    check(
        lambda col: text.text_prefix(col, amount=2, start=3),
        {"abcdef": "cd", "ab": None},
    )


def test_clean_text_replaces_nul_and_strips_whitespace_after_unlock(check):
    cases = {
        None: None,
        "a\0b\0": "a?b?",
        "ALTER USER a ACCOUNT UNLOCK \0": "ALTER USER a ACCOUNT UNLOCK?",
        "UNLOCK  TABLES": "UNLOCKTABLES",
        "unlock  x": "unlock  x",
        "UNLOCK\0 x": "UNLOCK? x",
        "XUNLOCK\t\ny UNLOCK ": "XUNLOCKy UNLOCK",
        "UNLOCK\xa0\ufeff\u3000x": "UNLOCKx",
        "UNLOCK\u0085x": "UNLOCK\u0085x",
    }
    check(text.clean_text, cases)


def test_strip_after_keyword_escapes_regex_metacharacters(check):
    check(
        lambda col: text.strip_after_keyword(col, "a.$"), {"a.$ 1 ab$ 2": "a.$1 ab$ 2"}
    )


def test_ascii_case_conversion_preserves_non_ascii_letters(check):
    check(
        text.ascii_lower,
        {"AbC": "abc", "ÉA\N{KELVIN SIGN}": "Éa\N{KELVIN SIGN}", None: None},
    )
    check(text.ascii_upper, {"AbC": "ABC", "éaß": "éAß"})


def test_statement_shape_masks_literals_and_collapses_lists(check):
    cases = {
        " select  1, 'a''b' ,2\nfrom t9 ": "SELECT ? FROM T?",
        "a 'open": "A 'OPEN",
        "1\0002": "?",
        "\0": "",
    }
    check(text.statement_shape, cases)


def test_bare_statement_preserves_identifiers_and_strips_comments(check):
    cases = {
        "select a1 from \"T9\" where b in (1.5, :v, 'it''s') -- don't\n and c = '--'\0": (
            "SELECT A1 FROM T9 WHERE B IN (?) AND C = ?"
        ),
        "update t set a = 'x' where /* 'b' */ c = 2 /* open": "UPDATE T SET A = ? WHERE C = ?",
    }
    check(text.bare_statement, cases)


def test_parse_timestamp_24h_rejects_invalid_values_and_extra_characters(check):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-10-07 24:00:00",
        "2025-10-07 21:05:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2025-10-07",
        " 2025-10-07 21:05:09",
        "2025-10-07 21:05:09\n",
        "2025-10-07 21:05:09Z",
        "",
        None,
    ]
    valid = {
        "2025-10-05 02:30:00": datetime(2025, 10, 5, 2, 30),
        "2024-02-29 21:05:09.123456789": datetime(2024, 2, 29, 21, 5, 9, 123456),
    }
    check(times.parse_timestamp_24h, valid | dict.fromkeys(invalid))


def test_parse_timestamp_12h_handles_midnight_and_noon(check):
    valid = {
        "3/4/2025 11:08:59.5 PM": datetime(2025, 3, 4, 23, 8, 59, 500000),
        "12/12/2025 12:00:00 AM": datetime(2025, 12, 12),
        "12/12/2025 12:00:00 PM": datetime(2025, 12, 12, 12),
        "01/02/2025 01:12:12 AM": datetime(2025, 1, 2, 1, 12, 12),
    }
    invalid = [
        "1/2/2025 0:00:00 AM",
        "1/2/2025 1:00:00 pm",
        "2/30/2025 1:00:00 AM",
        "2025-01-02 01:00:00",
        None,
    ]
    check(times.parse_timestamp_12h, valid | dict.fromkeys(invalid))


def test_timestamp_truncation_ignores_session_timezone_and_floors_pre_epoch_values(
    check,
):
    in_dst_gap = datetime(2025, 10, 5, 2, 34, 0, 1999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    millis_cases = {
        in_dst_gap: in_dst_gap.replace(microsecond=1000),
        pre_epoch: pre_epoch.replace(microsecond=999000),
        None: None,
    }
    check(times.to_millis, millis_cases, "timestamp_ntz")
    check(
        times.event_day,
        {in_dst_gap: date(2025, 10, 5), pre_epoch: date(1969, 12, 31)},
        "timestamp_ntz",
    )
    bucket_cases = {in_dst_gap: datetime(2025, 10, 5, 2, 30)}
    check(
        lambda col: times.floor_time(col, timedelta(minutes=5)),
        bucket_cases,
        "timestamp_ntz",
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(check):
    invalid = [
        "",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "1.0",
        "\N{ARABIC-INDIC DIGIT ONE}",
        str(2**63),
        None,
    ]
    check(
        values.parse_integer,
        {"0" * 30 + "7": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(invalid),
    )
