"""Arithmetic and strict parsing for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers avoid that, so results are the same in every session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Accepted timestamp formats. The cast checks that the fields form a valid date.
_YEAR = r"(?!0000)\d{4}"
_FRACTION = r"(?:\.\d{1,9})?"
_PATTERN_24H = rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d{_FRACTION}\z"
_PATTERN_12H = (
    rf"\A(\d\d?)/(\d\d?)/({_YEAR}) ((?:0?[1-9]|1[0-2]):\d\d:\d\d{_FRACTION}) [AP]M\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_literal(value: date | datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would apply the system time zone."""
    return (
        F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
        if value
        else F.lit(None).cast("timestamp_ntz")
    )


def epoch_micros(time: Column | str) -> Column:
    """Return microseconds since the epoch, without time zone conversion."""
    time = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", time - F.expr(_EPOCH), F.expr(_MICROSECOND))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round `time` down to the start of its epoch-aligned bucket of length `interval`."""
    time = F.col(time) if isinstance(time, str) else time
    return time - F.expr(_MICROSECOND) * F.pmod(
        epoch_micros(time), F.lit(to_micros(interval))
    )


def time_bucket_start(time: Column | str, interval: timedelta) -> Column:
    """Return the bucket start as a grouping key. Much cheaper than `floor_time`, but drops rows with a null `time`."""
    return F.window(time, f"{to_micros(interval)} microseconds")["start"]


def to_millis(time: Column | str) -> Column:
    """Truncate `time` to milliseconds, the precision at which admission policies compare timestamps."""
    return floor_time(time, timedelta(milliseconds=1))


def start_of_millisecond(value: datetime) -> datetime:
    """Return the first microsecond of the millisecond containing `value`."""
    return value.replace(microsecond=value.microsecond // 1000 * 1000)


def end_of_millisecond(value: datetime) -> datetime:
    """Return the last microsecond of the millisecond containing `value`.

    `time > end_of_millisecond(watermark)` compares at millisecond precision and still allows predicate pushdown.
    """
    return start_of_millisecond(value) + timedelta(microseconds=999)


def event_day(time: Column | str = "event_timestamp") -> Column:
    """Return the date part of `time`."""
    return F.to_date(time)


def _parse_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_timestamp_24h(text: Column) -> Column:
    """Parse `2025-10-07 21:05:09.123456`; null for anything else. The fraction has 0 to 9 digits."""
    return _parse_if_matches(text, _PATTERN_24H)


def parse_timestamp_12h(text: Column) -> Column:
    """Parse the format `10/7/2025 9:05:09.123456 PM` with 0 to 9 fractional digits; return null if invalid."""
    unadjusted_ts = F.regexp_replace(text, _PATTERN_12H, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return F.when(
        text.rlike(_PATTERN_12H),
        unadjusted_ts + F.expr("INTERVAL 12 HOURS") * half_day_offset,
    )


def parse_timestamp_exact(text: Column, separator: str = " ") -> Column:
    """Parse a machine-generated timestamp with exactly six fractional digits; return null if invalid."""
    return _parse_if_matches(
        text, rf"\A{_YEAR}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\.\d{{6}}\z"
    )
