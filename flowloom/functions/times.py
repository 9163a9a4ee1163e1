"""Timestamp parsing and bucketing. All timestamps are timezone-naive (``timestamp_ntz``)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    try_to_timestamp,
    unix_micros,
    when,
)

from flowloom.functions.text import PADDING_PATTERN, stripped

_SLASH_DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"
_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d)?"
_TIME_12H_PATTERN = r"(?:0?[1-9]|1[0-2]):\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = r"((?!0000)\d{4})-(\d\d)-(\d\d) (\d\d:\d\d:\d\d)"

HOUR_SECONDS = 3600
HALF_DAY_SECONDS = 12 * HOUR_SECONDS
EPOCH = datetime(1970, 1, 1)


def day_first_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``d/M/yyyy H:mm[:ss]``, ``d/M/yyyy h:mm:ss AM``, ``yyyy-MM-dd HH:mm:ss`` or ``formats``; return null on failure."""
    formats_regex = rf"{_ISO_TIMESTAMP_PATTERN}|{_SLASH_DATE_PATTERN} (?:({_TIME_PATTERN})|({_TIME_12H_PATTERN}) [AaPp][Mm])"
    parsed = _parse_with_regex(text, formats_regex, "$1$7-$2$6-$3$5 $4$8$9")
    # A matching string contains no letters other than the AM/PM marker.
    is_am = text.contains("A") | text.contains("a")
    is_pm = text.contains("P") | text.contains("p")
    half_day_offset = when(text.contains(" 12:"), -is_am.cast("int")).otherwise(
        is_pm.cast("int")
    )
    return coalesce(
        add_seconds(parsed, half_day_offset * HALF_DAY_SECONDS),
        *_parse_with_formats(text, formats),
    )


def month_first_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``M/d/yyyy H:mm[:ss]``, ``yyyy-MM-dd HH:mm:ss`` or ``formats``; return null on failure."""
    parsed = _parse_with_regex(
        text,
        rf"{_ISO_TIMESTAMP_PATTERN}|{_SLASH_DATE_PATTERN} ({_TIME_PATTERN})",
        "$1$7-$2$5-$3$6 $4$8",
    )
    return coalesce(parsed, *_parse_with_formats(text, formats))


def _parse_with_formats(text: Column, formats: Sequence[str]) -> list[Column]:
    """Parse ``text`` with each Spark datetime pattern, returning null where a pattern does not match.

    Parsing uses UTC so that timestamps in a DST gap of the session time zone are not shifted.
    """
    utc_text = concat(stripped(text), lit(" Z"))
    instants = (try_to_timestamp(utc_text, lit(f"{pattern} X")) for pattern in formats)
    return [
        time_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
        for instant in instants
    ]


def _parse_with_regex(text: Column, formats_regex: str, iso_template: str) -> Column:
    """Rewrite a matching string in ISO order and cast it to a timestamp, which rejects invalid dates.

    Any other string matches the catch-all alternative, captures no groups and fails the cast. This costs
    one regex match per row and, unlike a list of formatters, involves no time zone conversion.
    """
    pattern = rf"(?s)\A{PADDING_PATTERN}(?:{formats_regex}){PADDING_PATTERN}\z|\A.*"
    return regexp_replace(text, pattern, iso_template).try_cast("timestamp_ntz")


def time_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret a ``datetime`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    return time + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(time: Column) -> Column:
    return seconds_between(time_literal(EPOCH), time)


def epoch_micros(time: Column) -> Column:
    return ((time - time_literal(EPOCH)).cast("decimal(20,6)") * 1_000_000).cast("long")


def floor_time(time: Column, window_seconds: Column | int) -> Column:
    """Round ``time`` down to the start of its tumbling window, with windows aligned to midnight."""
    midnight = time.cast("date").cast("timestamp_ntz")
    elapsed = seconds_between(midnight, time)
    return add_seconds(midnight, elapsed - elapsed % window_seconds)
