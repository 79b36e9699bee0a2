"""Time arithmetic and the text formats times travel in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Times in messages, requests and reports: whole seconds, no zone (UTC).
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
TEXT_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch with microsecond precision, as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """True elapsed seconds from ``start`` to ``end`` (dates included)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight (session time zone, UTC in the jobs)."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def time_of_day_dwell(start: Column, end: Column) -> Column:
    """Legacy dwell: seconds since midnight of ``end`` minus those of ``start``.

    Ignores the date, so a visit across midnight comes out negative
    (23:59:50 to 00:00:10 gives -86380). Kept to reproduce stored values.
    """
    return (seconds_of_day(end) - seconds_of_day(start)).cast("double")


def dwell_seconds(start: Column, end: Column, time_of_day: bool = False) -> Column:
    """Dwell from entry to exit: true elapsed seconds, or the legacy time-of-day difference."""
    return time_of_day_dwell(start, end) if time_of_day else seconds_between(start, end)


def to_text(ts: Column) -> Column:
    """Whole-second text, fractions dropped."""
    return F.date_format(ts, TEXT_FORMAT)


def parse_text(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss``; anything else gives NULL."""
    return F.when(text.rlike(TEXT_PATTERN), F.try_to_timestamp(text, F.lit(TEXT_FORMAT)))


def parse_text_or_date(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or a bare ``yyyy-MM-dd`` (midnight)."""
    return F.coalesce(
        parse_text(text),
        F.when(text.rlike(DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))),
    )


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, micros))
