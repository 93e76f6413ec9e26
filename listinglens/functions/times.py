"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
give wrong results around DST transitions, so this module uses interval arithmetic instead.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.functions.text import full_match
from listinglens.vocabulary import UTC_OFFSET_HOURS

# Bucket sizes, in seconds.
SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = (
    DAY_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{3})?"
)

# No timestamp precedes the origin, so integer division always rounds down.
_ORIGIN = datetime.min
_LABEL_LENGTHS = {DAY: 10, MINUTE: 16, SECOND: 19}


def time_literal(moment: datetime) -> Column:
    """Build a timestamp literal; ``lit`` would interpret it in the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_literal(day: date) -> Column:
    """Build a date literal; ``lit`` fails on years before 1000, which a typo can produce."""
    return F.lit(day.isoformat()).cast("date")


def interval(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def to_local(utc_ts: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    return utc_ts + interval(offset_hours * HOUR)


def to_utc(local_ts: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    return local_ts - interval(offset_hours * HOUR)


def local_time() -> Column:
    """Return a log row's request timestamp in local time."""
    return to_local(F.col("log_date"))


def bucket_number(ts: Column, seconds: int) -> Column:
    """Return the index of the clock-aligned bucket of size ``seconds`` that contains ``ts``."""
    elapsed = (ts - time_literal(_ORIGIN)).cast("long")
    return F.call_function("div", elapsed, F.lit(seconds))


def bucket_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of a bucket; the inverse of :func:`bucket_number`."""
    return time_literal(_ORIGIN) + interval(seconds) * index


def floor_time(ts: Column, seconds: int) -> Column:
    """Truncate ``ts`` to the start of its clock-aligned bucket."""
    return bucket_start(bucket_number(ts, seconds), seconds)


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def micros(ts: Column) -> Column:
    """Convert ``ts`` to integer microseconds since the origin, for range-based window frames."""
    return micros_between(time_literal(_ORIGIN), ts)


def time_label(ts: Column, unit: int) -> Column:
    """Format ``ts`` as a string with ``DAY``, ``MINUTE`` or ``SECOND`` precision."""
    return F.substring(ts.cast("string"), 1, _LABEL_LENGTHS[unit])


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSS]`` as a timestamp, returning null for invalid input."""
    return F.when(full_match(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date, returning null for invalid input."""
    return F.when(full_match(text, DAY_PATTERN), text.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
