"""Day ranges and local-time windows used as job arguments."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens.functions.times import TIME_PATTERN, day_literal
from listinglens.vocabulary import UTC_OFFSET_HOURS


def local_today() -> date:
    """Return today's date in the service's time zone, regardless of the host's time zone."""
    return datetime.now(timezone(timedelta(hours=UTC_OFFSET_HOURS))).date()


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.first > self.last:
            raise ValueError(f"The day range {self} ends before it starts")

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def trailing(cls, as_of: date, days_back: int) -> DayRange:
        """Return the range covering ``as_of`` and the ``days_back`` days before it."""
        return cls(as_of - timedelta(days=days_back), as_of)

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse ``2024-01-10`` or ``2024-01-01..2024-01-07``; either end of a range may be empty."""
        if ".." not in text:
            return cls.single(date.fromisoformat(text))
        return cls(
            *(
                date.fromisoformat(bound) if bound else None
                for bound in text.split("..", 1)
            )
        )

    @property
    def is_bounded(self) -> bool:
        return self.first is not None and self.last is not None

    def padded(self, before: int = 0, after: int = 0) -> DayRange:
        """Return this range extended by the given number of days on each side."""
        return DayRange(
            self.first and self.first - timedelta(days=before),
            self.last and self.last + timedelta(days=after),
        )

    def whole_weeks(self) -> DayRange:
        """Return this range extended to start on a Monday and end on a Sunday."""
        before = self.first.weekday() if self.first else 0
        return self.padded(before, after=6 - self.last.weekday() if self.last else 0)

    def overlaps(self, other: DayRange) -> bool:
        latest_start = max(self.first or date.min, other.first or date.min)
        return latest_start <= min(self.last or date.max, other.last or date.max)

    def contains(self, day: Column) -> Column:
        """Build a range predicate with literal bounds, which Spark can use for partition pruning."""
        condition = F.lit(True)
        if self.first is not None:
            condition &= day >= day_literal(self.first)
        if self.last is not None:
            condition &= day <= day_literal(self.last)
        return condition

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"


ALL_DAYS = DayRange()

# A bounded sentinel range that predates all logs, for plans that must be built even without data.
NO_DAYS = DayRange.single(date(1970, 1, 1))


@dataclass(frozen=True)
class TimeWindow:
    """An inclusive range of local time."""

    start: datetime
    end: datetime
    utc_offset_hours: int = UTC_OFFSET_HOURS

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"The window starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(
        cls, start: str, end: str, utc_offset_hours: int = UTC_OFFSET_HOURS
    ) -> TimeWindow:
        """Parse a window from two user-entered local timestamps."""
        return cls(_parse_time(start), _parse_time(end), utc_offset_hours)

    @property
    def days(self) -> DayRange:
        return DayRange(self.start.date(), self.end.date())

    @property
    def utc_bounds(self) -> tuple[datetime, datetime]:
        offset = timedelta(hours=self.utc_offset_hours)
        return self.start - offset, self.end - offset


def _parse_time(text: str) -> datetime:
    error_message = (
        f"{text!r} is not a valid time of the form yyyy-MM-dd HH:mm:ss[.SSS]"
    )
    trimmed = text.strip(" ")
    if not re.fullmatch(TIME_PATTERN, trimmed):
        raise ValueError(error_message)
    try:
        return datetime.fromisoformat(trimmed)
    except ValueError as error:
        raise ValueError(error_message) from error
