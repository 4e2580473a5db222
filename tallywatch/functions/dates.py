"""Report date ranges, time buckets and labels. Dates are UTC regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    trunc,
    unix_seconds,
    when,
)

from tallywatch import policy
from tallywatch.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Check if a timestamp is in range, comparing it with literals for predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.end)
        )

    def holds_without_zone(self, timestamp: ColumnOrName) -> Column:
        """Check if a ``timestamp_ntz`` value, interpreted as UTC, is in range."""
        start, end = (lit(day).cast("timestamp_ntz") for day in (self.start, self.end))
        return (as_column(timestamp) >= start) & (as_column(timestamp) < end)

    def holds_day(self, day: ColumnOrName) -> Column:
        """Check if a date is in range."""
        day = as_column(day)
        return (day >= self.start) & (day < self.end)


def get_week_start_date(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def trailing_weeks(as_of: date, weeks: int = policy.TRAILING_WEEKS) -> DayRange:
    """Return the last ``weeks`` full weeks plus the week to date, excluding ``as_of``."""
    return DayRange(get_week_start_date(as_of) - timedelta(weeks=weeks), as_of)


def quarter_to_date(as_of: date) -> DayRange:
    """Return the quarter-to-date range, excluding ``as_of``; empty on the quarter's first day."""
    return DayRange(date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1), as_of)


def get_enclosing_range(*ranges: DayRange) -> DayRange:
    """Return the smallest range that contains all ``ranges``."""
    return DayRange(
        min(day_range.start for day_range in ranges),
        max(day_range.end for day_range in ranges),
    )


def merge_ranges(*ranges: DayRange) -> list[DayRange]:
    """Merge overlapping or adjacent ``ranges`` into a sorted list of disjoint ranges."""
    merged: list[DayRange] = []
    for days in sorted(ranges, key=lambda days: days.start):
        if merged and days.start <= merged[-1].end:
            merged[-1] = get_enclosing_range(merged[-1], days)
        else:
            merged.append(days)
    return merged


def start_of_day(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a timestamp literal."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's UTC date, using epoch seconds to bypass the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's week, aliased as ``week_start``."""
    return trunc(utc_day(timestamp), "week").alias("week_start")


def date_bucket_start(timestamp: ColumnOrName, *ranges: DayRange) -> Column:
    """Return the latest Monday or range boundary on or before a timestamp's date.

    Totals grouped by this date roll up to weeks and can be filtered exactly by any of ``ranges``.
    """
    day = utc_day(timestamp)
    bounds = sorted(
        {bound for day_range in ranges for bound in (day_range.start, day_range.end)}
    )
    return greatest(
        trunc(day, "week"), *(when(day >= bound, bound) for bound in bounds)
    )


def period_start(
    day: ColumnOrName,
    anchor: date = policy.PERIOD_ANCHOR,
    days: int = policy.PERIOD_DAYS,
) -> Column:
    """Return the first day of a date's period. Periods extend both ways from ``anchor``."""
    day_offset = pmod(datediff(day, lit(anchor)), lit(days))
    return date_sub(day, day_offset).alias("period_start")


def week_label(day: ColumnOrName) -> Column:
    """Format a chart label such as ``Jul 6``. It has no year, so never sort or join on it."""
    return date_format(day, "MMM d")


def quarter_label(as_of: date) -> Column:
    """Format the quarter-to-date label, such as ``Jul–Aug 2026``."""
    first_month = date_format(lit(quarter_to_date(as_of).start), "MMM")
    return concat_ws("–", first_month, date_format(lit(as_of), "MMM yyyy"))
