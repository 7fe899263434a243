"""Date and time expressions that are independent of the session time zone and locale."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    extract,
    hour,
    lit,
    make_dt_interval,
    minute,
    monthname,
    trunc,
)

TimestampLike = datetime | date | str


def timestamp_literal(value: TimestampLike | None) -> Column:
    """Build a ``timestamp_ntz`` literal from a date, a naive datetime or an ISO 8601 string."""
    iso_string = (
        None if value is None else datetime.fromisoformat(str(value)).isoformat()
    )
    return lit(iso_string).cast("timestamp_ntz")


def is_within_bounds(ts: Column, start: Column, end: Column) -> Column:
    """Check whether ``ts`` is between two inclusive bounds. A null bound means unbounded."""
    return (
        ts.isNotNull() & (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))
    )


@dataclass(frozen=True)
class Period:
    """An inclusive time range. Dates are interpreted as midnight, and None means unbounded."""

    start: TimestampLike | None = None
    end: TimestampLike | None = None

    def bounds(self) -> tuple[Column, Column]:
        """Return the start and end as timestamp literals."""
        return timestamp_literal(self.start), timestamp_literal(self.end)

    def contains(self, ts: Column) -> Column:
        """Check whether ``ts`` is within the period."""
        return is_within_bounds(ts, *self.bounds())


# Default reporting period.
REVIEW_PERIOD = Period("2019-04-18", "2019-05-16")


def date_of(ts: Column) -> Column:
    """Return the calendar date of ``ts``."""
    return ts.cast("date")


def iso_year(ts: Column) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return extract(lit("YEAROFWEEK"), date_of(ts))


def date_label(ts: Column) -> Column:
    """Format ``ts`` as a short chart axis label, such as ``2 Jan``."""
    return concat(dayofmonth(ts).cast("string"), lit(" "), monthname(ts))


def slot_start(ts: Column, minutes: int) -> Column:
    """Floor ``ts`` to the start of its time bucket of length ``minutes``, aligned to midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    since_midnight = make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
    return date_of(ts).cast("timestamp_ntz") + since_midnight


def time_of_day(ts: Column) -> Column:
    """Return the interval since midnight."""
    return ts - date_of(ts).cast("timestamp_ntz")


def period_start(ts: Column, unit: str) -> Column:
    """Truncate ``ts`` to the first date of its day, week, month, quarter or year."""
    if unit not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown calendar unit: {unit!r}")
    return date_of(ts) if unit == "day" else trunc(date_of(ts), unit)
