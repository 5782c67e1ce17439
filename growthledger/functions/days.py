"""Date and time helpers for business days.

Source timestamps are timezone-naive UTC values. A business day is the date at a fixed offset from
UTC: nine hours, unless the session sets `spark.growthledger.utcOffsetHours`. All arithmetic uses
TIMESTAMP_NTZ, so results are independent of the session and system time zones.
"""

import re
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    expr,
    floor,
    hour,
    minute,
    month,
    trunc,
    when,
    year,
)

UTC_OFFSET_SETTING = "spark.growthledger.utcOffsetHours"
DEFAULT_UTC_OFFSET_HOURS = 9

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def _utc_offset() -> Column:
    return hours(
        int(
            SparkSession.active().conf.get(
                UTC_OFFSET_SETTING, str(DEFAULT_UTC_OFFSET_HOURS)
            )
        )
    )


def parse_day(text: str | None) -> date:
    """Parse a valid date in strict YYYY-MM-DD format; raise ValueError otherwise."""
    if text is None or not _ISO_DAY.fullmatch(text):
        raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(text)


def try_parse_day(text: Column | str) -> Column:
    """Parse a string column like `parse_day`, returning null for invalid dates."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DAY.pattern}\z"), text.try_cast("date"))


def day_literal(day: date) -> Column:
    """Return a DATE literal."""
    return expr(f"DATE '{day.isoformat()}'")


def local_day(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to its business day."""
    return (as_column(timestamp) + _utc_offset()).cast("date")


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since the start of the business day for a UTC timestamp."""
    local_ts = as_column(timestamp) + _utc_offset()
    return hour(local_ts) * 60 + minute(local_ts)


def start_of_day(day: Column) -> Column:
    """Return the UTC timestamp at which a business day starts."""
    return day.cast("timestamp_ntz") - _utc_offset()


def on_or_before(timestamp: Column | str, last_day: date) -> Column:
    """Check whether a UTC timestamp falls on or before a business day. Supports predicate pushdown."""
    return as_column(timestamp) < start_of_day(date_add(day_literal(last_day), 1))


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of weeks between two Mondays."""
    return (datediff(end, start) / 7).cast("int")


def months_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def _exact_seconds(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps, floored to whole seconds."""
    return floor(_exact_seconds(start, end)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference between two timestamps in microseconds."""
    return (_exact_seconds(start, end) * 1_000_000).cast("long")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of business days from `start` to `end`.

    The report sheets have always ended a range at exactly 23:59:59, which excludes the final
    fractional second. This remains the default to keep metrics comparable;
    set `strict_days` to cover exactly the full days.
    """

    start: date
    end: date
    strict_days: bool = False

    @classmethod
    def parse(
        cls, start: str | None, end: str | None, strict_days: bool = False
    ) -> "DayRange":
        """Build a range from two YYYY-MM-DD strings."""
        return cls(parse_day(start), parse_day(end), strict_days)

    @property
    def length(self) -> int:
        """The number of days in the range."""
        return max(0, (self.end - self.start).days + 1)

    def whole_days(self) -> "DayRange":
        """Return a copy with `strict_days` enabled."""
        return replace(self, strict_days=True)

    def widened(self, before: int = 0, after: int = 0) -> "DayRange":
        """Return a copy extended by `before` and `after` days, clamped to the supported date range."""
        first = max(self.start.toordinal() - before, 1)
        last = min(self.end.toordinal() + after, date.max.toordinal())
        return replace(self, start=date.fromordinal(first), end=date.fromordinal(last))

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the range."""
        first, last = (12 * day.year + day.month - 1 for day in (self.start, self.end))
        return [
            date(month_index // 12, month_index % 12 + 1, 1)
            for month_index in range(first, last + 1)
        ]

    def covers(
        self,
        timestamp: Column | str,
        lookback_days: int = 0,
        close_at_midnight: bool = False,
    ) -> Column:
        """Check whether a UTC timestamp is within the range.

        The bounds are converted to UTC and the column is left unchanged, to allow predicate pushdown.
        `lookback_days` starts the range that many days earlier. Unless `strict_days` is set, `close_at_midnight`
        extends the inclusive upper bound to 00:00:00 on the next day, matching the coupon usage sheets.
        """
        timestamp = as_column(timestamp)
        start_ts = start_of_day(date_sub(day_literal(self.start), lookback_days))
        end_ts = start_of_day(date_add(day_literal(self.end), 1))
        if self.strict_days:
            return (timestamp >= start_ts) & (timestamp < end_ts)
        return timestamp.between(
            start_ts,
            end_ts if close_at_midnight else end_ts - expr("INTERVAL 1 SECOND"),
        )
