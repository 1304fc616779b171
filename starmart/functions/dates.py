"""Calendar arithmetic on wall-clock time, independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column

WHOLE_DAY_PARTS = ("year", "quarter", "month", "week", "day")

_MICROSECONDS_PER_UNIT = {
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}
_MICROSECONDS_PER_DAY = 24 * _MICROSECONDS_PER_UNIT["hour"]

DATE_PARTS = (*WHOLE_DAY_PARTS, *_MICROSECONDS_PER_UNIT)

_DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_WEEKDAY_NUMBERINGS = {"sunday1": F.dayofweek, "monday0": F.weekday}


def normalize_date_part(name: str) -> str:
    """Lowercase a date part name, raising ``ValueError`` if it is unsupported."""
    if name.lower() not in DATE_PARTS:
        raise ValueError(
            f"Unknown date part {name!r}; expected one of {', '.join(DATE_PARTS)}."
        )
    return name.lower()


def intervals_between(start: Expression, end: Expression, datepart: str) -> Column:
    """Count the ``datepart`` boundaries crossed between two dates or timestamps.

    This is not elapsed time: 31 December to 1 January counts as one year. Weeks start on Monday.
    """
    unit = normalize_date_part(datepart)
    return _period_index(as_column(end), unit) - _period_index(as_column(start), unit)


def add_periods(timestamp: Expression, datepart: str, count: Expression) -> Column:
    """Add ``count`` units to a date or timestamp, returning a ``timestamp_ntz``.

    A day that does not exist in the target month is clamped to that month's last day.
    """
    timestamp_ntz = as_column(timestamp).cast("timestamp_ntz")
    return F.timestamp_add(
        normalize_date_part(datepart), as_column(count), timestamp_ntz
    )


def date_key(day: Expression) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return month_key(day) * 100 + F.dayofmonth(as_column(day))


def month_key(day: Expression) -> Column:
    """Convert a date to an integer key in yyyymm format."""
    return F.year(as_column(day)) * 100 + F.month(as_column(day))


def calendar_attributes(day: Expression, weekday: str = "sunday1") -> dict[str, Column]:
    """Return date dimension attributes for use with ``DataFrame.withColumns``.

    ``weekday`` numbers the days from Sunday as 1 (``"sunday1"``) or Monday as 0 (``"monday0"``).
    """
    if weekday not in _WEEKDAY_NUMBERINGS:
        raise ValueError(f"weekday must be 'sunday1' or 'monday0', not {weekday!r}.")
    day = as_column(day)
    return {
        "day_name": F.lit(_DAY_NAMES)[F.weekday(day)],
        "day_of_week": _WEEKDAY_NUMBERINGS[weekday](day),
        "day_of_month": F.dayofmonth(day),
        "month_name": F.date_format(F.trunc(day, "month"), "MMMM"),
        "month_of_year": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "is_weekend": F.weekday(day) >= _DAY_NAMES.index("Saturday"),
    }


def _period_index(timestamp: Column, unit: str) -> Column:
    """Return the sequential index of the ``unit`` period that contains ``timestamp``."""
    day = timestamp.cast("date")
    if unit == "year":
        return F.year(day).cast("bigint")
    if unit == "quarter":
        return F.year(day).cast("bigint") * 4 + F.quarter(day)
    if unit == "month":
        return F.year(day).cast("bigint") * 12 + F.month(day)
    epoch_days = F.unix_date(day).cast("bigint")
    if unit == "week":
        return F.floor((epoch_days - F.weekday(day)) / 7)
    if unit == "day":
        return epoch_days
    time = timestamp.cast("timestamp_ntz")
    seconds = (
        F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)
    )
    unit_micros = _MICROSECONDS_PER_UNIT[unit]
    return epoch_days * (_MICROSECONDS_PER_DAY // unit_micros) + F.call_function(
        "div", (seconds * 1_000_000).cast("bigint"), F.lit(unit_micros)
    )
