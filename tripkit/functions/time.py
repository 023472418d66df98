"""Time expressions on zone-less (wall-clock) timestamps.

Trip times are meter wall-clock times with no zone. Every expression here is
computed from the wall-clock fields or from the difference of two zone-less
values, so the session time zone and daylight-saving shifts never change a
result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.schema import MONTH_NAMES

# The zone-less epoch; a text literal cast to timestamp_ntz involves no time zone.
_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def month_number(ts: Column | str) -> Column:
    """Calendar month, 1 to 12."""
    return F.month(_col(ts)).cast("int")


def name_of_month(number: Column | str) -> Column:
    """Upper-case English name of a month number, locale independent."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(number))


def month_name(ts: Column | str) -> Column:
    """Upper-case English month name of a time."""
    return name_of_month(month_number(ts))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed complete seconds from start to end, truncated toward zero.

    The difference of two zone-less timestamps is a day-time interval that no
    time zone touches; casting it to a whole number truncates toward zero.
    """
    return (_col(end) - _col(start)).cast("long")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Signed complete 24-hour periods from start to end, truncated toward zero."""
    return (elapsed_seconds(start, end) / 86400).cast("long")


def _time_of_day_micros(ts: Column) -> Column:
    return (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def elapsed_years(start: Column | str, end: Column | str) -> Column:
    """Signed complete calendar years from start to end.

    A year is complete when the end reaches the start's month, day and time of
    day: the difference of the years, less one when the end's (month, day,
    time) comes before the start's. The negative direction mirrors this, so
    2020-02-29 to 2021-02-28 is 0 and the reverse is 0 as well.
    """
    a, b = _col(start), _col(end)
    key_a = F.struct(F.month(a), F.dayofmonth(a), _time_of_day_micros(a))
    key_b = F.struct(F.month(b), F.dayofmonth(b), _time_of_day_micros(b))
    years = (F.year(b) - F.year(a)).cast("long")
    return (
        F.when(b >= a, years - F.when(key_b < key_a, 1).otherwise(0))
        .otherwise(years + F.when(key_a < key_b, 1).otherwise(0))
        .cast("long")
    )


def instant_to_wall_clock(ts: Column | str) -> Column:
    """UTC wall-clock time (zone-less) of an instant, whatever the session zone.

    Files re-written by data-frame tools store meter times as UTC instants;
    their UTC wall-clock reading is the meter time.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), zoneless_epoch())


def zoneless_epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit(_EPOCH).cast("timestamp_ntz")
