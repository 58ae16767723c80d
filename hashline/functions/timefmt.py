"""UTC time keys computed without the session time zone.

Day strings are ``yyyyMMdd`` and hour strings ``yyyyMMddHH``, so text order is
time order. Keys are derived from the absolute instant (microseconds since the
epoch) with integer arithmetic, so the result never depends on
``spark.sql.session.timeZone`` or on daylight saving gaps.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
HOURS_PER_DAY = 24

DAY_PATTERN = "yyyyMMdd"


def _floor_div(value: Column, divisor: int) -> Column:
    # Exact floor division of a long: the dividend is made a multiple first.
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("long")


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC."""
    return _floor_div(F.unix_micros(ts), MICROS_PER_HOUR)


def day_of_hour_index(hours: Column) -> Column:
    """``yyyyMMdd`` of the UTC day holding an hour index."""
    days = _floor_div(hours, HOURS_PER_DAY).cast("int")
    return F.date_format(F.date_from_unix_date(days), DAY_PATTERN)


def hour_string_of_index(hours: Column) -> Column:
    """``yyyyMMddHH`` of an hour index."""
    hh = F.lpad(F.pmod(hours, F.lit(HOURS_PER_DAY)).cast("string"), 2, "0")
    return F.concat(day_of_hour_index(hours), hh)


def utc_day(ts: Column) -> Column:
    """``yyyyMMdd`` of a timestamp's UTC day."""
    return day_of_hour_index(hour_index(ts))


def utc_hour(ts: Column) -> Column:
    """``yyyyMMddHH`` of a timestamp's UTC hour."""
    return hour_string_of_index(hour_index(ts))


def day_to_date(day: Column) -> Column:
    """DATE of a ``yyyyMMdd`` string, null when it names no real day."""
    return F.try_to_date(day, DAY_PATTERN)


def is_valid_hour(date: Column) -> Column:
    """True when ``date`` is exactly 10 ASCII digits naming a real hour."""
    return (
        date.isNotNull()
        & (F.length(date) == 10)
        & date.rlike("^[0-9]{10}$")
        & day_to_date(F.substring(date, 1, 8)).isNotNull()
        & (F.substring(date, 9, 2).cast("int") < HOURS_PER_DAY)
    )


def hour_index_of_string(date: Column) -> Column:
    """Hour index of a valid ``yyyyMMddHH`` string."""
    days = F.unix_date(day_to_date(F.substring(date, 1, 8))).cast("long")
    return days * HOURS_PER_DAY + F.substring(date, 9, 2).cast("long")


def week_start_day(day: Column) -> Column:
    """``yyyyMMdd`` of the Monday starting the week that holds a day."""
    return F.date_format(F.trunc(day_to_date(day), "week"), DAY_PATTERN)


def hour_index_of_datetime(moment: dt.datetime) -> int:
    """Hour index of a Python datetime; a naive value is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return int((moment - epoch).total_seconds() // 3600)


def hour_string_of_datetime(moment: dt.datetime) -> str:
    """``yyyyMMddHH`` of the UTC hour holding a Python datetime."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc)
    return moment.strftime("%Y%m%d%H")


def day_string(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def as_utc(moment: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; a naive value is taken as UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def wall_clock_as_utc(ts_ntz: Column) -> Column:
    """TIMESTAMP of a TIMESTAMP_NTZ wall-clock value read as UTC.

    A plain cast would read the wall clock in the session time zone; building
    the instant from its fields with an explicit zone does not.
    """
    return F.make_timestamp(
        F.year(ts_ntz),
        F.month(ts_ntz),
        F.dayofmonth(ts_ntz),
        F.hour(ts_ntz),
        F.minute(ts_ntz),
        F.date_part(F.lit("SECOND"), ts_ntz),
        F.lit("UTC"),
    )
