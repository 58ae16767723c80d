"""Mention counts and roll-ups to coarser time grains.

Counts are long-form rows unique on their key, e.g. ``(hashtag, day, cnt)``.
All aggregations are Spark's partial/final hash aggregates, so a hot hashtag
is combined map-side before the shuffle and no group is ever gathered whole.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.functions.timefmt import (
    as_utc,
    day_of_hour_index,
    hour_index,
    hour_index_of_datetime,
    hour_index_of_string,
    hour_string_of_datetime,
    hour_string_of_index,
    is_valid_hour,
    utc_day,
    week_start_day,
)


def complete_hours(posts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Posts written before the start of ``as_of``'s hour (UTC).

    The comparison is on ``ts`` alone, so it reaches the Parquet scan as a
    pushed filter. Arrival time plays no part.
    """
    start = as_utc(as_of).replace(minute=0, second=0, microsecond=0)
    return posts.where(F.col("ts") < F.lit(start))


def count_by_date(mentions: DataFrame) -> DataFrame:
    """``hashtag, day, cnt`` from mentions carrying ``ts``: the daily counts."""
    return (
        mentions.groupBy("hashtag", utc_day(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def hourly_mention_counts(mentions: DataFrame) -> DataFrame:
    """``hashtag, date, count`` per UTC hour (``yyyyMMddHH``)."""
    return (
        mentions.groupBy("hashtag", hour_string_of_index(hour_index(F.col("ts"))).alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_partial_counts(*parts: DataFrame, key: tuple[str, ...] = ("hashtag", "day")) -> DataFrame:
    """Add partial count tables on shared keys; a key in one part keeps its cnt.

    The combination is associative and commutative with the empty table as
    identity, so results never depend on how the input was split.
    """
    if not parts:
        raise ValueError("merge_partial_counts needs at least one table")
    union = parts[0].select(*key, "cnt")
    for p in parts[1:]:
        union = union.unionByName(p.select(*key, "cnt"))
    return union.groupBy(*key).agg(F.sum("cnt").cast("long").alias("cnt"))


def valid_hourly(hourly: DataFrame) -> DataFrame:
    """Batch rows that can be summed: hashtag and count present, real hour."""
    return hourly.where(
        F.col("hashtag").isNotNull() & F.col("count").isNotNull() & is_valid_hour(F.col("date"))
    )


def within_hours(hourly: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows whose ``date`` string lies in ``[start, end)``.

    Valid hour strings sort in time order, so this plain string range is
    exact for valid rows and reaches the Parquet scan as a pushed filter.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end))
    return hourly.where(cond)


def batch_hours(hourly: DataFrame) -> DataFrame:
    """``hashtag, hour, cnt``: valid batch rows summed per hashtag and hour."""
    return (
        valid_hourly(hourly)
        .groupBy("hashtag", F.col("date").alias("hour"))
        .agg(F.sum("count").cast("long").alias("cnt"))
    )


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """``hashtag, day, cnt``: valid hourly counts summed by the day prefix."""
    return (
        valid_hourly(hourly)
        .groupBy("hashtag", F.substring("date", 1, 8).alias("day"))
        .agg(F.sum("count").cast("long").alias("cnt"))
    )


PERIOD_UNITS = ("hour", "day", "week", "month", "quarter", "year")


def period_rollup(hourly: DataFrame, unit: str = "week") -> DataFrame:
    """``hashtag, period, cnt``: valid hourly counts by calendar period.

    ``unit`` is one of :data:`PERIOD_UNITS`; weeks start on Monday. ``period``
    is the ``yyyyMMddHH`` of the period's start in UTC.
    """
    if unit not in PERIOD_UNITS:
        raise ValueError(f"unit must be one of {PERIOD_UNITS}, got {unit!r}")
    v = valid_hourly(hourly)
    day = F.substring("date", 1, 8)
    if unit == "hour":
        period = F.col("date")
    elif unit == "day":
        period = F.concat(day, F.lit("00"))
    elif unit == "week":
        period = F.concat(week_start_day(day), F.lit("00"))
    else:
        start = F.trunc(F.try_to_date(day, "yyyyMMdd"), unit)
        period = F.concat(F.date_format(start, "yyyyMMdd"), F.lit("00"))
    return v.groupBy("hashtag", period.alias("period")).agg(
        F.sum("count").cast("long").alias("cnt")
    )


def period_rollup_hours(hourly: DataFrame, hours: int = 6) -> DataFrame:
    """``hashtag, period, cnt`` in periods of ``hours`` whole hours.

    Periods are aligned to 1970-01-01 00:00 UTC, so any divisor of 24 starts
    a period at every UTC midnight (for 6: 00, 06, 12 and 18).
    """
    if hours < 1:
        raise ValueError("hours must be a positive whole number")
    h = hour_index_of_string(F.col("date"))
    start = h - F.pmod(h, F.lit(hours))
    return (
        valid_hourly(hourly)
        .groupBy("hashtag", start.alias("p"))
        .agg(F.sum("count").cast("long").alias("cnt"))
        .select("hashtag", hour_string_of_index(F.col("p")).alias("period"), "cnt")
    )


def period_total(hourly: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``hashtag, cnt``: valid counts of hours starting in ``[start, end)``.

    ``start`` and ``end`` are hour boundaries (naive values are UTC).
    """
    lo, hi = hour_index_of_datetime(start), hour_index_of_datetime(end)
    if lo > hi:
        raise ValueError("start must not be after end")
    rows = within_hours(hourly, hour_string_of_datetime(start), hour_string_of_datetime(end))
    h = hour_index_of_string(F.col("date"))
    return (
        valid_hourly(rows)
        .where((h >= F.lit(lo)) & (h < F.lit(hi)))
        .groupBy("hashtag")
        .agg(F.sum("count").cast("long").alias("cnt"))
    )


def batch_point_filter(hourly: DataFrame, tag: str) -> DataFrame:
    """Stored rows of one hashtag, matched exactly; the tag is a plain value."""
    return hourly.where(F.col("hashtag") == F.lit(tag))


def batch_point_filter_any(hourly: DataFrame, tags: list[str]) -> DataFrame:
    """Stored rows of any of ``tags``."""
    return hourly.where(F.col("hashtag").isin(list(tags)))


def hourly_to_days(hourly_cnt: DataFrame) -> DataFrame:
    """``hashtag, day, cnt`` from ``hashtag, hour, cnt`` rows."""
    return hourly_cnt.groupBy("hashtag", F.substring("hour", 1, 8).alias("day")).agg(
        F.sum("cnt").cast("long").alias("cnt")
    )


__all__ = [
    "PERIOD_UNITS",
    "batch_hours",
    "batch_point_filter",
    "batch_point_filter_any",
    "complete_hours",
    "count_by_date",
    "daily_rollup",
    "day_of_hour_index",
    "hourly_mention_counts",
    "hourly_to_days",
    "merge_partial_counts",
    "period_rollup",
    "period_rollup_hours",
    "period_total",
    "valid_hourly",
    "within_hours",
]
