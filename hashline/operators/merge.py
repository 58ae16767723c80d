"""Merging the batch and live views.

The rule: on a key both views hold, the batch count replaces the live one,
even when it is smaller or zero; counts are never added or maximised. Both
inputs are unique on the key, so the full outer join has no fan-out and the
hot hashtag cannot skew it. Any range restriction must be applied to each
input *before* the join: a filter above a full outer join on the coalesced key
cannot be pushed to either side.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.functions.timefmt import day_string, week_start_day


def lambda_merge(batch: DataFrame, speed: DataFrame, key: tuple[str, ...] = ("hashtag", "day")) -> DataFrame:
    """Rows of ``key + cnt`` present in either view, batch winning per key."""
    b = batch.select(*key, F.col("cnt").alias("b_cnt"))
    s = speed.select(*key, F.col("cnt").alias("s_cnt"))
    return b.join(s, list(key), "full").select(
        *key, F.coalesce(F.col("b_cnt"), F.col("s_cnt")).cast("long").alias("cnt")
    )


def hourly_timelines(batch_hours: DataFrame, speed_hours: DataFrame) -> DataFrame:
    """``hashtag, hour, cnt`` with batch hours replacing live hours."""
    return lambda_merge(batch_hours, speed_hours, key=("hashtag", "hour"))


def lambda_merge_hourly(batch_hours: DataFrame, speed_hours: DataFrame) -> DataFrame:
    """Daily rows where batch replaces live per hour, then hours sum to days.

    A partly loaded batch day keeps the newer live hours it lacks.
    """
    merged = hourly_timelines(batch_hours, speed_hours)
    return merged.groupBy("hashtag", F.substring("hour", 1, 8).alias("day")).agg(
        F.sum("cnt").cast("long").alias("cnt")
    )


def day_window(as_of: dt.date, n: int) -> tuple[str, str]:
    """First and last ``yyyyMMdd`` of the ``n`` days ending on ``as_of``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return day_string(as_of - dt.timedelta(days=n - 1)), day_string(as_of)


def within_days(daily: DataFrame, first: str, last: str) -> DataFrame:
    """Daily rows with ``first <= day <= last`` (day strings sort in time order)."""
    return daily.where((F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(last)))


def trailing_timeline(merged: DataFrame, as_of: dt.date, n: int = 10) -> DataFrame:
    """Merged daily rows of the ``n`` days ending on ``as_of``; no zero filling."""
    first, last = day_window(as_of, n)
    return within_days(merged, first, last)


def weekly_timelines(merged: DataFrame) -> DataFrame:
    """``hashtag, week, cnt``: merged daily counts summed per Monday-start week."""
    return merged.groupBy("hashtag", week_start_day(F.col("day")).alias("week")).agg(
        F.sum("cnt").cast("long").alias("cnt")
    )


def view_disagreements(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """``hashtag, day, batch_cnt, speed_cnt`` where both views differ."""
    b = batch.select("hashtag", "day", F.col("cnt").alias("batch_cnt"))
    s = speed.select("hashtag", "day", F.col("cnt").alias("speed_cnt"))
    return b.join(s, ["hashtag", "day"], "inner").where(
        F.col("batch_cnt") != F.col("speed_cnt")
    )
