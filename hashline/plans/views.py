"""The two views as DataFrames built from the input tables.

The live (speed) view is the daily mention count of all posts; the batch view
is the hourly count table rolled up to days. Jobs that answer requests take
these two DataFrames, so a deployment can swap in the saved live view of a
streaming job or the published batch view without changing the answering plan.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.operators.counts import (
    batch_hours,
    count_by_date,
    daily_rollup,
    hourly_mention_counts,
    within_hours,
)
from hashline.operators.extract import unique_mentions
from hashline.functions.timefmt import as_utc


def _day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def posts_between(posts: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Posts whose UTC day lies in ``[first, last]``, as a pushed ``ts`` range."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("ts") >= F.lit(_day_start(first)))
    if last is not None:
        cond = cond & (F.col("ts") < F.lit(_day_start(last + dt.timedelta(days=1))))
    return posts.where(cond)


def speed_daily(posts: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Live view ``hashtag, day, cnt`` of posts, optionally for days in a range."""
    return count_by_date(unique_mentions(posts_between(posts, first, last)))


def speed_hourly(posts: DataFrame) -> DataFrame:
    """Live hourly view ``hashtag, hour, cnt``."""
    return hourly_mention_counts(unique_mentions(posts)).select(
        "hashtag", F.col("date").alias("hour"), F.col("count").alias("cnt")
    )


def batch_daily(hourly: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Batch view rolled up to ``hashtag, day, cnt``, optionally for a day range."""
    start = first.strftime("%Y%m%d") + "00" if first else None
    end = (last + dt.timedelta(days=1)).strftime("%Y%m%d") + "00" if last else None
    return daily_rollup(within_hours(hourly, start, end))


def batch_hourly(hourly: DataFrame) -> DataFrame:
    """Batch view summed per ``hashtag, hour``."""
    return batch_hours(hourly)


def utc_date(moment: dt.datetime) -> dt.date:
    return as_utc(moment).date()
