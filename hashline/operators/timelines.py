"""Timelines as one JSON object per hashtag.

A timeline gathers a hashtag's merged days into one value. The group size is
bounded by the number of distinct days in the data (not by mention volume), so
even the hottest hashtag yields one small array.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.functions.timeline_json import timeline_json

EMPTY_TIMELINE = "{}"


def sorted_timelines(merged: DataFrame) -> DataFrame:
    """``hashtag, result``: each hashtag's days in ascending order as JSON."""
    return merged.groupBy("hashtag").agg(
        timeline_json(F.collect_list(F.struct("day", "cnt"))).alias("result")
    )


def top_per_day(daily: DataFrame, n: int) -> DataFrame:
    """``day, rank, hashtag, cnt`` of the ``n`` largest counts above 0 of each day.

    Equal counts rank by hashtag, compared by code point. Spark keeps ``n`` rows of a day
    for each task before it brings them together.
    """
    order = Window.partitionBy("day").orderBy(F.desc("cnt"), "hashtag")
    ranked = daily.where(F.col("cnt") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("day", "rank", "hashtag", "cnt")
