"""Daily publishing of both views as one pair, and answers from the pair of a request's day.

The pair of a day is published when the day begins. Its batch half has the days before the last
Monday, as counted that Monday; its live half has the days since. Only posts that had arrived
by then count, so one stored table of counts by arrival serves every pair.
"""

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline.functions.timefmt import day_string, hour_index, hour_string_of_index, utc_day
from hashline.functions.timeline_json import timeline_json
from hashline.operators import extract
from hashline.operators.requests import request_keys
from hashline.operators.timelines import EMPTY_TIMELINE
from hashline.sources import batch_view, view_pair


def counts_by_arrival(posts: DataFrame) -> DataFrame:
    """``hashtag, date, arrived, n``: mentions by their hour and by the day their post arrived."""
    said = extract.mentions(posts, carry=("ts", "arrived")).distinct()
    hour = hour_string_of_index(hour_index(F.col("ts")))
    return said.groupBy("hashtag", hour.alias("date"), utc_day(F.col("arrived")).alias("arrived")).agg(F.count("*").alias("n"))


def build_batch_half(counts: DataFrame, root: str, name: str, monday: str) -> str:
    """Hours before ``monday`` from posts that had arrived by then, as a batch-view build."""
    hours = counts.where((F.col("arrived") < monday) & (F.col("date") < monday + "00")).groupBy("hashtag", "date")
    rows = hours.agg(F.sum("n").cast("int").alias("count")).withColumn("label", F.lit("hour"))
    return batch_view.build_batch_view(rows, root, name)


def write_live_half(counts: DataFrame, root: str, monday: str, day: str) -> str:
    """Days from ``monday`` on from posts that arrived before ``day``, as a live snapshot."""
    since = counts.where((F.col("arrived") < day) & (F.col("date") >= monday + "00"))
    daily = since.groupBy("hashtag", F.substring("date", 1, 8).alias("day")).agg(F.sum("n").alias("cnt"))
    return view_pair.write_live_snapshot(daily, root)


def answers_by_day(spark: SparkSession, requests: DataFrame, posts: DataFrame, name: str, root: str) -> DataFrame:
    """``request_id, pos, hashtag, pair, result``: each key's timeline in the pair of its request's day.

    Publishes a pair for every day that has requests, one after the other, under ``name``.
    """
    counts_by_arrival(posts).write.parquet(os.path.join(root, "counts"))
    counts = spark.read.parquet(os.path.join(root, "counts"))
    received = requests.groupBy("request_id").agg(utc_day(F.min("received")).alias("pair"))
    keys = request_keys(requests).join(received, "request_id")
    builds: dict[str, str] = {}
    opened = []
    for row in received.select("pair").distinct().orderBy("pair").collect():
        day = dt.datetime.strptime(row.pair, "%Y%m%d").date()
        monday = day_string(day - dt.timedelta(days=day.weekday()))
        if monday not in builds:
            builds[monday] = build_batch_half(counts, root, name, monday)
        view_pair.publish_pair(spark, name, row.pair, builds[monday], write_live_half(counts, root, monday, row.pair))
        opened.append(view_pair.labelled_days(view_pair.open_pair(spark, name)))
    if not opened:
        return keys.withColumn("result", F.lit(EMPTY_TIMELINE)).select("request_id", "pos", "hashtag", "pair", "result")
    days = functools.reduce(DataFrame.unionByName, opened)
    asked = days.join(keys.select("hashtag", "pair").distinct(), ["hashtag", "pair"], "left_semi")
    timelines = asked.groupBy("hashtag", "pair").agg(timeline_json(F.collect_list(F.struct("day", "cnt"))).alias("result"))
    return keys.join(timelines, ["hashtag", "pair"], "left").select(
        "request_id", "pos", "hashtag", "pair", F.coalesce("result", F.lit(EMPTY_TIMELINE)).alias("result")
    )
