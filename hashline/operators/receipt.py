"""Timelines as they stood when each request was received.

Counting anew for every request would read a hashtag's mentions once per request. Mentions
are instead counted by hour of arrival, and a running total gives each hour the count that
came before it. Most of a timeline is then the same for all requests of an hour, and is put together
once for them. Only days that the batch view doesn't have, and that were mentioned within that very
hour, are counted for each request, from the mentions of these hours alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.functions.timefmt import day_of_hour_index, hour_index, utc_day
from hashline.functions.timeline_json import timeline_json
from hashline.operators.extract import mentions
from hashline.operators.requests import ROWS_PER_TASK, request_keys, restrict

KEY = ["request_id", "pos"]
DAYS = "array<struct<day:string,cnt:bigint>>"


def arrivals(said: DataFrame) -> DataFrame:
    """``hashtag, day, at, n``: that ``n`` mentions of a day arrived at a moment, in one row or several.

    ``said`` has ``post_id, pos, hashtag, ts, arrived``. Copies of a post count once, from the
    first arrival on. Few mentions share a moment, so adding them up here would only take memory.
    """
    once = said.groupBy("post_id", "pos", "hashtag", "ts").agg(F.min("arrived").alias("at"))
    return once.select("hashtag", utc_day(F.col("ts")).alias("day"), "at", F.lit(1).cast("long").alias("n"))


def days_by_hour(hours: DataFrame, steps: DataFrame, batch_daily: DataFrame) -> DataFrame:
    """``hashtag, hour, days``: what is known of a hashtag's days in each of ``hours``, as ``day, cnt, settled``.

    ``hours`` has ``hashtag, hour``. The batch view's count settles a day before that of the hour. Any other
    day has the mentions that had arrived when the hour began, and is settled if none came during it.

    All that came in for a day is one value, and all days of a hashtag are one too. Their size follows the hours
    that the data covers and not the number of mentions, and no row is made for each day of each hour.
    """
    hourly = steps.groupBy("hashtag", "day", "hour").agg(F.sum("n").alias("n"))
    live = hourly.groupBy("hashtag", "day").agg(
        F.min("hour").alias("began"), F.max("hour").alias("ended"), F.sum("n").alias("total"), F.collect_list(F.struct("hour", "n")).alias("came")
    )
    day = F.struct("day", "began", "ended", "total", "came", F.col("cnt").alias("batch"))
    days = live.join(batch_daily, ["hashtag", "day"], "full").groupBy("hashtag").agg(F.collect_list(day).alias("days"))

    hour, today = F.col("hour"), F.col("today")
    in_batch = lambda d: d["batch"].isNotNull() & (d["day"] < today)
    earlier = lambda d: F.aggregate(F.filter(d["came"], lambda c: c["hour"] < hour), F.lit(0).cast("long"), lambda n, c: n + c["n"])
    count = lambda d: F.when(in_batch(d), d["batch"]).when(d["ended"] < hour, d["total"]).otherwise(earlier(d))
    settled = lambda d: in_batch(d) | (d["ended"] < hour) | ~F.exists(d["came"], lambda c: c["hour"] == hour)
    known = F.transform(
        F.filter("days", lambda d: in_batch(d) | (d["began"] <= hour)),
        lambda d: F.struct(d["day"].alias("day"), count(d).alias("cnt"), settled(d).alias("settled")),
    )
    return hours.withColumn("today", day_of_hour_index(hour)).join(days, "hashtag").select("hashtag", "hour", known.alias("days"))


def received_keys(requests: DataFrame) -> DataFrame:
    """``request_id, pos, hashtag, received`` of each request, copies once."""
    received = requests.groupBy("request_id").agg(F.min("received").alias("received"))
    return request_keys(requests).join(received, "request_id")


def answers_from_steps(
    keys: DataFrame, steps: DataFrame, batch_daily: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``request_id, pos, hashtag, result``: each key's timeline at the request's ``received``.

    ``keys`` has ``request_id, pos, hashtag, received`` and ``steps`` is a table of :func:`arrivals`.
    The batch side holds the days before the day of receipt, and its count replaces the live one.
    A hashtag that more than ``rows_per_task`` keys name within an hour is spread over slots, and
    what is known of that hour is copied to each of them.
    """
    asked = keys.withColumn("hour", hour_index(F.col("received")))
    steps = steps.withColumn("hour", hour_index(F.col("at")))
    hours = asked.groupBy("hashtag", "hour").agg(F.ceil(F.count("*") / rows_per_task).alias("slots"))

    hot = F.broadcast(hours.where("slots > 1"))  # at most keys / rows_per_task rows
    slots = F.coalesce("slots", F.lit(1))
    spread = lambda rows: rows.join(hot, ["hashtag", "hour"], "left").withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1))).drop("slots")
    own = F.pmod(F.xxhash64("request_id", "pos"), slots)
    asked = asked.join(hot, ["hashtag", "hour"], "left").withColumn("slot", own).drop("slots")
    days = days_by_hour(hours.drop("slots"), steps, batch_daily)
    known = asked.join(spread(days), ["hashtag", "hour", "slot"], "left")

    place = ["hashtag", "hour", "slot", "day"]
    changing = known.withColumn("open", F.explode(F.filter("days", lambda d: ~d["settled"])))
    moments = changing.select(*KEY, *place[:3], "open.day", F.col("open.cnt").alias("before"), F.col("received").alias("at"))
    within = spread(steps.join(hours.drop("slots"), ["hashtag", "hour"], "left_semi")).select(*place, "at", "n")
    up_to = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = moments.unionByName(within, allowMissingColumns=True).withColumn(
        "cnt", F.col("before") + F.coalesce(F.sum("n").over(up_to), F.lit(0))
    )
    counted = counted.where("request_id is not null and cnt > 0")
    counted = counted.groupBy(*KEY).agg(F.collect_list(F.struct("day", "cnt")).alias("counted"))

    settled = F.transform(F.filter("days", lambda d: d["settled"]), lambda d: F.struct(d["day"].alias("day"), d["cnt"].alias("cnt")))
    both = F.concat(*(F.coalesce(c, F.array().cast(DAYS)) for c in (settled, F.col("counted"))))
    return known.join(counted, KEY, "left").select(*KEY, "hashtag", timeline_json(both).alias("result"))


def answers_at_receipt(
    requests: DataFrame, posts: DataFrame, batch_daily: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``request_id, pos, hashtag, result`` of all requests, from the posts themselves."""
    keys = received_keys(requests)
    steps = arrivals(restrict(mentions(posts, carry=("ts", "arrived")), keys))
    return answers_from_steps(keys, steps, batch_daily, rows_per_task)
