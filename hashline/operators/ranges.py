"""Totals over a range of hours of each request's own, from stored running totals.

A running total holds, for every hour in which a hashtag has a count, the sum of its counts up
to the end of that hour. The total of a range is then the difference of two of them, however
long the range is. Each boundary that is asked for is looked up once per hashtag, so a
hashtag's lookups are bounded by the number of hours, not of requests.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.functions.timefmt import hour_index_of_string
from hashline.operators.counts import batch_hours
from hashline.operators.requests import restrict

RANGE = ["hashtag", "start", "end"]


def running_totals(hourly: DataFrame) -> DataFrame:
    """``hashtag, hour, upto``: the sum of valid counts up to the end of ``hour``.

    ``hour`` is in whole hours since 1970-01-01 00:00 UTC.
    """
    upto = F.sum("cnt").over(Window.partitionBy("hashtag").orderBy("hour"))
    rows = batch_hours(hourly).select("hashtag", hour_index_of_string(F.col("hour")).alias("hour"), "cnt")
    return rows.select("hashtag", "hour", upto.alias("upto"))


def range_totals(keys: DataFrame, totals: DataFrame) -> DataFrame:
    """``keys`` with ``cnt``, the total of ``hashtag`` over hours from ``start`` on and before ``end``.

    Hashtags without running totals, and ranges without counts, have 0.
    """
    asked = keys.select(*RANGE).distinct()
    bounds = asked.select("hashtag", F.explode(F.array("start", "end")).alias("bound")).distinct()
    # The total before a boundary is the newest one up to the hour before it.
    lookups = bounds.select("hashtag", (F.col("bound") - 1).alias("hour"), "bound")
    newest = Window.partitionBy("hashtag").orderBy("hour").rangeBetween(Window.unboundedPreceding, 0)
    known = restrict(totals, bounds).unionByName(lookups, allowMissingColumns=True)
    before = (
        known.withColumn("before", F.last("upto", ignorenulls=True).over(newest))
        .where(F.col("bound").isNotNull() & F.col("before").isNotNull())
        .select("hashtag", "bound", "before")
    )
    low = before.select("hashtag", F.col("bound").alias("start"), F.col("before").alias("low"))
    high = before.select("hashtag", F.col("bound").alias("end"), F.col("before").alias("high"))
    found = asked.join(high, ["hashtag", "end"]).join(low, ["hashtag", "start"], "left")
    found = found.select(*RANGE, (F.col("high") - F.coalesce("low", F.lit(0))).alias("cnt"))
    return keys.join(found, RANGE, "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)).cast("long"))
