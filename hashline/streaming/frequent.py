"""The most frequent hashtags of an endless feed, in memory that doesn't grow.

A summary keeps at most ``size`` counters. Two summaries are merged by adding the counters of
equal hashtags; if more than ``size`` are left, the largest count that has no place is taken off
all of them. A count is therefore never too high, and too low by at most the number of all
mentions over ``size`` plus 1, however the feed is cut or merged.

A summary is a table of ``hashtag, cnt``. The row without a hashtag holds the number of all
mentions. After each micro-batch its summary is merged with the last one and written to
``<path>/batch_id=N/attempt=T``. A micro-batch that is replayed after a restart starts from the
summary before it again, so nothing is counted twice.
"""

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hashline.operators.extract import mentions
from hashline.sources import storage
from hashline.streaming.dedup import once_per_id

SUMMARY = StructType([StructField("hashtag", StringType()), StructField("cnt", LongType())])
#: Counts are off by less than 0.005% of all mentions.
SIZE = 20_000


def summary(said: DataFrame, size: int = SIZE) -> DataFrame:
    """The summary of a table of mentions."""
    return merged(said.rollup("hashtag").agg(F.count("*").alias("cnt")), size=size)


def merged(*summaries: DataFrame, size: int = SIZE) -> DataFrame:
    """One summary for the feeds of all of ``summaries``."""
    rows = summaries[0]
    for other in summaries[1:]:
        rows = rows.unionByName(other)
    total = F.col("hashtag").isNull()
    top = rows.groupBy("hashtag").agg(F.sum("cnt").alias("cnt")).orderBy(total.desc(), F.desc("cnt")).limit(size + 2)
    everything = Window.partitionBy(F.lit(0))  # size + 2 rows at most
    over = F.when(F.count("*").over(everything) == size + 2, F.min("cnt").over(everything)).otherwise(0)
    left = top.select("hashtag", F.when(total, F.col("cnt")).otherwise(F.col("cnt") - over).alias("cnt"))
    return left.where(total | (F.col("cnt") > 0))


def frequent(kept: DataFrame, share: float, size: int = SIZE) -> DataFrame:
    """``hashtag, cnt`` of every hashtag with at least ``share`` of all mentions.

    Hashtags that fall short by less than the error of the counts may be among them.
    """
    all_ = kept.where(F.col("hashtag").isNull()).select(F.col("cnt").alias("all"))
    return (
        kept.where(F.col("hashtag").isNotNull()).join(F.broadcast(all_))  # one row
        .where(F.col("cnt") >= F.col("all") * (share - 1 / (size + 1))).select("hashtag", "cnt")
    )


def _stored(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    folder = storage.newest_attempt(spark, f"{path.rstrip('/')}/batch_id={batch_id}")
    return spark.read.schema(SUMMARY).parquet(folder) if folder else None


def merge_into(path: str, size: int = SIZE):
    """A ``foreachBatch`` function that merges a micro-batch of mentions into the last summary."""

    def write(batch: DataFrame, batch_id: int) -> None:
        now = summary(batch, size)
        before = _stored(batch.sparkSession, path, batch_id - 1)
        rows = now if before is None else merged(before, now, size=size)
        rows.coalesce(1).write.parquet(os.path.join(path, f"batch_id={batch_id}", f"attempt={time.time_ns()}"))

    return write


def start_frequent(
    posts: DataFrame, path: str, checkpoint: str, size: int = SIZE, horizon: str = "1 minute",
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the summary of a post stream that comes in order of ``arrived``.

    Copies of a post have its ``arrived``, so ids are remembered for ``horizon`` only.
    """
    once = once_per_id(posts.select("post_id", "tweet", "arrived"), "post_id", "arrived", horizon)

    writer = mentions(once, carry=()).select("hashtag").writeStream.foreachBatch(merge_into(path, size))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished summary; empty before the first micro-batch has ended."""
    for batch_id in sorted(storage.keyed_subfolders(spark, path, "batch_id"), reverse=True):
        found = _stored(spark, path, batch_id)
        if found is not None:
            return found
    return spark.createDataFrame([], SUMMARY)
