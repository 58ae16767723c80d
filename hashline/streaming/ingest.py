"""Ingest: posts read as a stream in bounded micro-batches, each with its UTC day.

This is the first step of the live jobs: the file stream of
:mod:`hashline.streaming.sources` takes at most a set number of new files per
micro-batch, and every delivered row gets the ``yyyyMMdd`` day of its ``ts``
(never the clock at read time, so a replay or a late file dates rows the same
way). Copies are kept; removing them is the job of the counting and archiving
steps. Written through Spark's file sink, whose log commits each micro-batch
once, every delivered row is stored exactly once across stops and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashline import schemas
from hashline.functions.timefmt import utc_day


def dated_posts(posts: DataFrame) -> DataFrame:
    """``post_id, ts, arrived, user_id, tweet, day`` of every delivered row."""
    return posts.select("post_id", "ts", "arrived", "user_id", "tweet").withColumn(
        "day", utc_day(F.col("ts"))
    )


def start_ingest(posts: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the dated rows of the post stream ``posts`` to Parquet at ``out_path``."""
    writer = (
        dated_posts(posts)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The committed rows of an ingest sink."""
    return spark.read.schema(schemas.INGESTED).parquet(out_path)
