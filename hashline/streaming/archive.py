"""The raw archive: every post once, appended by a stream, partitioned by day.

The stream deduplicates on ``post_id`` and writes through Spark's file sink,
whose metadata log in the output folder commits each micro-batch exactly
once: a replayed batch after a restart is not stored twice, and batch readers
of the folder see only committed files. The partition is the UTC day of
``ts``, not the source's own date column, so late posts land on their day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashline import schemas
from hashline.functions.timefmt import utc_day
from hashline.streaming.dedup import once_per_id


def archive_rows(posts: DataFrame, redelivery_horizon: str | None = None, arrival: bool = False) -> DataFrame:
    """``post_id, ts, user_id, tweet, day`` of each post once, and ``arrived`` if ``arrival`` is set.

    ``redelivery_horizon`` bounds the deduplication state as in
    :mod:`hashline.streaming.dedup`.
    """
    rows = posts.select("post_id", "ts", "user_id", "tweet", "arrived")
    once = once_per_id(rows, "post_id", "arrived", redelivery_horizon)
    return (once if arrival else once.drop("arrived")).withColumn("day", utc_day(F.col("ts")))


def start_archive(
    posts: DataFrame,
    archive_path: str,
    checkpoint: str,
    available_now: bool = True,
    redelivery_horizon: str | None = None,
    arrival: bool = False,
) -> StreamingQuery:
    """Append the post stream to the archive; ``arrival`` keeps when each post arrived."""
    writer = (
        archive_rows(posts, redelivery_horizon, arrival)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("day")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(archive_path)


def append_posts(posts: DataFrame, archive_path: str) -> None:
    """Append a batch of posts with their arrival; none of them may be in the archive yet."""
    posts.select("post_id", "ts", "user_id", "tweet", "arrived").distinct().withColumn(
        "day", utc_day(F.col("ts"))
    ).write.mode("append").partitionBy("day").parquet(archive_path)


def read_archive(
    spark: SparkSession,
    archive_path: str,
    last_day: str | None = None,
    first_day: str | None = None,
    days: list[str] | None = None,
    arrival: bool = False,
) -> DataFrame:
    """The archive with ``day`` kept as its 8-character string.

    ``first_day`` and ``last_day`` (``yyyyMMdd``) bound the days, and ``days`` names them; the
    conditions are on the partition column, so the files of other days are never read.
    ``arrival`` adds the column ``arrived`` of an archive that has it.
    """
    schema = schemas.ARCHIVE_WITH_ARRIVAL if arrival else schemas.ARCHIVE
    rows = spark.read.schema(schema).parquet(archive_path)
    if last_day is not None:
        rows = rows.where(F.col("day") <= F.lit(last_day))
    if first_day is not None:
        rows = rows.where(F.col("day") >= F.lit(first_day))
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    return rows
