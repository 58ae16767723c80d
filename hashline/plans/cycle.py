"""The batch side's regular work: recounts that replace part of the published view.

A recount reads the post archive, which the post stream fills. What it counts is cut off by
arrival, so a run that starts late gives the counts that it would have given on time.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline.functions.timefmt import as_utc, hour_string_of_datetime, utc_day
from hashline.operators import counts, extract
from hashline.sources import batch_view, view_parts
from hashline.streaming import archive


def _view_rows(posts: DataFrame) -> DataFrame:
    """Batch-view rows of archived posts, which the archive holds once each."""
    hourly = counts.hourly_mention_counts(extract.mentions(posts))
    return hourly.select(F.lit("hour").alias("label"), "date", F.col("count").cast("int").alias("count"), "hashtag")


def batch_run(
    spark: SparkSession, archive_path: str, name: str, root: str, first: dt.datetime, due: dt.datetime,
    buckets: int | None = None,
) -> str:
    """Recount the hours from ``first`` up to ``due`` and publish them in batch view ``name``.

    Posts that arrived before ``due`` count. The recount replaces every count of the view for
    ``first`` and later; earlier hours stay as they are, unread. Returns the new version.
    """
    first, due = as_utc(first), as_utc(due)
    posts = archive.read_archive(spark, archive_path, f"{due:%Y%m%d}", f"{first:%Y%m%d}", arrival=True)
    posts = posts.where((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(due)) & (F.col("arrived") < F.lit(due)))
    build = batch_view.build_batch_view(_view_rows(posts), root, name, buckets)
    return view_parts.replace_hours(spark, name, build, first_hour=hour_string_of_datetime(first))


def recount_days(
    spark: SparkSession, posts: DataFrame, days: list[str], name: str, root: str, buckets: int | None = None
) -> DataFrame:
    """Count ``days`` of batch view ``name`` again from ``posts``, all archived posts of those days.

    Returns ``hashtag, date, old_count, new_count`` of what changed. Nothing is published if no count differs.
    """
    build = batch_view.build_batch_view(_view_rows(posts), root, name, buckets)
    old = batch_view.open_batch_view(spark, name, fail_fast=True).where(F.substring("date", 1, 8).isin(days))
    new_count = F.coalesce(F.col("n.count"), F.lit(0)).cast("long")
    old_count = F.coalesce(F.col("o.cnt"), F.lit(0)).cast("long")
    sums = counts.batch_hours(old).withColumnRenamed("hour", "date")
    changed = (
        sums.alias("o").join(spark.table(build).alias("n"), ["hashtag", "date"], "full")
        .select("hashtag", "date", old_count.alias("old_count"), new_count.alias("new_count"))
        .where("old_count <> new_count")
    )
    if not changed.isEmpty():
        view_parts.replace_hours(spark, name, build, days=days)
    return changed


def correct_late(
    spark: SparkSession, archive_path: str, name: str, root: str, late: DataFrame, before: dt.datetime,
    buckets: int | None = None,
) -> DataFrame:
    """Add late posts to batch view ``name``; returns ``hashtag, date, old_count, new_count`` of what changed.

    ``late`` has the ``ts`` of posts that reached the archive since the view was counted; the view
    holds hours before ``before``. Only the days that they belong to are recounted, read and
    written. Nothing is published if no count differs.
    """
    before = as_utc(before)
    days = [r.day for r in late.where(F.col("ts") < F.lit(before)).select(utc_day(F.col("ts")).alias("day")).distinct().collect()]
    posts = archive.read_archive(spark, archive_path, days=days, arrival=True).where(F.col("ts") < F.lit(before))
    return recount_days(spark, posts, days, name, root, buckets)
