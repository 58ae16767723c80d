"""End-to-end batch jobs over a folder of input tables.

Each job takes a session and the folder holding ``posts``, ``hourly_counts``,
``count_lines`` and ``requests`` and returns a DataFrame; nothing is collected.
Keyword parameters carry the example settings of the timeline service (an
``as_of`` time, a window length, a tag) and can be changed per call. Jobs that
write tables put them under the session's shared ``spark.checkpoint.dir``.
"""

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline.functions.text import HASHTAG_MARK
from hashline.functions.timefmt import hour_index
from hashline.operators import authors, counts, extract, merge, ranges, receipt, related, requests as req, timelines
from hashline.plans import cycle, pairs, views
from hashline.plans.workspace import run_dir
from hashline.sources import batch_view, by_hashtag, count_files, tables
from hashline.streaming import archive, speed_view

AS_OF = dt.datetime(2024, 3, 27, 8, 30, tzinfo=dt.timezone.utc)
TRAILING_AS_OF = dt.date(2024, 3, 31)
TRAILING_DAYS = 10
TOP_PER_DAY = 10
RELATED_HASHTAGS = 10
RETENTION_DAYS = 7
POINT_TAG = "bigmatch"
PERIOD_START = dt.datetime(2024, 2, 12, 0, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2024, 2, 19, 6, tzinfo=dt.timezone.utc)
LATE_CUT = dt.datetime(2024, 3, 25, tzinfo=dt.timezone.utc)
RANGE_HOURS = 240
BATCH_VIEW_NAME = "hashtags_batch"
TIMELINES_NAME = "hashtags_timelines"


# Words and mentions ---------------------------------------------------------

def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's non-empty words with their positions."""
    return extract.tokenize_posts(tables.posts(spark, tables_dir))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag mention with its position and the post's UTC day."""
    return extract.extract_hashtags(tables.posts(spark, tables_dir))


def count_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mention counts per hashtag: the content of the live view."""
    return views.speed_daily(tables.posts(spark, tables_dir))


def hourly_mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mention counts per hashtag from all posts."""
    return counts.hourly_mention_counts(extract.unique_mentions(tables.posts(spark, tables_dir)))


def complete_hours(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Posts of finished hours as of ``as_of``, one row per post."""
    p = counts.complete_hours(tables.posts(spark, tables_dir), as_of)
    return extract.unique_posts(p, "ts", "tweet")


# Batch-side roll-ups --------------------------------------------------------

def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batch totals per hashtag."""
    return counts.daily_rollup(tables.hourly_counts(spark, tables_dir))


def period_rollup(spark: SparkSession, tables_dir: str, unit: str = "week") -> DataFrame:
    """Batch totals per hashtag and calendar period (weeks by default)."""
    return counts.period_rollup(tables.hourly_counts(spark, tables_dir), unit)


def period_rollup_hours(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Batch totals per hashtag in periods of ``hours`` hours."""
    return counts.period_rollup_hours(tables.hourly_counts(spark, tables_dir), hours)


def period_total(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = PERIOD_START,
    end: dt.datetime = PERIOD_END,
) -> DataFrame:
    """Batch totals per hashtag over the hours in ``[start, end)``."""
    return counts.period_total(tables.hourly_counts(spark, tables_dir), start, end)


def batch_point_filter(spark: SparkSession, tables_dir: str, tag: str = POINT_TAG) -> DataFrame:
    """Stored batch rows of one hashtag."""
    return counts.batch_point_filter(tables.hourly_counts(spark, tables_dir), tag)


# Merges ---------------------------------------------------------------------

def _views(spark: SparkSession, tables_dir: str, first=None, last=None):
    b = views.batch_daily(tables.hourly_counts(spark, tables_dir), first, last)
    s = views.speed_daily(tables.posts(spark, tables_dir), first, last)
    return b, s


def lambda_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily timeline rows, batch counts replacing live ones per day."""
    return merge.lambda_merge(*_views(spark, tables_dir))


def lambda_merge_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily timeline rows, batch counts replacing live ones per hour."""
    return merge.lambda_merge_hourly(
        views.batch_hourly(tables.hourly_counts(spark, tables_dir)),
        views.speed_hourly(tables.posts(spark, tables_dir)),
    )


def hourly_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-grain timeline rows, batch hours replacing live hours."""
    return merge.hourly_timelines(
        views.batch_hourly(tables.hourly_counts(spark, tables_dir)),
        views.speed_hourly(tables.posts(spark, tables_dir)),
    )


def trailing_timeline(
    spark: SparkSession, tables_dir: str, as_of: dt.date = TRAILING_AS_OF, n: int = TRAILING_DAYS
) -> DataFrame:
    """Merged daily rows of the ``n`` days ending on ``as_of``.

    The day range is pushed into both views before the merge.
    """
    first = as_of - dt.timedelta(days=n - 1)
    return merge.trailing_timeline(merge.lambda_merge(*_views(spark, tables_dir, first, as_of)), as_of, n)


def weekly_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly totals of the merged daily timeline."""
    return merge.weekly_timelines(lambda_merge(spark, tables_dir))


def view_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag days where both views have a count and the counts differ."""
    return merge.view_disagreements(*_views(spark, tables_dir))


def retained_speed_daily(posts: DataFrame, as_of: dt.date, retention_days: int) -> DataFrame:
    """The live view as kept by a rolling retention of ``retention_days``."""
    return views.speed_daily(posts, as_of - dt.timedelta(days=retention_days - 1), as_of)


def lambda_merge_retained(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = TRAILING_AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Daily merge when the live side keeps only the last ``retention_days``."""
    live = retained_speed_daily(tables.posts(spark, tables_dir), as_of, retention_days)
    return merge.lambda_merge(views.batch_daily(tables.hourly_counts(spark, tables_dir)), live)


def write_timelines(timeline_rows: DataFrame, path: str) -> DataFrame:
    """Write ``hashtag, result`` rows as a Parquet table and read it back."""
    timeline_rows.write.mode("errorifexists").parquet(path)
    return timeline_rows.sparkSession.read.parquet(path)


def sorted_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag's merged timeline as JSON, written as a table."""
    path = os.path.join(run_dir(spark, "timelines"), "timelines")
    return write_timelines(timelines.sorted_timelines(lambda_merge(spark, tables_dir)), path)


def store_by_hashtag(rows: DataFrame, root: str, name: str, *order: str, buckets: int | None = None) -> str:
    """Store ``rows`` as a table bucketed and sorted by hashtag, then by ``order``; return its name.

    A lookup of one hashtag reads that hashtag's bucket alone.
    """
    version = batch_view.new_version_name(name)
    by_hashtag.write(rows, os.path.join(root, version), version, *order, buckets=buckets)
    return version


def daily_top_hashtags(spark: SparkSession, tables_dir: str, n: int = TOP_PER_DAY) -> DataFrame:
    """The ``n`` most mentioned hashtags of each day of the merged timelines."""
    return timelines.top_per_day(lambda_merge(spark, tables_dir), n)


def related_hashtags(spark: SparkSession, tables_dir: str, n: int = RELATED_HASHTAGS) -> DataFrame:
    """For each hashtag the ``n`` others that the most posts name together with it."""
    return related.related_hashtags(tables.posts(spark, tables_dir), n)


# Requests -------------------------------------------------------------------

def request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's hashtags with their positions."""
    return req.request_keys(tables.requests(spark, tables_dir))


def speed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily counts of each requested hashtag, or nulls."""
    keys = request_keys(spark, tables_dir)
    return req.lookup(keys, views.speed_daily(tables.posts(spark, tables_dir)))


def batch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batch totals of each requested hashtag, or nulls."""
    keys = request_keys(spark, tables_dir)
    return req.lookup(keys, views.batch_daily(tables.hourly_counts(spark, tables_dir)))


def answer_with_views(
    spark: SparkSession,
    tables_dir: str,
    keys: DataFrame,
    batch_source: str | None = None,
    fail_fast: bool = False,
    first: dt.date | None = None,
    last: dt.date | None = None,
    tags: list[str] | None = None,
) -> DataFrame:
    """Answers for ``keys``; the batch view opens fail-soft from ``batch_source``.

    ``batch_source`` is a catalog name of a published batch view; by default the
    ``hourly_counts`` table of ``tables_dir`` is opened as the batch view.
    ``tags``, when the caller knows every hashtag the keys name (one call's
    arguments), narrows both views before anything else: an ``IN`` filter
    pushed to the batch scan (and its buckets) and a text pre-filter on posts.
    """
    if batch_source is None:
        hourly = batch_view.open_batch_view_path(
            spark, tables.table_path(tables_dir, "hourly_counts"), fail_fast
        )
    else:
        hourly = batch_view.open_batch_view(spark, batch_source, fail_fast)
    posts = tables.posts(spark, tables_dir)
    if tags is not None:
        hourly = counts.batch_point_filter_any(hourly, tags)
        posts = extract.posts_mentioning(posts, tags)
    b = views.batch_daily(hourly, first, last)
    s = views.speed_daily(posts, first, last)
    return req.answer_requests(keys, b, s)


def answer_from_saved_views(
    spark: SparkSession,
    keys: DataFrame,
    batch_view_name: str,
    live_view_path: str,
    live_snapshots_path: str | None = None,
    fail_fast: bool = False,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Answers for ``keys`` from the views as deployed.

    The batch side is the published batch view ``batch_view_name`` (opened
    fail-soft unless ``fail_fast``); the live side is the view the streaming
    job saves at ``live_view_path``, read through its newest snapshot when
    ``live_snapshots_path`` is given. Nothing is recounted from posts, so the
    cost follows the two views, not the post archive.
    """
    hourly = batch_view.open_batch_view(spark, batch_view_name, fail_fast)
    live = speed_view.read_speed_view(spark, live_view_path, "day", live_snapshots_path)
    if first is not None or last is not None:
        live = merge.within_days(
            live,
            first.strftime("%Y%m%d") if first else "",
            last.strftime("%Y%m%d") if last else "99999999",
        )
    return req.answer_requests(keys, views.batch_daily(hourly, first, last), live)


def answer_from_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request answers looked up in the stored table of every hashtag's timeline."""
    rows = timelines.sorted_timelines(lambda_merge(spark, tables_dir))
    table = store_by_hashtag(rows, run_dir(spark, "timelines"), TIMELINES_NAME)
    return req.answers_from_timelines(request_keys(spark, tables_dir), spark.table(table))


def answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request key's merged timeline JSON."""
    return answer_with_views(spark, tables_dir, request_keys(spark, tables_dir))


def answers_at_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request key's timeline as it stood when the request was received."""
    return receipt.answers_at_receipt(
        tables.requests(spark, tables_dir), tables.posts(spark, tables_dir), daily_rollup(spark, tables_dir)
    )


def batch_view_failsoft(
    spark: SparkSession, tables_dir: str, fail_fast: bool = False, view_name: str | None = None
) -> DataFrame:
    """Answers when the batch view is missing: from live counts, or an error.

    ``view_name`` defaults to a name that was never published.
    """
    name = view_name or f"{BATCH_VIEW_NAME}_missing_{uuid.uuid4().hex[:8]}"
    return answer_with_views(spark, tables_dir, request_keys(spark, tables_dir), name, fail_fast)


def request_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reply per request: its results in the order the hashtags were named."""
    return req.request_responses(tables.requests(spark, tables_dir), answer_requests(spark, tables_dir))


def project_result(spark: SparkSession, tables_dir: str, args: str = POINT_TAG) -> DataFrame:
    """One timeline call: the answers to ``args``, result column only."""
    keys = req.keys_of_args(spark, args)
    tags = req.tags_of_args(args)
    return req.project_result(answer_with_views(spark, tables_dir, keys, tags=tags))


def recent_answers(
    spark: SparkSession, tables_dir: str, as_of: dt.date = TRAILING_AS_OF, n: int = TRAILING_DAYS
) -> DataFrame:
    """Request answers limited to the ``n`` days ending on ``as_of``."""
    first = as_of - dt.timedelta(days=n - 1)
    return answer_with_views(spark, tables_dir, request_keys(spark, tables_dir), first=first, last=as_of)


def range_totals(spark: SparkSession, tables_dir: str, hours: int = RANGE_HOURS) -> DataFrame:
    """Each request key's batch total over the ``hours`` whole hours before its request.

    Answered from running totals, which are stored by hashtag first.
    """
    totals = ranges.running_totals(tables.hourly_counts(spark, tables_dir))
    stored = spark.table(store_by_hashtag(totals, run_dir(spark, "running-totals"), "hashtags_running_totals", "hour"))
    requests = tables.requests(spark, tables_dir)
    end = requests.groupBy("request_id").agg(hour_index(F.min("received")).alias("end"))
    keys = req.request_keys(requests).join(end, "request_id").withColumn("start", F.col("end") - hours)
    return ranges.range_totals(keys, stored).select("request_id", "pos", "hashtag", "cnt")


def answers_by_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request answers from the pair of views that was published on the day of the request."""
    name = f"hashtags_pair_{uuid.uuid4().hex[:8]}"
    return pairs.answers_by_day(
        spark, tables.requests(spark, tables_dir), tables.posts(spark, tables_dir), name, run_dir(spark, "view-pairs")
    )


def weekly_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors used each hashtag in each week, from stored hourly summaries."""
    path = os.path.join(run_dir(spark, "authors"), "hourly")
    authors.hourly_authors(tables.posts(spark, tables_dir)).write.parquet(path)
    return authors.weekly_authors(spark.read.parquet(path))


# Batch view builds ----------------------------------------------------------

def late_posts_recount(spark: SparkSession, tables_dir: str, cut: dt.datetime = LATE_CUT) -> DataFrame:
    """Hourly counts that change when posts that arrived after ``cut`` are added to the batch view.

    The posts that had arrived by ``cut`` are archived, counted and published; then the late
    ones reach the archive and the view is corrected.
    """
    posts, root = tables.posts(spark, tables_dir), run_dir(spark, "late-posts")
    path, name = os.path.join(root, "archive"), f"{BATCH_VIEW_NAME}_{uuid.uuid4().hex[:8]}"
    archive.append_posts(posts.where(F.col("arrived") < F.lit(cut)), path)
    cycle.batch_run(spark, path, name, root, dt.datetime(1970, 1, 1), cut)
    later = posts.where(F.col("arrived") >= F.lit(cut))
    archive.append_posts(later, path)
    return cycle.correct_late(spark, path, name, root, later, cut)


def hourly_counts_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of a count-file delivery; bad lines go to a quarantine table."""
    good, _ = load_delivery(spark, tables.count_lines(spark, tables_dir), run_dir(spark, "count-load"))
    return good


def load_delivery(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Classify delivered lines in one pass and one write; return ``(good rows, quarantine)``.

    Every line is parsed once and written once to ``out/classified``,
    partitioned by ``outcome`` (``good`` or ``quarantine``). The two results
    are read back from their own partition folders, so each reads only its
    half and the written table cuts the lineage back to the raw lines.
    """
    classified = count_files.classify_count_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    )
    path = os.path.join(out, "classified")
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    # The declared schema keeps an empty delivery (no partition folder) readable.
    stored = spark.read.schema(classified.schema).parquet(path)
    good = count_files.good_lines(stored.where(F.col("outcome") == "good"))
    quarantine = count_files.bad_lines(stored.where(F.col("outcome") == "quarantine"))
    return good, quarantine


def batch_view_build(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Write ``hourly_counts`` as a bucketed batch-view table and read it back."""
    root = run_dir(spark, "batch-view")
    version = batch_view.build_batch_view(tables.hourly_counts(spark, tables_dir), root, BATCH_VIEW_NAME, buckets)
    return spark.table(version)


def batch_view_publish(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Publish a build of ``hourly_counts``, then one of a delivery; read the view."""
    root = run_dir(spark, "batch-view")
    name = f"{BATCH_VIEW_NAME}_{uuid.uuid4().hex[:8]}"
    first = batch_view.build_batch_view(tables.hourly_counts(spark, tables_dir), root, name, buckets)
    batch_view.publish_batch_view(spark, name, first)
    good, _ = load_delivery(spark, tables.count_lines(spark, tables_dir), os.path.join(root, "delivery"))
    second = batch_view.build_batch_view(good, root, name, buckets)
    batch_view.publish_batch_view(spark, name, second)
    return batch_view.open_batch_view(spark, name, fail_fast=True)


def rebuild_rows(posts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Batch-view rows recounted from archived posts of complete hours.

    Copies are removed before posts are split: a post takes less memory than its mentions.
    """
    tagged = counts.complete_hours(posts, as_of).where(F.col("tweet").contains(HASHTAG_MARK))
    hourly = counts.hourly_mention_counts(extract.mentions(extract.unique_posts(tagged, "ts", "tweet")))
    return hourly.select(
        F.lit("hour").alias("label"), "date", F.col("count").cast("int").alias("count"), "hashtag"
    )


def rebuild_and_publish(
    spark: SparkSession, posts: DataFrame, name: str, as_of: dt.datetime = AS_OF, buckets: int | None = None
) -> DataFrame:
    """Recount complete hours of ``posts``, publish them as batch view ``name``, open it."""
    root = run_dir(spark, "batch-view")
    version = batch_view.build_batch_view(rebuild_rows(posts, as_of), root, name, buckets)
    batch_view.publish_batch_view(spark, name, version)
    return batch_view.open_batch_view(spark, name, fail_fast=True)


def batch_view_rebuild(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = AS_OF,
    buckets: int | None = None,
    name: str = BATCH_VIEW_NAME,
) -> DataFrame:
    """Recount complete hours of the posts, publish them as the batch view ``name``."""
    return rebuild_and_publish(spark, tables.posts(spark, tables_dir), name, as_of, buckets)


def batch_view_rebuild_from_archive(
    spark: SparkSession, archive_path: str, name: str, as_of: dt.datetime = AS_OF, buckets: int | None = None
) -> DataFrame:
    """Recount complete hours from the day-partitioned post archive and publish them.

    Day folders after ``as_of``'s UTC day are pruned before any file is read;
    the complete-hour cut inside that day is a pushed ``ts`` filter.
    """
    last_day = views.utc_date(as_of).strftime("%Y%m%d")
    return rebuild_and_publish(spark, archive.read_archive(spark, archive_path, last_day), name, as_of, buckets)


def batch_view_load(
    spark: SparkSession, tables_dir: str, buckets: int | None = None, name: str = BATCH_VIEW_NAME
) -> DataFrame:
    """Load a count-file delivery, quarantine bad lines, publish the good rows as batch view ``name``."""
    root = run_dir(spark, "batch-view")
    good, _ = load_delivery(spark, tables.count_lines(spark, tables_dir), os.path.join(root, "delivery"))
    version = batch_view.build_batch_view(good, root, name, buckets)
    batch_view.publish_batch_view(spark, name, version)
    return batch_view.open_batch_view(spark, name, fail_fast=True)
