"""The live (speed) view: running mention counts kept by a streaming query.

Counting is the same extraction and aggregation as the batch jobs, applied to
a streaming DataFrame. Redelivered copies are dropped by a streaming
deduplication on ``post_id`` whose state lives in the checkpoint, so a copy
arriving in a later micro-batch, or a micro-batch replayed after a restart,
adds nothing.

The view is stored as an append-only log: after micro-batch ``N`` the updated
running totals are appended to ``<view>/batch_id=N`` (update output mode, so
only keys that changed). Readers take, per key, the total of the latest batch
that holds it; successive totals are never summed. That makes the sink
idempotent without removing anything: a batch replayed after a restart
reprocesses the same input from the same state and appends the same totals
again, and a key's total in batch ``N`` is the same whichever copy is read.

A log of many micro-batches is slow to read, so it is folded now and then into
a snapshot with :func:`compact_speed_view`: the latest totals of batches up to
``N`` are written once to a new folder ``<snapshots>/upto=N.<tag>``. A reader given the
snapshots folder reads the newest finished snapshot plus only the log batches
after ``N`` (found by folder name), so reading cost follows
the number of keys, not the number of micro-batches. Compaction never removes
the log; a snapshot is used only once its write has finished.

Two variants exist. :func:`running_counts` keeps every day forever, counting
posts however late they arrive. :func:`expiring_counts` keeps a rolling
retention: a watermark on ``ts`` lets Spark drop the state of days that ended
more than the retention ago and discard posts too late for it, so state stays
bounded by the retention instead of growing with history.
"""

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hashline.functions.timefmt import hour_string_of_index, hour_index, utc_day
from hashline.operators.extract import mentions
from hashline.sources import storage
from hashline.streaming.dedup import once_per_id

log = logging.getLogger(__name__)

GRAINS = {"day": "day", "hour": "hour"}


def _key_expr(grain: str):
    if grain == "day":
        return utc_day(F.col("ts"))
    if grain == "hour":
        return hour_string_of_index(hour_index(F.col("ts")))
    raise ValueError(f"grain must be 'day' or 'hour', got {grain!r}")


def running_counts(posts: DataFrame, grain: str = "day", redelivery_horizon: str | None = None) -> DataFrame:
    """``hashtag, <grain>, cnt`` running totals; no lateness limit on ``ts``, no expiry.

    Copies are removed by :func:`hashline.streaming.dedup.once_per_id` on
    ``post_id``: exactly and with state that grows with every post id when
    ``redelivery_horizon`` is None, or with about one horizon of ids in state
    (watermark on ``arrived``) when it is given. A post is counted on its
    ``ts`` day however late it arrives either way. At scale use a RocksDB
    state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    key = _key_expr(grain)
    once = once_per_id(
        posts.select("post_id", "ts", "tweet", "arrived"), "post_id", "arrived", redelivery_horizon
    )
    return (
        mentions(once)
        .groupBy("hashtag", key.alias(GRAINS[grain]))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def expiring_counts(posts: DataFrame, retention: str = "7 days") -> DataFrame:
    """``hashtag, day, cnt`` keeping only the last ``retention`` of days.

    The watermark trails the largest ``ts`` seen by ``retention``. Copies of
    a post share its ``ts``, so deduplication within the watermark is exact
    for every post the aggregation still accepts.
    """
    once = (
        posts.select("post_id", "ts", "tweet")
        .withWatermark("ts", retention)
        .dropDuplicatesWithinWatermark(["post_id"])
    )
    return (
        mentions(once)
        .groupBy("hashtag", F.window("ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("hashtag", utc_day(F.col("w.start")).alias("day"), "cnt")
    )


def view_schema(grain: str = "day") -> StructType:
    return StructType(
        [
            StructField("hashtag", StringType()),
            StructField(GRAINS[grain], StringType()),
            StructField("cnt", LongType()),
            StructField("batch_id", LongType()),
        ]
    )


def upsert_into(view_path: str):
    """A ``foreachBatch`` function writing a batch's totals under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(view_path, f"batch_id={batch_id}"))

    return write


def start_speed_view(
    counts: DataFrame,
    view_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start keeping ``counts`` in the view at ``view_path``.

    With ``available_now`` the query processes what has landed, in bounded
    micro-batches, and stops; otherwise it runs every ``processing_time``.
    """
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert_into(view_path))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _empty(spark: SparkSession, grain: str) -> DataFrame:
    return spark.createDataFrame([], view_schema(grain)).drop("batch_id")


def _log(spark: SparkSession, view_path: str, grain: str, after: int | None = None) -> DataFrame | None:
    """Rows of the log, or of its batches later than ``after``; None when there are none.

    Of the batches up to ``after`` only the folder names are seen, not the files in them.
    """
    paths = [view_path]
    if after is not None:
        root = view_path.rstrip("/")
        batches = storage.keyed_subfolders(spark, root, "batch_id")
        paths = [f"{root}/{name}" for n, name in sorted(batches.items()) if n > after]
        if not paths:
            return None
    try:
        rows = spark.read.schema(view_schema(grain)).option("basePath", view_path).parquet(*paths)
        rows.schema
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return rows


def _snapshots(spark: SparkSession, snapshots_path: str) -> list[tuple[int, str]]:
    """Finished snapshots as ``(N, folder)``, newest first.

    Each write takes its own folder ``upto=N.<tag>``, so a write that failed
    half way is simply never used and nothing has to be removed.
    """
    found = []
    root = snapshots_path.rstrip("/")
    for name in storage.subfolders(spark, root):
        head, _, _tag = name.partition(".")
        if head.startswith("upto=") and head[5:].isdigit() and storage.committed(spark, f"{root}/{name}"):
            found.append((int(head[5:]), f"{root}/{name}"))
    return sorted(found, reverse=True)


def latest_snapshot(spark: SparkSession, snapshots_path: str) -> tuple[int, str] | None:
    """``(N, folder)`` of the newest finished snapshot, or None."""
    found = _snapshots(spark, snapshots_path)
    return found[0] if found else None


def _log_rows(spark: SparkSession, view_path: str, grain: str, snapshots_path: str | None) -> DataFrame | None:
    """Log rows (with ``batch_id``) a reader must fold, snapshot rows first."""
    found = latest_snapshot(spark, snapshots_path) if snapshots_path else None
    if found is None:
        return _log(spark, view_path, grain)
    n, folder = found
    log_rows = _log(spark, view_path, grain, after=n)
    snap = spark.read.schema(_snapshot_schema(grain)).parquet(folder).withColumn(
        "batch_id", F.lit(n).cast("long")
    )
    if log_rows is None:
        return snap
    return snap.unionByName(log_rows)


def _snapshot_schema(grain: str) -> StructType:
    return StructType(view_schema(grain).fields[:3])


def read_speed_view(
    spark: SparkSession, view_path: str, grain: str = "day", snapshots_path: str | None = None
) -> DataFrame:
    """Latest running total per key: ``hashtag, <grain>, cnt``.

    With ``snapshots_path`` the newest finished snapshot stands in for the
    log batches it covers. A view that has no batch yet reads as empty, with a
    warning.
    """
    key = GRAINS[grain]
    rows = _log_rows(spark, view_path, grain, snapshots_path)
    if rows is None:
        log.warning("live view %s has no batches yet; reading it as empty", view_path)
        return _empty(spark, grain)
    return rows.groupBy("hashtag", key).agg(F.max_by("cnt", "batch_id").alias("cnt"))


def read_speed_view_window(
    spark: SparkSession,
    view_path: str,
    first_day: str,
    last_day: str,
    snapshots_path: str | None = None,
) -> DataFrame:
    """The daily live view read through a retention window of days."""
    view = read_speed_view(spark, view_path, "day", snapshots_path)
    return view.where((F.col("day") >= F.lit(first_day)) & (F.col("day") <= F.lit(last_day)))


def finished_batches(spark: SparkSession, view_path: str, after: int | None = None) -> int | None:
    """The largest ``N`` such that log batches ``0..N`` that exist have all finished.

    Batches up to ``after`` are known to have finished and are not looked into.

    A batch folder still being written (no ``_SUCCESS`` marker) stops the
    scan, so a snapshot never covers a batch that may still change.
    """
    last = after
    for n, name in sorted(storage.keyed_subfolders(spark, view_path, "batch_id").items()):
        if after is not None and n <= after:
            continue
        if not storage.committed(spark, f"{view_path.rstrip('/')}/{name}"):
            break
        last = n
    return last


def compact_speed_view(
    spark: SparkSession, view_path: str, snapshots_path: str, grain: str = "day", first_day: str | None = None
) -> int | None:
    """Fold the finished log into a snapshot ``<snapshots_path>/upto=N.<tag>``; return ``N``.

    The snapshot holds the latest total per key of the previous snapshot and
    of log batches up to ``N``. It is computed by Spark (a partial/final
    aggregate on the key, no group gathered whole) and written once to a new
    folder; when a finished snapshot already covers ``N`` nothing is written.
    Days before ``first_day`` are left out, so the snapshots of an expiring
    view stay as small as its retention. Returns None when the log has no
    finished batch.
    """
    current = latest_snapshot(spark, snapshots_path)
    n = finished_batches(spark, view_path, current[0] if current else None)
    if n is None:
        return None
    if current is not None and current[0] >= n:
        return current[0]
    target = f"{snapshots_path.rstrip('/')}/upto={n}.{uuid.uuid4().hex[:12]}"
    rows = _log_rows(spark, view_path, grain, snapshots_path)
    key = GRAINS[grain]
    if first_day is not None:
        rows = rows.where(F.col(key) >= F.lit(first_day))
    (
        rows.where(F.col("batch_id") <= F.lit(n))
        .groupBy("hashtag", key)
        .agg(F.max_by("cnt", "batch_id").alias("cnt"))
        .write.mode("errorifexists")
        .parquet(target)
    )
    return n
