"""Answering a stream of timeline requests from the published views.

Requests are deduplicated on ``request_id`` by streaming state, so a retried
copy in a later micro-batch is not answered again. For every micro-batch the
views are reopened through a caller-supplied function, so a batch view
published during the run is used by the micro-batches that follow. Answers of
micro-batch ``N`` are written to a new folder ``<answers>/batch_id=N/attempt=T``
(``T`` the write time in nanoseconds). A batch replayed after a restart writes
a second attempt instead of touching the first; readers keep, per batch, only
the newest attempt whose write finished, so each request is read once.
"""

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashline import schemas
from hashline.operators.counts import daily_rollup
from hashline.operators.requests import answer_requests, request_keys
from hashline.sources import storage
from hashline.sources.batch_view import open_batch_view
from hashline.streaming.speed_view import read_speed_view
from hashline.streaming.dedup import once_per_id

ADAPTIVE = "spark.sql.adaptive.enabled"

ViewOpener = Callable[[SparkSession], tuple[DataFrame, DataFrame]]


def deployed_views(
    batch_view_name: str,
    live_view_path: str,
    live_snapshots_path: str | None = None,
    fail_fast: bool = False,
) -> ViewOpener:
    """A view opener for the deployed views: the published batch view rolled up
    to days (fail-soft unless ``fail_fast``) and the live view saved by the
    streaming job, read through its newest snapshot when one is kept."""

    def open_views(session: SparkSession) -> tuple[DataFrame, DataFrame]:
        hourly = open_batch_view(session, batch_view_name, fail_fast)
        live = read_speed_view(session, live_view_path, "day", live_snapshots_path)
        return daily_rollup(hourly), live

    return open_views


def answer_batches(open_views: ViewOpener, answers_path: str):
    """A ``foreachBatch`` function answering one micro-batch of requests.

    A streaming query turns adaptive execution off in its session, as its own
    state needs fixed partitions. Answering keeps no state, so it runs with
    adaptive execution on.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            batch_daily, speed_daily = open_views(batch.sparkSession)
            answers = answer_requests(request_keys(batch), batch_daily, speed_daily)
            folder = os.path.join(answers_path, f"batch_id={batch_id}", f"attempt={time.time_ns()}")
            answers.write.mode("errorifexists").parquet(folder)
        finally:
            conf.set(ADAPTIVE, before)

    return handle


def start_answering(
    requests: DataFrame,
    open_views: ViewOpener,
    answers_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Answer each request once; ``redelivery_horizon`` bounds the id state
    by a watermark on ``received`` (see :mod:`hashline.streaming.dedup`)."""
    once = once_per_id(
        requests.select("request_id", "args", "received"), "request_id", "received", redelivery_horizon
    )
    writer = (
        once.select("request_id", "args")
        .writeStream.outputMode("append")
        .foreachBatch(answer_batches(open_views, answers_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finished_attempts(spark: SparkSession, answers_path: str, after: int = -1) -> list[tuple[int, str]]:
    """Micro-batches later than ``after`` and the folder of each one's newest finished attempt."""
    root = answers_path.rstrip("/")
    batches = sorted(storage.keyed_subfolders(spark, root, "batch_id").items())
    found = [(n, storage.newest_attempt(spark, f"{root}/{name}")) for n, name in batches if n > after]
    return [(n, folder) for n, folder in found if folder]


def _folded(spark: SparkSession, folded_path: str) -> tuple[int, list[str]]:
    """The last micro-batch that folded answers cover, and their folders.

    A folder ``after=A.upto=N.<tag>`` holds the answers of micro-batches after ``A`` up to ``N``. Each
    one starts where another ends, so a fold that was written twice is read once.
    """
    root, upto, folders = folded_path.rstrip("/"), -1, []
    names = [n for n in storage.subfolders(spark, root) if n.startswith("after=")]
    spans = sorted((int(n.split("=")[1].split(".")[0]), -int(n.split("=")[2].split(".")[0]), n) for n in names)
    for after, last, name in spans:
        if after == upto and storage.committed(spark, f"{root}/{name}"):
            upto, folders = -last, [*folders, f"{root}/{name}"]
    return upto, folders


def fold_answers(spark: SparkSession, answers_path: str, folded_path: str) -> int:
    """Write the answers since the last fold together; returns the last micro-batch covered.

    An answer never changes, so earlier folds are not read or written again.
    """
    after, _ = _folded(spark, folded_path)
    found = finished_attempts(spark, answers_path, after)
    if not found:
        return after
    upto = found[-1][0]
    rows = spark.read.schema(schemas.ANSWERS).parquet(*(folder for _, folder in found))
    rows.write.parquet(f"{folded_path.rstrip('/')}/after={after}.upto={upto}.{uuid.uuid4().hex[:12]}")
    return upto


def read_answers(spark: SparkSession, answers_path: str, folded_path: str | None = None) -> DataFrame:
    """All stored answers: ``request_id, pos, hashtag, result``.

    Only the newest finished attempt of each micro-batch is read. With ``folded_path`` the answers
    that :func:`fold_answers` has put together are read from there, and the folders of
    their micro-batches are not looked into.
    """
    after, folders = _folded(spark, folded_path) if folded_path else (-1, [])
    folders += [folder for _, folder in finished_attempts(spark, answers_path, after)]
    if not folders:
        return spark.createDataFrame([], schemas.ANSWERS)
    return spark.read.schema(schemas.ANSWERS).parquet(*folders)
