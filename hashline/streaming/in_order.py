"""Requests answered with the counts of the moment they were received, from one feed.

Posts and requests are read as one stream. Each of them comes in its own order of arrival, but
one may be read further ahead than the other. A request is held back until a later post has been
read, so that every post that arrived before it has been counted. Counts that came in after the
newest request are kept by moment of arrival, because a request that is read later may still need
the total without them; all others are kept as one number for each hashtag and day.

Micro-batch ``N`` writes what the next one needs to ``<path>/state/batch_id=N/attempt=T`` and then its
answers to ``<path>/answers/batch_id=N/attempt=T``. It starts from what earlier ones have written, so a
replay after a restart gives the same answers, and no post is read twice.

Counts are kept in runs. Most micro-batches write the counts of their own posts only; every eighth
merges the last eight into one run, every 64th the last 64, and so on. A count is thus written
again a few times and not in every micro-batch, and there are never many runs to read.
"""

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashline.functions.text import HASHTAG_MARK
from hashline.functions.timefmt import utc_day
from hashline.operators.extract import mentions
from hashline.operators.receipt import answers_from_steps, received_keys
from hashline.operators.requests import requested_tags, restrict
from hashline.plans.workspace import passing_dir
from hashline.sources import storage
from hashline.streaming.answers import ADAPTIVE, read_answers
from hashline.streaming.dedup import once_per_id

STEPS = "hashtag string, day string, at timestamp, n long"
HELD = "request_id long, args string, received timestamp"
UPTO = "posts timestamp, requests timestamp"
#: The arrival of counts that every request to come will see.
ALWAYS = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
#: Runs of counts that are merged into one. A stream must keep to the value it began with.
FAN = 8


def one_feed(posts: DataFrame, requests: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Both streams as one: ``hashtag, day, at`` of mentions, ``request_id, args, at`` of requests."""
    posts = posts.where(F.col("tweet").contains(HASHTAG_MARK)).select("post_id", "ts", "tweet", "arrived")
    posts = once_per_id(posts, "post_id", "arrived", redelivery_horizon)
    said = mentions(posts, carry=("ts", "arrived")).select("hashtag", utc_day(F.col("ts")).alias("day"), F.col("arrived").alias("at"))
    requests = once_per_id(requests.select("request_id", "args", "received"), "request_id", "received", redelivery_horizon)
    return said.unionByName(requests.withColumnRenamed("received", "at"), allowMissingColumns=True)


def run_start(last: int) -> int:
    """The first micro-batch whose counts are in the run that ``last`` writes."""
    size = 1
    while (last + 1) % (size * FAN) == 0:
        size *= FAN
    return last + 1 - size


def runs(first: int, last: int) -> list[int]:
    """The micro-batches that wrote the counts of ``first`` to ``last``, each of them once."""
    found = []
    while last >= first:
        found.append(last)
        last = run_start(last) - 1
    return found


def _read(spark: SparkSession, path: str, table: str, schema: str, batch_ids: list[int]) -> DataFrame:
    """A table of the state that some micro-batches left."""
    if not batch_ids:
        return spark.createDataFrame([], schema)
    folders = {n: storage.newest_attempt(spark, os.path.join(path, "state", f"batch_id={n}"), "counts") for n in batch_ids}
    if missing := [n for n, folder in folders.items() if folder is None]:
        raise FileNotFoundError(f"{path} lacks the state of micro-batches {missing}")
    return spark.read.schema(schema).parquet(*(f"{folder}/{table}" for folder in folders.values()))


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` and read from there."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def answer_in_order(path: str, batch_daily: Callable[[SparkSession], DataFrame]):
    """A ``foreachBatch`` function over :func:`one_feed`; ``batch_daily`` opens the batch view by day."""

    def step(rows: DataFrame, batch_id: int, folder: str) -> None:
        spark, attempt = rows.sparkSession, f"batch_id={batch_id}/attempt={time.time_ns()}"
        state = os.path.join(path, "state", attempt)
        last = [batch_id - 1] if batch_id else []
        is_post = F.col("request_id").isNull()
        newest = rows.select(F.when(is_post, F.col("at")).alias("posts"), F.when(~is_post, F.col("at")).alias("requests"))
        upto = _read(spark, path, "upto", UPTO, last).unionByName(newest)
        upto.agg(F.max("posts").alias("posts"), F.max("requests").alias("requests")).write.parquet(f"{state}/upto")
        upto = F.broadcast(spark.read.schema(UPTO).parquet(f"{state}/upto"))  # one row

        asked = rows.where(~is_post).select("request_id", "args", F.col("at").alias("received"))
        asked = _read(spark, path, "held", HELD, last).unionByName(asked)
        asked = asked.join(upto).withColumn("ready", F.coalesce(F.col("received") < F.col("posts"), F.lit(False)))
        asked.where("not ready").select("request_id", "args", "received").write.parquet(f"{state}/held")

        # Few mentions share a moment, so they are added up only where counts are.
        new = rows.where(is_post).select("hashtag", "day", "at", F.lit(1).cast("long").alias("n"))
        counts = lambda first: _read(spark, path, "counts", STEPS, runs(first, batch_id - 1)).unionByName(new)
        settled = F.when(F.col("at") <= F.col("requests"), F.lit(ALWAYS)).otherwise(F.col("at"))
        run = counts(run_start(batch_id)).join(upto).groupBy("hashtag", "day", settled.alias("at")).agg(F.sum("n").alias("n"))
        run.write.parquet(f"{state}/counts")

        # Both are read several times. From the size of the stored hashtags, Spark sees whether it can send
        # them to the counts, which then aren't shuffled to find those that are asked for.
        ready = _stored(received_keys(asked.where("ready")), f"{folder}/keys")
        tags = _stored(requested_tags(ready), f"{folder}/hashtags")
        found = answers_from_steps(ready, restrict(counts(0), tags), restrict(batch_daily(spark), tags))
        found.write.parquet(os.path.join(path, "answers", attempt))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.conf.get(ADAPTIVE)
        with passing_dir(spark, "feed") as folder:
            rows = _stored(batch, f"{folder}/rows")
            spark.conf.set(ADAPTIVE, "true")  # the stream's own state is done with by now
            try:
                step(rows, batch_id, folder)
            finally:
                spark.conf.set(ADAPTIVE, before)

    return handle


def start_in_order(
    feed: DataFrame, path: str, checkpoint: str, batch_daily: Callable[[SparkSession], DataFrame],
    available_now: bool = True, processing_time: str | None = None,
) -> StreamingQuery:
    """Answer the requests of :func:`one_feed`."""
    writer = feed.writeStream.foreachBatch(answer_in_order(path, batch_daily)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_in_order(spark: SparkSession, path: str, folded_path: str | None = None) -> DataFrame:
    """All answers written so far: ``request_id, pos, hashtag, result``.

    ``<path>/answers`` can be folded by :func:`hashline.streaming.answers.fold_answers`.
    """
    return read_answers(spark, os.path.join(path, "answers"), folded_path)


def answers_held(spark: SparkSession, path: str, batch_daily: DataFrame) -> DataFrame:
    """Answers to the requests still held back, for when no post is to come any more."""
    root = os.path.join(path, "answers")
    newest_first = sorted(storage.keyed_subfolders(spark, root, "batch_id").items(), reverse=True)
    last = next((n for n, name in newest_first if storage.newest_attempt(spark, f"{root}/{name}")), -1)
    keys = received_keys(_read(spark, path, "held", HELD, [last] if last >= 0 else []))
    counts = _read(spark, path, "counts", STEPS, runs(0, last))
    return answers_from_steps(keys, restrict(counts, keys), batch_daily)
