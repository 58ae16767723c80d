"""Timeline requests: keys, lookups and answers.

A request names hashtags separated by spaces. All requests of a batch are
answered by one plan: split into keys, restrict each view to the requested
hashtags, merge, build timelines and join back to the keys. Restricting the
views by a semi join on the *distinct* requested hashtags keeps repeated keys
from multiplying rows, and lets adaptive execution broadcast the key set when
its measured size is small.

The join back to the keys fans each hashtag's rows out to every key naming
it, so a hashtag that a third of all requests name would fill one task. Such
hashtags are spread over several tasks: a hashtag named by more than
``rows_per_task`` keys gets ``ceil(keys / rows_per_task)`` slots, each key goes
to one slot by a hash of its request and position, and the hashtag's rows are
copied once per slot. The set of spread hashtags has at most
``keys / rows_per_task`` rows, which is what makes broadcasting it safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.functions.text import WORD_SEPARATOR, split_words
from hashline.operators.merge import lambda_merge
from hashline.operators.timelines import EMPTY_TIMELINE, sorted_timelines


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; retried copies are equal in every column.

    Equal rows are removed with ``distinct()``, a hash aggregate on both
    columns (see :mod:`hashline.operators.extract`).
    """
    return requests.select("request_id", "args").distinct()


def request_keys(requests: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """``request_id, pos, hashtag``: one row per non-empty piece of ``args``.

    Pieces are kept as written (a leading ``#`` and case included); ``pos``
    is the index in the full split list.
    """
    return (
        unique_requests(requests)
        .select("request_id", F.posexplode(split_words(F.col("args"), separator)).alias("pos", "hashtag"))
        .where(F.col("hashtag") != "")
    )


def keys_of_args(spark, args: str, separator: str = WORD_SEPARATOR) -> DataFrame:
    """Keys of one call's argument text, as :func:`request_keys` splits it."""
    one = spark.createDataFrame([(0, args)], "request_id BIGINT, args STRING")
    return request_keys(one, separator)


def tags_of_args(args: str | None, separator: str = WORD_SEPARATOR) -> list[str]:
    """The distinct hashtags one call's argument text names, split as Spark splits it."""
    return sorted({piece for piece in (args or "").split(separator) if piece})


def requested_tags(keys: DataFrame) -> DataFrame:
    return keys.select("hashtag").distinct()


def restrict(view: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``view`` whose hashtag some key names."""
    return view.join(requested_tags(keys), "hashtag", "left_semi")


# Keys one task takes for a single hashtag before the hashtag is spread.
ROWS_PER_TASK = 1_000_000


def hot_tags(keys: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``hashtag, slots`` for hashtags named by more than ``rows_per_task`` keys."""
    return (
        keys.groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("named"))
        .where(F.col("named") > rows_per_task)
        .select("hashtag", F.ceil(F.col("named") / rows_per_task).cast("int").alias("slots"))
    )


def join_to_keys(keys: DataFrame, per_tag: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``keys`` left-joined with ``per_tag`` on hashtag, hot hashtags spread over slots."""
    hot = F.broadcast(hot_tags(keys, rows_per_task))
    slots = F.coalesce(F.col("slots"), F.lit(1))
    left = keys.join(hot, "hashtag", "left").select(
        *keys.columns, F.pmod(F.xxhash64("request_id", "pos"), slots).cast("int").alias("slot")
    )
    right = per_tag.join(hot, "hashtag", "left").select(
        *per_tag.columns, F.explode(F.sequence(F.lit(0), slots - 1)).alias("slot")
    )
    return left.join(right, ["hashtag", "slot"], "left").drop("slot")


def lookup(keys: DataFrame, daily: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``request_id, pos, hashtag, day, cnt``; one null row for an unknown key."""
    return join_to_keys(keys, restrict(daily, keys), rows_per_task).select(
        "request_id", "pos", "hashtag", "day", "cnt"
    )


def answer_requests(
    keys: DataFrame, batch: DataFrame, speed: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``request_id, pos, hashtag, result``: each key's merged timeline JSON."""
    timelines = sorted_timelines(lambda_merge(restrict(batch, keys), restrict(speed, keys)))
    return _answers(keys, timelines, rows_per_task)


def answers_from_timelines(
    keys: DataFrame, timelines: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``request_id, pos, hashtag, result`` looked up in stored ``hashtag, result`` rows."""
    return _answers(keys, restrict(timelines, keys), rows_per_task)


def _answers(keys: DataFrame, timelines: DataFrame, rows_per_task: int) -> DataFrame:
    return join_to_keys(keys, timelines, rows_per_task).select(
        "request_id",
        "pos",
        "hashtag",
        F.coalesce(F.col("result"), F.lit(EMPTY_TIMELINE)).alias("result"),
    )


def request_responses(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, results``: each request's answers in ascending ``pos``.

    Requests with null or empty ``args`` get an empty list.
    """
    ids = unique_requests(requests).select("request_id")
    joined = ids.join(answers.select("request_id", "pos", "result"), "request_id", "left")
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", "result"))
    return joined.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["result"]).alias("results")
    )


def project_result(answers: DataFrame) -> DataFrame:
    """Only the answers' ``result`` column."""
    return answers.select("result")
