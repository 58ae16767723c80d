"""Removing an author from the archive, the batch view and the live view.

The archive's files are never changed in place. An erasure writes the other posts of the files
that held the author's to a folder of its own, and lists those files as replaced. It also lists
the author, whom the streams then keep out, and the mentions to take off the live view, whose
totals live on in the state of its stream. All of this is one folder ``state/attempt=T`` that
counts once its last table is written, so readers see an erasure whole or not at all.

Read the archive and the live view through this module after an erasure. Replaced files are not
opened any more: delete them when the store's own rules say so (:func:`replaced_files`). Erasures
run one after the other, while the archive and live streams are stopped and have read the same posts.
"""

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline import schemas
from hashline.functions.timefmt import as_utc
from hashline.operators import counts, extract
from hashline.plans import cycle
from hashline.sources import storage
from hashline.streaming import archive

STATE = {
    "files": "file string, day string",
    "mentions": schemas.DAILY_COUNTS,
    "authors": "user_id long, erasure string",  # written last
}


def _state(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest finished erasure, which include those before it."""
    newest = storage.newest_attempt(spark, os.path.join(root, "state"), "authors")
    if newest is None:
        return {name: spark.createDataFrame([], schema) for name, schema in STATE.items()}
    return {name: spark.read.schema(schema).parquet(f"{newest}/{name}") for name, schema in STATE.items()}


def replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """``file, day``: the files that hold erased posts and are no longer read, as ``day=D/name``."""
    return _state(spark, root)["files"]


def without_erased_authors(posts: DataFrame, root: str) -> DataFrame:
    """Posts, as a table or a stream, without those of erased authors; start the streams from it.

    A stream keeps the list that it started with. Every task gets the list, which has one row for each
    erased author, so that posts aren't shuffled for it.
    """
    erased = F.broadcast(_state(posts.sparkSession, root)["authors"])
    return posts.join(erased, "user_id", "left_anti").select(posts.columns)


def without_erased_mentions(live: DataFrame, root: str) -> DataFrame:
    """The live view ``hashtag, day, cnt`` less the mentions of erased posts; a day left with none goes."""
    gone = _state(live.sparkSession, root)["mentions"].withColumnRenamed("cnt", "gone")
    left = live.join(gone, ["hashtag", "day"], "left").withColumn("cnt", F.col("cnt") - F.coalesce("gone", F.lit(0)))
    return left.where(F.col("cnt") > 0).select("hashtag", "day", "cnt")


def _files(spark: SparkSession, archive_path: str, root: str, days: list[str] | None) -> DataFrame:
    """The archive's posts that are in force, with their ``file`` as ``day=D/name``.

    The names of replaced files go into the plan, so that Spark leaves those files out of the scan.
    """
    state = _state(spark, root)
    replaced = state["files"] if days is None else state["files"].where(F.col("day").isin(days))
    names = [row.file for row in replaced.select("file").collect()]
    erasures = [row.erasure for row in state["authors"].select("erasure").distinct().collect()]
    found = [archive.read_archive(spark, archive_path, days=days, arrival=True)]
    found += [archive.read_archive(spark, f"{root}/posts/{e}", days=days, arrival=True) for e in erasures]
    name = F.substring_index("_metadata.file_path", "/", -2)  # one write gives its files of all days the same name
    parts = [part.where(~name.isin(names)).select("*", name.alias("file")) for part in found]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def read_archive(spark: SparkSession, archive_path: str, root: str, days: list[str] | None = None) -> DataFrame:
    """The archive without erased posts, with the columns of an archive that keeps arrivals."""
    return _files(spark, archive_path, root, days).drop("file")


def erase_author(
    spark: SparkSession, user_id: int, archive_path: str, root: str, name: str, views_root: str, before: dt.datetime,
    buckets: int | None = None,
) -> bool:
    """Erase an author's posts and their mentions; False, with nothing changed, if the archive has none.

    ``root`` keeps what erasures write. Batch view ``name`` must be counted from the archive and hold
    the hours before ``before``; the days of erased posts are counted again and published in one
    step. A run that fails can be repeated.
    """
    theirs = F.col("user_id").eqNullSafe(F.lit(user_id))
    held = _files(spark, archive_path, root, None).where(theirs).select("file", "day").distinct().collect()
    if not held:
        return False
    days, names = sorted({row.day for row in held}), [row.file for row in held]
    posts = _files(spark, archive_path, root, days)

    kept = posts.where(~theirs & (F.col("ts") < F.lit(as_utc(before)))).drop("file")
    cycle.recount_days(spark, kept, [d for d in days if d <= f"{as_utc(before):%Y%m%d}"], name, views_root, buckets)

    erasure = f"erasure-{uuid.uuid4().hex[:12]}"
    rest = posts.where(F.col("file").isin(names) & ~theirs).drop("file")
    rest.write.partitionBy("day").parquet(f"{root}/posts/{erasure}")
    added = {
        "files": spark.createDataFrame(held, STATE["files"]),
        "mentions": counts.count_by_date(extract.mentions(posts.where(theirs))),
        "authors": spark.createDataFrame([(user_id, erasure)], STATE["authors"]),
    }
    old, target = _state(spark, root), os.path.join(root, "state", f"attempt={time.time_ns()}")
    added["mentions"] = counts.merge_partial_counts(old["mentions"], added["mentions"])
    for table, rows in added.items():
        whole = rows if table == "mentions" else old[table].unionByName(rows)
        whole.write.parquet(f"{target}/{table}")
    return True
