"""The batch view and the live view published together, as one named pair.

A pair names one build of the batch view and one snapshot of the live view. Both are written
first, each as a version of its own; then a catalog view of a single row, which holds the two
names, is repointed in one step. A reader takes both names from that row, so it never sees the
halves of two different pairs, and it keeps what it opened whatever is published later.
"""

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline import schemas
from hashline.operators.counts import daily_rollup
from hashline.sources.batch_view import _quote


@dataclass(frozen=True)
class ViewPair:
    label: str
    batch: DataFrame  # hourly rows of the batch view
    live: DataFrame  # hashtag, day, cnt

    def days(self) -> DataFrame:
        """``hashtag, day, cnt`` of both halves, whose days must not overlap."""
        return daily_rollup(self.batch).unionByName(self.live)


def write_live_snapshot(daily: DataFrame, root: str) -> str:
    """Write ``hashtag, day, cnt`` rows to a fresh folder and return it."""
    path = os.path.join(root, f"live-{uuid.uuid4().hex[:12]}")
    daily.select("hashtag", "day", "cnt").write.parquet(path)
    return path


def publish_pair(spark: SparkSession, name: str, label: str, batch_version: str, live_path: str) -> None:
    """Make a written batch version and live snapshot the pair that readers of ``name`` open."""
    spark.table(batch_version), spark.read.schema(schemas.DAILY_COUNTS).parquet(live_path)  # both must exist
    values = ((label, "label"), (batch_version, "batch"), (live_path, "live"))
    escaped = [(v.replace("\\", "\\\\").replace("'", "\\'"), c) for v, c in values]
    row = ", ".join(f"'{v}' AS {c}" for v, c in escaped)
    change = "ALTER" if spark.catalog.tableExists(_quote(name)) else "CREATE"
    spark.sql(f"{change} VIEW {_quote(name)} AS SELECT {row}")


def open_pair(spark: SparkSession, name: str) -> ViewPair:
    """The pair published under ``name`` at this moment."""
    row = spark.table(name).first()
    live = spark.read.schema(schemas.DAILY_COUNTS).parquet(row["live"])
    return ViewPair(row["label"], spark.table(row["batch"]), live)


def labelled_days(pair: ViewPair) -> DataFrame:
    """The pair's days with its label in a column ``pair``."""
    return pair.days().withColumn("pair", F.lit(pair.label))
