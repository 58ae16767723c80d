"""The batch view: versioned, bucketed tables behind one published name.

Each build is written as its own table version, bucketed and sorted by
``hashtag`` (then ``date``), so a lookup of one hashtag reads one bucket's
files and the daily roll-up groups within a bucket. Publishing repoints a
catalog view at the new version with ``ALTER VIEW``, which is a single catalog
operation (``CREATE OR REPLACE VIEW`` drops the view first): readers see the old build or the new one, never a
mix. A DataFrame opened before a publish stays bound to the version it
resolved, and old versions' files are left in place, so it keeps reading one
whole build. A failed write never reaches the publish step.

Opening the view is fail-soft by default: if the name or path does not exist,
a warning is logged and an empty DataFrame of the batch schema stands in, so
answers come from the live view alone. ``fail_fast=True`` raises instead.
Only failures on opening are softened; errors while reading propagate.
"""

import logging
import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline import schemas
from hashline.sources import by_hashtag

log = logging.getLogger(__name__)

BATCH_COLUMNS = ("label", "date", "count", "hashtag")
MISSING_CONDITIONS = ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND")


def _quote(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def new_version_name(name: str) -> str:
    """A fresh, time-ordered table name for the next build of ``name``."""
    return f"{name}__v{time.time_ns()}_{uuid.uuid4().hex[:8]}"


def build_batch_view(
    rows: DataFrame,
    root: str,
    name: str,
    buckets: int | None = None,
    version: str | None = None,
) -> str:
    """Write ``rows`` as a new version of batch view ``name``; return its table.

    Rows are written unchanged (the build checks nothing). The data lies at
    ``root/name/<version>``; the version is registered as an external table.
    ``buckets`` follows from the size of the rows unless given. Rows are hashed to buckets by
    hashtag; since the rows are hourly counts, even the busiest hashtag holds one row per hour,
    so no bucket is dominated by a hot hashtag's mention volume.
    """
    version = version or new_version_name(name)
    path = os.path.join(root, name, version.rsplit("__", 1)[-1])
    by_hashtag.write(rows.select(*BATCH_COLUMNS), path, version, "date", buckets=buckets)
    return version


def publish_batch_view(spark: SparkSession, name: str, version: str) -> None:
    """Make ``version`` the build that readers of ``name`` see, atomically."""
    cols = ", ".join(_quote(c) for c in BATCH_COLUMNS)
    change = "ALTER" if spark.catalog.tableExists(_quote(name)) else "CREATE"
    spark.sql(f"{change} VIEW {_quote(name)} AS SELECT {cols} FROM {_quote(version)}")


def published_version(spark: SparkSession, name: str) -> str | None:
    """The table a published view currently reads, or None if unpublished."""
    if not spark.catalog.tableExists(_quote(name)):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where(F.col("col_name") == "View Text").collect()
    if not rows:
        return None
    text = rows[0]["data_type"]
    return text.rsplit(" FROM ", 1)[-1].strip().strip("`") if " FROM " in text else None


def empty_batch_view(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.BATCH_VIEW)


def _soften(exc: AnalysisException, what: str, fail_fast: bool, spark: SparkSession) -> DataFrame:
    condition = exc.getCondition() if hasattr(exc, "getCondition") else None
    if fail_fast or condition not in MISSING_CONDITIONS:
        raise exc
    log.warning("batch view %s cannot be opened (%s); answering from live counts alone", what, condition)
    return empty_batch_view(spark)


def open_batch_view(spark: SparkSession, name: str, fail_fast: bool = False) -> DataFrame:
    """The published batch view ``name``, or an empty stand-in when missing."""
    try:
        df = spark.table(name)
        df.schema  # resolves the name now, so a missing view fails here
        return df.select(*BATCH_COLUMNS)
    except AnalysisException as exc:
        return _soften(exc, name, fail_fast, spark)


def open_batch_view_path(spark: SparkSession, path: str, fail_fast: bool = False) -> DataFrame:
    """A batch view stored as Parquet at ``path``, or an empty stand-in."""
    try:
        df = spark.read.schema(schemas.BATCH_VIEW).parquet(path)
        df.schema
        return df
    except AnalysisException as exc:
        return _soften(exc, path, fail_fast, spark)
