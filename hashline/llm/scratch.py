"""Intermediate tables in the shared folder, which every executor can read again.

Writing a table ends its lineage: a lost executor costs the tasks it was running,
not the stages before them.
"""

from __future__ import annotations

import contextvars
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashline.plans import workspace

#: Lets Spark drop a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where tables go that are deleted once the result they lead to is stored.
_passing: contextvars.ContextVar[str | None] = contextvars.ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    The shuffle files that led to the table are freed once it is written.
    """
    spark = df.sparkSession
    folder = _passing.get()
    path = os.path.join(folder, f"{name}-{uuid.uuid4().hex[:12]}") if folder else workspace.run_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, and delete the tables that were stored to get there.

    Calls can be nested: what an inner call stores is deleted by the outer one. Other tables that
    ``make`` stores can't be read afterwards, so it should return all that is needed.
    """
    with workspace.passing_dir(spark, f"{name}-steps") as folder:
        outer = _passing.set(folder)
        try:
            made = make()
        finally:
            _passing.reset(outer)
        return stored(made, name)
