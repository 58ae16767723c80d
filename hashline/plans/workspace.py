"""Where jobs keep the tables, views and checkpoints they write.

Written state lives in the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session that runs on one machine may leave it unset
and gets a temporary folder; on a cluster that is an error.
Each run takes a fresh subfolder, so nothing a run reads is removed by it.
"""

import contextlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises when a cluster session has none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "hashline", f"{job}-{uuid.uuid4().hex[:12]}")


@contextlib.contextmanager
def passing_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for tables that nothing reads after the ``with`` block, which deletes it."""
    path = run_dir(spark, job)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        yield path
    finally:
        files.delete(folder, True)
