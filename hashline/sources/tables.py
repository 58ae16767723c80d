"""Input tables read with their declared schemas.

A table is a Parquet file or folder named ``<name>.parquet`` under a tables
folder; any other layout can be read with :func:`read_table` given a path.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from hashline import schemas

DECLARED = {
    "posts": schemas.POSTS,
    "hourly_counts": schemas.BATCH_VIEW,
    "count_lines": schemas.COUNT_LINES,
    "requests": schemas.REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` at ``path``, with its declared schema when it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(path)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "posts"), "posts")


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "hourly_counts"), "hourly_counts")


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "count_lines"), "count_lines")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "requests"), "requests")
