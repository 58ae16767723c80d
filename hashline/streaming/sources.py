"""Streaming sources with declared schemas and bounded micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from hashline import schemas


def file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream; each micro-batch takes at most the given files.

    Files are taken oldest first by modification time, so a feed that lands
    files in arrival order is read in arrival order.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts landing as Parquet files under ``path``."""
    return file_stream(spark, path, schemas.POSTS, max_files_per_trigger)


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Timeline requests landing as Parquet files under ``path``."""
    return file_stream(spark, path, schemas.REQUESTS, max_files_per_trigger)
