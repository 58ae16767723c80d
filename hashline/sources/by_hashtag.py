"""Tables laid out for lookups by hashtag.

Rows are dealt to buckets by hashtag and sorted within them, so a lookup reads one bucket and
a roll-up by hashtag needs no shuffle. A table keeps its number of buckets for good. It is
chosen by the size of the rows themselves: the posts behind them, and the shuffles that
count those, are many times larger and would leave a lot of tiny files. The number of rows
counts too. One task sorts a whole bucket, and rows that are much alike take up to a hundred
times more memory than room in a Parquet file.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from hashline.plans.workspace import passing_dir
from hashline.sources import storage

#: Parquet bytes that a bucket should have.
BUCKET_BYTES = 64 << 20
#: Rows that a bucket should have at most; sorting as many hourly counts takes about 300 MB.
BUCKET_ROWS = 2_000_000
# Lets a lookup skip every row group that lacks its hashtag; filters are as small as the data allows.
BLOOM_FILTER = {"parquet.bloom.filter.enabled#hashtag": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def bucket_count(spark: SparkSession, size: int, bucket_bytes: int = BUCKET_BYTES, rows: int = 0) -> int:
    """Buckets for ``rows`` rows of ``size`` bytes; beyond the most that Spark allows a table, buckets get larger."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000"))
    return min(max(1, math.ceil(size / bucket_bytes), math.ceil(rows / BUCKET_ROWS)), most)


def write(rows: DataFrame, path: str, table: str, *order: str, buckets: int | None = None, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``rows`` at ``path`` as the new table ``table``, sorted by hashtag and ``order``.

    Without ``buckets`` the rows are stored once before, to measure them; that copy is deleted
    when the table is written.
    """
    if buckets is None:
        spark = rows.sparkSession
        with passing_dir(spark, "unsorted") as folder:
            rows.write.parquet(folder)
            stored = spark.read.schema(rows.schema).parquet(folder)
            buckets = bucket_count(spark, storage.size(spark, folder), bucket_bytes, stored.count())
            return write(stored, path, table, *order, buckets=buckets)
    (
        rows.repartition(buckets, "hashtag")
        .write.format("parquet")
        .bucketBy(buckets, "hashtag")
        .sortBy("hashtag", *order)
        .options(**BLOOM_FILTER)
        .option("path", path)
        .saveAsTable(table)
    )
