"""Declared schemas of the tables the library reads and writes.

Nothing is inferred: sources are read with these schemas so a malformed file
fails loudly instead of silently changing a column's type.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Posts as the feed delivers them; copies of a post are equal in every column.
POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("arrived", TimestampType()),
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("tweet", StringType()),
    ]
)

# The batch view: hourly counts, date as yyyyMMddHH.
BATCH_VIEW = StructType(
    [
        StructField("label", StringType()),
        StructField("date", StringType()),
        StructField("count", IntegerType()),
        StructField("hashtag", StringType()),
    ]
)

# Raw delivery lines of hourly count files.
COUNT_LINES = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received", TimestampType()),
        StructField("args", StringType()),
    ]
)

# Long-form daily counts, unique on (hashtag, day).
DAILY_COUNTS = StructType(
    [
        StructField("hashtag", StringType()),
        StructField("day", StringType()),
        StructField("cnt", LongType()),
    ]
)

# Long-form hourly counts, unique on (hashtag, hour).
HOURLY_COUNTS = StructType(
    [
        StructField("hashtag", StringType()),
        StructField("hour", StringType()),
        StructField("cnt", LongType()),
    ]
)

# Delivered post rows as the ingest step stores them, each with its UTC day.
INGESTED = StructType(
    [
        StructField("post_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("arrived", TimestampType()),
        StructField("user_id", LongType()),
        StructField("tweet", StringType()),
        StructField("day", StringType()),
    ]
)

# The post archive, partitioned by UTC day.
ARCHIVE = StructType(
    [
        StructField("post_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("user_id", LongType()),
        StructField("tweet", StringType()),
        StructField("day", StringType()),
    ]
)

ARCHIVE_WITH_ARRIVAL = StructType([*ARCHIVE.fields[:-1], StructField("arrived", TimestampType()), ARCHIVE.fields[-1]])

ANSWERS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("hashtag", StringType()),
        StructField("result", StringType()),
    ]
)
