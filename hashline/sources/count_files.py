"""Parsing delivered hourly count files, line by line.

A good line has exactly four tab-separated fields ``label, date, count,
hashtag``; a field that is exactly ``\\N`` is null. ``date`` must name a real
hour as ``yyyyMMddHH`` and ``count`` must be null or plain ASCII digits of at
most 2147483647. Every other line is bad and is quarantined with a reason,
never silently dropped. One trailing carriage return is removed first.

Lines are parsed with Spark built-ins in one pass; good and bad lines are the
two halves of the same classified DataFrame, so callers that write both should
persist or checkpoint the classification to avoid parsing twice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.functions.timefmt import is_valid_hour

FIELD_SEPARATOR = "\t"
NULL_FIELD = "\\N"
MAX_INT = 2147483647


def _field(fields, i: int):
    f = F.get(fields, i)
    return F.when(f != F.lit(NULL_FIELD), f)


def classify_count_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line, label, date, count, hashtag, reason``.

    ``reason`` is null for a good line and names the first failed rule for a
    bad one; the parsed fields are only meaningful when ``reason`` is null.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    fields = F.split(text, FIELD_SEPARATOR, -1)
    raw_count = _field(fields, 2)
    count_ok = raw_count.isNull() | (
        raw_count.rlike(r"^0*[0-9]{1,10}\z")
        & (raw_count.try_cast("long") <= F.lit(MAX_INT))
    )
    date = _field(fields, 1)
    reason = (
        F.when(line.isNull() | (text == ""), F.lit("empty line"))
        .when(F.size(fields) != 4, F.lit("not 4 fields"))
        .when(~F.coalesce(is_valid_hour(date), F.lit(False)), F.lit("bad date"))
        .when(~count_ok, F.lit("bad count"))
    )
    return lines.select(
        "file",
        "line_no",
        "line",
        _field(fields, 0).alias("label"),
        date.alias("date"),
        F.when(count_ok, raw_count.try_cast("long")).cast("int").alias("count"),
        _field(fields, 3).alias("hashtag"),
        reason.alias("reason"),
    )


def good_lines(classified: DataFrame) -> DataFrame:
    """``file, line_no, label, date, count, hashtag`` of good lines."""
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", "label", "date", "count", "hashtag"
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """``file, line_no, line, reason`` of quarantined lines."""
    return classified.where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def hourly_counts_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines into ``(good rows, quarantined lines)``."""
    classified = classify_count_lines(lines)
    return good_lines(classified), bad_lines(classified)


def load_count_files(spark, path: str) -> DataFrame:
    """Delivered text files as ``file, line_no, line`` rows, lines split on ``\n``.

    Files are read as splittable text, so a large file is spread over many
    tasks and no task holds a whole file. Line numbers stay exact: each split
    knows its file and start offset (``_metadata``), lines keep their order
    inside a split, and a line's number is the count of lines in earlier
    splits of its file plus its place in its own split. The per-split counts
    are one small row per split; their running sum per file is a window over
    those rows only.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "block", "first_row_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return lines.join(offsets, ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("row_id") - F.col("first_row_id") + 1).cast("long").alias("line_no"),
        "line",
    )
