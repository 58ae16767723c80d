"""Distinct authors of hashtags over any period, from hourly summaries.

Distinct counts can't be added: an author of two hours is one author of the day. Each hashtag and
hour is therefore stored as a HyperLogLog sketch, and the sketches of a period are merged. Copies
of a post have the same author, so they need not be removed first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashline.functions.timefmt import hour_index, hour_string_of_index, week_start_day
from hashline.operators.extract import mentions

#: Each sketch has 2**14 registers, which gives a standard error of 0.8%. Few authors are counted exactly.
REGISTERS_LOG2 = 14


def hourly_authors(posts: DataFrame) -> DataFrame:
    """``hashtag, date, authors``: a sketch of the authors who used a hashtag in an hour."""
    said = mentions(posts, carry=("ts", "user_id"))
    hour = hour_string_of_index(hour_index(F.col("ts"))).alias("date")
    return said.groupBy("hashtag", hour).agg(F.hll_sketch_agg("user_id", REGISTERS_LOG2).alias("authors"))


def authors_by(summaries: DataFrame, period: Column, name: str) -> DataFrame:
    """``hashtag, <name>, authors``: how many authors used each hashtag in each period.

    ``period`` is an expression over ``date``, an hour as ``yyyyMMddHH``.
    """
    number = F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double")
    return summaries.groupBy("hashtag", period.alias(name)).agg(number.alias("authors"))


def weekly_authors(summaries: DataFrame) -> DataFrame:
    """Authors by week; ``week`` is the Monday that starts it, as ``yyyyMMdd``."""
    return authors_by(summaries, week_start_day(F.substring("date", 1, 8)), "week")
