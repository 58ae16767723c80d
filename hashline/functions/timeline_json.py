"""Timeline text: ``{"yyyyMMdd":cnt,...}`` in ascending day order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timeline_json(entries: Column) -> Column:
    """JSON object text of an array of ``struct(day, cnt)``.

    Entries are sorted by day (the struct's first field); no spaces are
    written and counts are plain decimal integers. An empty array gives ``{}``.
    """
    pairs = F.transform(
        F.array_sort(entries),
        lambda e: F.concat(F.lit('"'), e["day"], F.lit('":'), e["cnt"].cast("string")),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
