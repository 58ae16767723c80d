"""Removing redelivered copies from a stream, with exact or bounded state.

Without a horizon, Spark's streaming deduplication keeps every id it has
seen, so a copy is dropped however late it comes; that state grows with the
number of distinct ids ever read. With a ``horizon`` (for example ``"1 day"``)
a watermark on the arrival column trails the newest arrival by the horizon and
``dropDuplicatesWithinWatermark`` forgets an id once the watermark has passed
its arrival, so state holds about one horizon of ids. Rows whose arrival is
older than the watermark are dropped as late, which is exact for a feed read
in arrival order whose copies come within the horizon of the first copy.
"""

from pyspark.sql import DataFrame


def once_per_id(
    rows: DataFrame, id_col: str, arrival_col: str | None = None, horizon: str | None = None
) -> DataFrame:
    """``rows`` with one row per ``id_col``; see the module text for ``horizon``."""
    if horizon is None:
        return rows.dropDuplicates([id_col])
    if arrival_col is None:
        raise ValueError("a redelivery horizon needs the arrival column")
    return rows.withWatermark(arrival_col, horizon).dropDuplicatesWithinWatermark([id_col])
