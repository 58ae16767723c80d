"""Labelled documents to learn from, apart from a fifth that is held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashline.llm.scratch import stored


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def sample(
    docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str, most_bytes: int | None = None
) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents that are not held out.

    The rows with the smallest hash of their id are taken, so the sample is the same in
    every run and spreads over the whole corpus. With ``most_bytes`` it ends before the text
    that would take it beyond that size in all.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(id_col))
        .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "label")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id")
    if most_bytes is None:
        return rows.select("text", "label")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "training-rows")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    upto = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "label", "place"))  # ``most`` narrow rows
    fits = rows.select("id", "label", "place", size.alias("size")).withColumn("upto", upto).where(F.col("upto") <= most_bytes)
    return rows.join(F.broadcast(fits.select("place")), "place").select("text", "label")
