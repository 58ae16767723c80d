"""Exact copies of documents, found by naming blocks of text.

Every text is cut into blocks of a fixed number of bytes. Distinct blocks are sorted
into names made of integers: first into 2**64 buckets by a hash, then by their bytes
within a bucket, so a name is ``(bucket, rank in the bucket)`` and two different blocks
never share one. Neighbouring names are then paired and the pairs named in the same way,
level by level, until one name is left for each document. Two documents have the same
last name, reached at the same level, exactly when their texts are equal.

Whole texts cross the network once, and copies of a block are merged before that.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashline.llm.scratch import stored

BLOCK_BYTES = 16384


def _named(rows: DataFrame, content: list[str], kept: list[str], buckets: int | None) -> DataFrame:
    """``kept`` and the name of each row's content, as columns ``bucket`` and ``rank``."""
    bucket = F.xxhash64(*content)
    if buckets:
        bucket = F.pmod(bucket, F.lit(buckets))
    rows = rows.withColumn("bucket", bucket)
    different = rows.select("bucket", *content).distinct()
    shared = stored(different.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    if shared.isEmpty():  # the usual case: every bucket holds one block, of rank 0
        return rows.select(*kept, "bucket", F.lit(0).alias("rank"))
    order = Window.partitionBy("bucket").orderBy(*content)
    ranks = stored(
        different.join(shared, "bucket", "left_semi").withColumn("rank", F.row_number().over(order) - 1), "ranks"
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ["bucket", *content]]
    return rows.alias("r").join(ranks.alias("k"), same, "left").select(
        *(F.col(f"r.{c}").alias(c) for c in [*kept, "bucket"]), F.coalesce("k.rank", F.lit(0)).alias("rank")
    )


def _blocks(data: Column, size: int) -> Column:
    last = F.greatest(F.ceil(F.length(data) / size).cast("int"), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    buckets: int | None = None,
) -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256``, one row for each row of ``docs``.

    ``keep_id`` is the largest id among the rows with the same text, ``group_size`` their
    number, and ``kept`` tells whether the row is the one that stays. A null text counts
    as empty, and all empty texts are equal. Rows that repeat an id count one by one; of
    such rows with equal text all are marked kept. Other columns of ``docs`` are not read.
    ``buckets`` lowers the number of buckets, which changes no result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")
    )
    rows = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "id",
        F.sha2("data", 256).alias("sha"),
        _blocks(F.col("data"), block_bytes).alias("blocks"),
    ).select("row", "id", "sha", F.size("blocks").alias("left"), F.posexplode("blocks").alias("pos", "block"))
    rows = rows.withColumn("sha", F.when(F.col("pos") == 0, F.col("sha")))
    names = stored(_named(rows, ["block"], ["row", "id", "sha", "pos", "left"], buckets), "block-names")

    firsts = names.where("pos = 0")
    levels, level = [firsts.where("left = 1").select("row", F.lit(0).alias("level"), "bucket", "rank")], 0
    names = names.where("left > 1").select("row", "pos", "left", "bucket", "rank")
    while not names.isEmpty():
        level += 1
        pairs = names.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pair"), "left").agg(
            *(F.max(F.when(F.col("pos") % 2 == i, F.col(c))).alias(f"{c}{i}") for i in (0, 1) for c in ("bucket", "rank"))
        )
        pairs = pairs.withColumnRenamed("pair", "pos").withColumn("left", F.ceil(F.col("left") / 2).cast("int"))
        named = stored(_named(pairs, ["bucket0", "rank0", "bucket1", "rank1"], ["row", "pos", "left"], buckets), "pair-names")
        levels.append(named.where("left = 1").select("row", F.lit(level).alias("level"), "bucket", "rank"))
        names = named.where("left > 1")
    last = levels[0]
    for more in levels[1:]:
        last = last.union(more)

    name = ["level", "bucket", "rank"]
    rows = firsts.select("row", "id", "sha").join(last, "row") if level else firsts.select(
        "row", "id", "sha", F.lit(0).alias("level"), "bucket", "rank")
    groups = stored(
        rows.groupBy(*name).agg(F.max("id").alias("keep_id"), F.count("*").alias("n")).where("n > 1"), "copy-groups"
    )
    keep = F.coalesce("keep_id", "id")
    return rows.join(groups, name, "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
