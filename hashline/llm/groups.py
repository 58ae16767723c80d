"""Links within groups of rows, found block by block and without listing all pairs.

A group may have any number of rows. Its first row is compared with all others, in blocks, and
each block's rows are compared with each other. Rows that links join with the first row are
settled: nothing else can change that they belong together. Only rows that are left must meet
the whole group, so a large group of copies costs in proportion to its size.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashline.llm.scratch import stored

CELL = ["group", "one", "two"]
#: Rows of a block.
BLOCK_ROWS = 1024
#: Tells which of the rows at some places of a table the row at one place is linked with.
Near = Callable[[int, np.ndarray], np.ndarray]


def _in_cells(rows: DataFrame, one: Column, two: Column) -> DataFrame:
    """Rows with their cell, brought together and sorted by it."""
    return rows.withColumns({"one": one, "two": two}).repartition(*CELL).sortWithinPartitions(*CELL, "id")


def _upto(n: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n - 1)


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time, from batches sorted by cell."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        keys = np.stack([table[c].to_numpy() for c in CELL])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield table.slice(a, b - a)
        rest = table.slice(int(starts[-1]))
    if rest is not None:
        yield rest


def spanning_links(count: int, near: Near) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that join the same rows as all links would, and the rows not joined with row 0.

    There are at most ``count - 1`` links. A row that has been reached is never compared again
    with rows reached before it.
    """
    links, reached, rest, apart = [], [0], np.arange(1, count), None
    while len(rest):
        if not reached:
            apart = rest if apart is None else apart
            reached, rest = [int(rest[0])], rest[1:]
            continue
        i = reached.pop()
        hit = near(i, rest)
        found = rest[hit].tolist()
        links += [(i, j) for j in found]
        reached += found
        rest = rest[~hit]
    return links, rest if apart is None else apart


def _linked(batches: Iterator[pa.RecordBatch], near: Callable[[pa.Table], Near]) -> Iterator[pa.RecordBatch]:
    """The links of each cell, and a row without ``b`` for each row apart from its group's first."""
    for table in cells(batches):
        links, apart = spanning_links(len(table), near(table))
        if table["blocks"][0].as_py() == 1:
            apart = apart[:0]  # the cell is the whole group
        ids = table["id"].to_numpy()
        ends = np.array(links, np.int64).reshape(-1, 2)
        a, b = np.append(ids[ends[:, 0]], ids[apart]), pa.array(ids[ends[:, 1]], pa.int64())
        group = pa.array(np.full(len(a), table["group"][0].as_py(), np.int64))
        b = pa.concat_arrays([b, pa.nulls(len(apart), pa.int64())])
        yield pa.RecordBatch.from_arrays([group, pa.array(a, pa.int64()), b], ["group", "a", "b"])


def links(rows: DataFrame, near: Callable[[pa.Table], Near]) -> DataFrame:
    """``a, b``: links that join the same ids as all links within groups would.

    ``rows`` has ``group``, ``id``, the group's smallest id as ``first``, the number of ``blocks``
    that its rows are dealt to, and whatever ``near`` compares.
    """
    find = functools.partial(_linked, near=near)
    schema = "group long, a long, b long"
    everywhere = F.when(F.col("id") == F.col("first"), _upto(F.col("blocks"))).otherwise(F.array(_block(F.col("blocks"))))
    stars = rows.withColumn("own", F.explode(everywhere))
    found = stored(_in_cells(stars, F.col("own"), F.col("own")).mapInArrow(find, schema), "links")
    apart = found.where("b is null").select("group", F.col("a").alias("id"))
    found = found.where("b is not null").select("a", "b")
    if apart.isEmpty():
        return found

    # Blocks of rows that are apart come first; they meet each other and all blocks after them.
    per_block = F.ceil(F.count("*") / F.lit(BLOCK_ROWS))
    few = stored(apart.groupBy("group").agg(per_block.alias("few")), "rows-apart")
    dealt = rows.join(few, "group").join(apart.withColumn("apart", F.lit(True)), ["group", "id"], "left")
    own = F.when(F.col("apart"), _block(F.col("few"))).otherwise(F.col("few") + _block(F.col("blocks")))
    meets = F.when(F.col("apart"), _upto(F.col("few") + F.col("blocks"))).otherwise(_upto(F.col("few")))
    dealt = dealt.withColumns({"own": own, "other": F.explode(meets)})
    more = _in_cells(dealt, F.least("own", "other"), F.greatest("own", "other")).mapInArrow(find, schema)
    return found.union(more.where("b is not null").select("a", "b"))
