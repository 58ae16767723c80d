"""Mix sources to target weights, in tokens.

A budget of tokens is divided down a tree, such as domain, language and source. A node's
share goes to its children by weight; what a child can't use goes to its siblings, and only
what none of them can use is left to the nodes above. Each leaf then takes whole epochs of
its documents and the start of one more, in an order drawn from the seed and the epoch.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.llm.scratch import stored
from hashline.llm.tokens import encoder

#: Documents of a leaf that one task puts in order.
ORDERED = 50_000


def shares(amount: float, weights: dict, room: dict) -> dict:
    """Divide ``amount`` by weight with no more than ``room`` for each; the rest is left over."""
    given = dict.fromkeys(room, 0.0)
    # Those that are full first come first, so what they can't use is there for all after them.
    open_ = sorted((k for k in room if weights[k] > 0 and room[k] > 0), key=lambda k: room[k] / weights[k])
    after = list(itertools.accumulate((weights[k] for k in reversed(open_)), initial=0.0))[:0:-1]
    for k, total in zip(open_, after):
        given[k] = min(room[k], amount * weights[k] / total)
        amount -= given[k]
    return given


def leaf_budgets(leaves: dict[tuple, float], weights: dict[tuple, float], amount: float) -> dict[tuple, float]:
    """Tokens for each leaf, by its path.

    ``leaves`` gives the most tokens that each leaf can supply, ``weights`` the weight of any node by
    its path; a node that it lacks has weight 1. Leaves with a weight of 0 at any level get nothing
    and give their parents no room.
    """
    below: dict[tuple, set] = {}
    room = dict(leaves)
    for path in leaves:
        for n in range(len(path), 0, -1):
            below.setdefault(path[: n - 1], set()).add(path[:n])
    weight = lambda path: weights.get(path, 1.0)
    for node in sorted(below, key=len, reverse=True):
        room[node] = sum(room[k] for k in below[node] if weight(k) > 0)
    given = {(): min(amount, room.get((), 0.0))}
    for node in sorted(below, key=len):
        children = sorted(below[node])
        given |= shares(given[node], {k: weight(k) for k in children}, {k: room[k] for k in children})
    return {path: given[path] for path in leaves}


def _counted(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.array([len(ids) for ids in encoder(tokenizer).encode(batch.column(0))], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], counts], [*batch.schema.names[1:], "tokens"])


def mixed(
    docs: DataFrame, tokenizer: str, tree: dict, weights: dict[tuple, float], budget: float = 1.0, epochs: int = 4,
    seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col``, the tree's columns, ``tokens`` and ``copies``, one row for each row of ``docs``.

    ``tree`` names the levels from the top and gives an expression for each; a null value is a
    node of its own, named by the empty string. ``budget`` is the size of the mix as a multiple
    of all tokens, and no document is taken more than ``epochs`` times. ``copies`` tells how
    often the mix has the document. A document never exceeds its leaf's budget, so each leaf
    may fall short by less than one document. Empty texts have no tokens and come with the
    documents around them. Repeated rows count as documents of their own. The table of leaves is read on the driver; it has one row for each
    source that weights could be given for.
    """
    levels = [f"level{i}" for i in range(len(tree))]
    names = [F.coalesce(F.expr(e).cast("string"), F.lit("")).alias(k) for k, e in zip(levels, tree.values())]
    schema = "id long, " + ", ".join(f"{k} string" for k in levels) + ", tokens long"
    counted = stored(
        docs.select(text_col, F.col(id_col).cast("long").alias("id"), *names).mapInArrow(
            functools.partial(_counted, tokenizer=tokenizer), schema
        ),
        "token-counts",
    )
    rows = counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")).collect()
    sizes = {tuple(r[k] for k in levels): (r.tokens, r.docs) for r in rows}
    amount = budget * sum(t for t, _ in sizes.values())
    given = leaf_budgets({p: float(t * epochs) for p, (t, _) in sizes.items()}, weights, amount) if sizes else {}
    plan = []
    for path, (tokens, n) in sizes.items():
        own = round(given[path])
        whole = min(own // tokens, epochs) if tokens else 1
        plan.append((*path, int(whole), int(own - whole * tokens), n // ORDERED + 1))
    spark = docs.sparkSession
    leaves = ", ".join(f"{k} string" for k in levels)
    plan = spark.createDataFrame(plan, f"{leaves}, whole long, rest long, parts long")

    # The plan has been on the driver already, so it is small enough to send to every executor.
    # The start of the next epoch: whole parts of the order, then single documents of one part.
    draw = F.pmod(F.xxhash64(F.lit(seed), "whole", "id"), F.lit(2**31))
    drawn = counted.join(F.broadcast(plan), levels).withColumn("draw", draw).withColumn("part", F.floor(F.col("draw") * F.col("parts") / 2**31))
    parts = drawn.groupBy(*levels, "part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*levels).orderBy("part")) - F.col("size")
    parts = stored(parts.withColumn("before", before), "parts")
    drawn = drawn.join(parts, [*levels, "part"])
    within = F.col("before") + F.col("size") <= F.col("rest")
    cut = ~within & (F.col("before") < F.col("rest"))
    order = Window.partitionBy(*levels, "part").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    out = [F.col("id").alias(id_col), *(F.col(k).alias(name) for k, name in zip(levels, tree)), "tokens"]
    sure = drawn.where(~cut).select(*out, (F.col("whole") + within.cast("long")).alias("copies"))
    single = drawn.where(cut).withColumn("upto", F.col("before") + F.sum("tokens").over(order))
    return sure.union(single.select(*out, (F.col("whole") + (F.col("upto") <= F.col("rest")).cast("long")).alias("copies")))
