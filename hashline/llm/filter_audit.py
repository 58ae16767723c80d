"""How filters of documents act on each other, in every order they could be applied in.

A document's outcome at every step of every order follows from the set of filters that it
fails. Documents are therefore counted by that set, and each set stands for a wide counter: one
integer with a 64-bit field for each step of each order, 600 of them for five filters. A part's
integers are multiplied by their counts and added up, and the total is cut into its fields. No
field can run over into the next one, as no count of documents reaches 2**63.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.llm import words as w

#: Fewer words fail A. Fewer distinct words in a hundred fail B, more capitals in a hundred characters fail C.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
#: Any of these characters fails D.
SYMBOLS = "#$%&*|"
FILTERS = "ABCDE"
#: E fails a text that a document with a smaller id has.
COPY = 1 << FILTERS.index("E")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True

COUNTS = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failed_filters(part: w.Slice) -> np.ndarray:
    """For each row of a slice, the filters A to D that it fails, as bits from the lowest."""
    found, rows = w.split(part), np.arange(part.rows)
    n_words = np.diff(found.bounds)
    own = np.repeat(rows, n_words)
    keys = w.mix(w.hashes(part, found) ^ w.mix(own.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    distinct = np.bincount(own[first], minlength=part.rows)
    count = lambda marks: w.row_sums(marks.astype(np.int64), part.bounds)
    capitals = count((part.data >= 65) & (part.data <= 90))
    characters = count((part.data & 0xC0) != 0x80)
    return (
        (n_words < LEAST_WORDS)
        | (100 * distinct < LEAST_DISTINCT * n_words) << 1
        | (100 * capitals > MOST_CAPITALS * characters) << 2
        | (count(_IS_SYMBOL[part.data]) > 0) << 3
    )


def _tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch.column(0)):
            bounds = part.bounds.tolist()
            texts = [hashlib.sha256(part.data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:])]
            rest = [c.slice(part.first, part.rows) for c in batch.columns[1:]]
            failed = pa.array(failed_filters(part).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*rest, failed, pa.array(texts, pa.binary())], ["id", "part", "failed", "text"])


@functools.cache
def wide_counters(filters: int) -> dict[str, list[int]]:
    """For each outcome, the integer of every set of failed filters.

    Field ``order * filters + step`` is 1 where a document that fails the set has the outcome.
    """
    orders = np.array(list(itertools.permutations(range(filters))))
    out: dict[str, list[int]] = {"kept": [], "removed": [], "redundant": [], "unique_fails": []}
    for failed in range(1 << filters):
        here = (failed >> orders & 1).astype(bool)
        upto = np.maximum.accumulate(here, axis=1)
        before = np.pad(upto, ((0, 0), (1, 0)))[:, :-1]
        for name, marks in (
            ("kept", ~upto), ("removed", here & ~before), ("redundant", here & before), ("unique_fails", 1 << orders == failed),
        ):
            out[name].append(int.from_bytes(marks.astype("<u8").tobytes(), "little"))
    return out


def _audited(rows: pd.DataFrame, filters: str) -> pd.DataFrame:
    orders, wide = list(itertools.permutations(filters)), wide_counters(len(filters))
    steps = len(orders) * len(filters)

    def fields(outcome: str, counts: str) -> np.ndarray:
        total = sum(wide[outcome][f] * int(c) for f, c in zip(rows["failed"], rows[counts]))
        return np.frombuffer(total.to_bytes(8 * steps, "little"), "<i8")

    letter = np.array(orders).ravel()
    removed = fields("removed", "docs")
    sums = {f: int(removed[letter == f].sum()) for f in filters}
    return pd.DataFrame({
        "part": rows["part"].iloc[0],
        "filter_order": np.repeat(["".join(o) for o in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
        "kept": fields("kept", "docs"),
        "removed": removed,
        "redundant": fields("redundant", "docs"),
        "unique_fails": fields("unique_fails", "docs"),
        "good_lost": fields("removed", "good"),
        "toxic_lost": fields("removed", "toxic"),
        "shapley": [sums[f] for f in letter],
    })


def audited(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """``part, filter_order, step`` and the outcome counts, for each part, order and step.

    ``counts`` has ``part, failed, docs, good, toxic``: how many documents of a part fail exactly
    the filters whose bits ``failed`` has (the first filter's is the lowest), and how many of them
    are good or toxic. A part has a row for each set of filters at most.
    """

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        return _audited(rows, filters)

    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {COUNTS}")


def failure_counts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``part, failed, docs, good, toxic`` of the filters A to E, for :func:`audited`.

    A null text is empty and a null part is the empty string. Of rows that repeat an id and a text
    within a part, all but one count as copies. An id that is labelled more than once is good or toxic
    if any of its labels says so. Rows without an id are copies of each other where their texts are equal.
    """
    texts = docs.select(
        text_col, F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    ).mapInArrow(_tested, "id long, part string, failed int, text binary")
    marked = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    group = ["text", "part", "failed", "good", "toxic"]
    rows = texts.join(marked, "id", "left").fillna(0, ["good", "toxic"])
    # Copies are merged before the smallest id of each text is looked for.
    same = rows.groupBy(*group).agg(F.count("*").alias("docs"), F.min("id").alias("id"))
    first = F.col("id").eqNullSafe(F.min("id").over(Window.partitionBy("text"))).cast("long")
    split = F.explode(F.array(
        F.struct("failed", F.col("first").alias("docs")),
        F.struct((F.col("failed") + COPY).alias("failed"), (F.col("docs") - F.col("first")).alias("docs")),
    ))
    return (
        same.withColumn("first", first).select("part", "good", "toxic", split.alias("s")).groupBy("part", "s.failed")
        .agg(*(F.sum(F.col("s.docs") * c).alias(name) for name, c in (("docs", F.lit(1)), ("good", F.col("good")), ("toxic", F.col("toxic")))))
    )
