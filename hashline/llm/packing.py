"""Pack documents into training sequences of a fixed number of tokens.

A document is cut into full windows and one remainder. The remainders are packed by
minimum bin slack: for each window the longest remaining length is placed, then a
subset-sum table held as bits of one integer finds the multiset of remaining lengths that
comes closest to filling the rest, and the table is walked back for the count of each
length. A filling found once is used for as many windows as the lengths last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm.scratch import stored
from hashline.llm.tokens import encoder

#: Remainders packed together in one task; each such pool leaves a few windows short.
POOL = 100_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_filling(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best; ``counts[n]`` items of length n are left."""
    mask, bits, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left and not bits >> room:
            take = min(take, left)
            steps.append((length, take, bits))
            bits |= (bits << (length * take)) & mask
            left, take = left - take, take * 2
        if bits >> room:
            break
    filled, used = bits.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            filled -= length * take
            used[length] = used.get(length, 0) + take
    return used


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each length (1 to ``capacity``)."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(counts)
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, longest = 0, capacity
    while longest:
        if not counts[longest]:
            longest -= 1
            continue
        counts[longest] -= 1
        used = best_filling(counts, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times, at = min(int(counts[n]) // k for n, k in used.items()), 0
        for length, k in used.items():
            for _ in range(k):
                items = order[ends[length] - times : ends[length]]
                window[items], offset[items] = np.arange(made, made + times), at
                ends[length] -= times
                counts[length] -= times
                at += length
        made += times
    return window, offset


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            rows += [
                (doc, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity]), len(ids))
                for at in range(0, len(ids), capacity)
            ]
        columns = list(zip(*rows)) or [()] * 5
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def packed(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 1024, end_id: int = 0, pool: int = POOL,
) -> DataFrame:
    """One row for each piece: where it lies in its document and in which sequence.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``. Each
    document's ids are those of its whole text by the tokenizer file at ``tokenizer``, then
    ``end_id``; a null or empty text has the end id alone. Every id lies in one piece, and
    the pieces of a sequence follow each other from offset 0. Repeated rows are packed as
    rows of their own. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long"), text_col)
    pieces = stored(texts.mapInArrow(lambda b: _pieces(b, tokenizer, capacity, end_id), PIECES), "pieces")
    rest = pieces.where(F.col("length") < capacity)
    pools = rest.count() // pool + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        window, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="pool").assign(
            sequence_id=(window * pools + rows["pool"].to_numpy()) * 2, offset=offset
        )

    number = F.pmod(F.xxhash64("doc_id", "start"), F.lit(pools))
    short = rest.withColumn("pool", number).groupBy("pool").applyInPandas(
        pack, PIECES + ", sequence_id long, offset long"
    )
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.union(short)
