"""Token ids of a corpus in compressed files that can be read from any position.

The files are Parquet with one row for each shard, a run of documents in ascending id
order. A shard's ids are compressed by a grammar (Re-Pair): the most frequent pairs of
neighbouring symbols are replaced by new symbols, until no pair is frequent or there are no
more symbols. The shard stores the
rules (``left`` and ``right`` of each new symbol), how many ids each new symbol expands to,
and the symbols that are left. The expansion lengths tell which symbols hold a given range
of ids, so a reader expands only those. No pair runs over the end of a document.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashline.llm.scratch import stored
from hashline.llm.tokens import encoder, ragged

#: Ids of one shard; a longer document has a shard to itself.
SHARD_IDS = 1 << 20
#: New symbols start here, above every id of the tokenizer; all symbols fit in 16 bits.
FIRST_RULE, MOST_RULES = 50_432, 15_000
#: How often a pair must occur to be replaced, and the fewest rules that a round may add.
LEAST, FEWEST_RULES = 12, 2000

SHARDS = (
    "first_doc long, part int, n_ids long, left binary, right binary, expands binary, symbols binary, "
    "doc_ids binary, doc_lengths binary"
)


def _frequent(pairs: np.ndarray, most: int) -> np.ndarray:
    """The pairs that occur often enough, the ``most`` most frequent of them, in order."""
    pairs = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, int)
    counts = np.diff(np.append(starts, len(pairs)))
    often = np.flatnonzero(counts >= LEAST)
    if len(often) > most:
        often = np.sort(often[np.argsort(-counts[often], kind="stable")[:most]])
    return pairs[starts[often]]


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(14)


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols and the left and right side of each rule; ``ends`` marks each document's last id."""
    symbols, left, right = ids.astype(np.uint32), [], []
    made = 0
    while made < MOST_RULES:
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:]
        left_over = MOST_RULES - made
        chosen = _frequent(pairs[~ends[:-1]], min(left_over, max(left_over // 3, FEWEST_RULES)))
        if not len(chosen):
            break
        # One rule for each slot of a table; a pair whose slot is taken waits for the next round.
        _, first = np.unique(_slot(chosen), return_index=True)
        first.sort()
        chosen = chosen[first]
        rule_at = np.full(1 << 18, -1, np.int16)
        rule_at[_slot(chosen)] = np.arange(len(chosen))
        rule = rule_at[_slot(pairs)]
        at = np.flatnonzero((rule >= 0) & ~ends[:-1])
        rule = rule[at].astype(np.int64)
        found = chosen[rule] == pairs[at]
        at, rule = at[found], rule[found]
        # Of overlapping pairs, take the first, third and so on.
        begins = np.append(True, np.diff(at) != 1)[: len(at)]
        run = at[begins][np.cumsum(begins) - 1]
        at, rule = at[(at - run) % 2 == 0], rule[(at - run) % 2 == 0]
        symbols[at] = FIRST_RULE + made + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        ends[at] = ends[at + 1]
        symbols, ends = symbols[keep], ends[keep]
        left.append(chosen >> np.uint32(16))
        right.append(chosen & np.uint32(0xFFFF))
        made += len(chosen)
    none = [np.zeros(0, np.uint32)]
    return symbols, np.concatenate(left or none), np.concatenate(right or none)


def expansions(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each new symbol stands for, and all of their ids one after the other."""
    symbols, rule = np.arange(len(left)) + FIRST_RULE, np.arange(len(left))
    while len(big := np.flatnonzero(symbols >= FIRST_RULE)):
        copies = np.ones(len(symbols), np.int64)
        copies[big] = 2
        at = (np.cumsum(copies) - copies)[big]
        a, b = left[symbols[big] - FIRST_RULE], right[symbols[big] - FIRST_RULE]
        symbols, rule = np.repeat(symbols, copies), np.repeat(rule, copies)
        symbols[at], symbols[at + 1] = a, b
    return np.bincount(rule, minlength=len(left)), symbols.astype(np.uint32)


class Shard:
    """One stored shard, opened for reading."""

    def __init__(self, row: dict):
        array = lambda name, kind: np.frombuffer(row[name], kind)
        self.symbols = array("symbols", "<u2").astype(np.int64)
        self.doc_ids, self.doc_lengths = array("doc_ids", "<i8"), array("doc_lengths", "<i8")
        self.expands = array("expands", "<u4").astype(np.int64)
        _, self.ids = expansions(array("left", "<u2").astype(np.int64), array("right", "<u2").astype(np.int64))
        self.ids = np.concatenate([np.arange(FIRST_RULE, dtype=np.uint32), self.ids])
        self.lengths = np.concatenate([np.ones(FIRST_RULE, np.int64), self.expands])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ends = np.cumsum(self.lengths[self.symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the shard, from the symbols that hold them alone."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        part = self.symbols[first : last + 1]
        before = self.ends[first] - self.lengths[part[0]]
        return self.ids[ragged(self.starts[part], self.lengths[part])][start - before : stop - before]


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    docs, runs, size, part = [], [], 0, 0

    def full() -> pa.RecordBatch:
        lengths = np.array([len(r) for r in runs], "<i8")
        ends = np.zeros(lengths.sum(), bool)
        ends[np.cumsum(lengths) - 1] = True
        symbols, left, right = compress(np.concatenate(runs), ends)
        expands, _ = expansions(left.astype(np.int64), right.astype(np.int64))
        row = {
            "first_doc": docs[0], "part": part, "n_ids": size,
            "left": left.astype("<u2").tobytes(), "right": right.astype("<u2").tobytes(),
            "expands": expands.astype("<u4").tobytes(), "symbols": symbols.astype("<u2").tobytes(),
            "doc_ids": np.array(docs, "<i8").tobytes(), "doc_lengths": lengths.tobytes(),
        }
        kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.binary()] * 6]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    for batch in batches:
        for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
            if runs and size + len(ids) >= SHARD_IDS:
                yield full()
                docs, runs, size, part = [], [], 0, part + 1
            docs.append(doc)
            runs.append(np.append(ids, np.uint32(end_id)))
            size += len(ids) + 1
    if runs:
        yield full()


def write(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """Write the token files of ``docs`` in ascending id order; returns the stored shards.

    Each document has the ids of its whole text and then ``end_id``; a null text is empty and a null id is -1.
    Rows that repeat an id are stored one after the other. Other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-1)).alias(id_col), text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    return stored(texts.mapInArrow(functools.partial(_shards, tokenizer=tokenizer, end_id=end_id), SHARDS), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(row)
            ends = np.cumsum(shard.doc_lengths)
            starts = ends - shard.doc_lengths
            sums = [zlib.crc32(shard.read(a, b).astype("<u4")) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [shard.doc_ids, starts + row["before"], shard.doc_lengths, np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its ids.

    ``start`` is the number of ids of all documents before it. It is summed over one row
    for each shard.
    """
    order = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    places = shards.select(
        "first_doc", "part", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("before")
    )
    return shards.join(places, ["first_doc", "part"]).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
