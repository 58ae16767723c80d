"""Near copies of documents: the components of all links of similar shingle sets.

1. Every set of distinct shingles gets a SetSketch: each register keeps the smallest of
   the set's exponentially distributed hash values as the whole logarithm to a base just
   above 1. Documents with equal sets are one class from here on.
2. Runs of registers are band keys; classes that share one are compared on their sketches.
   The joint likelihood of the registers, given both set sizes, rules out pairs whose
   similarity is clearly below the threshold. What is left falls into clusters.
3. Within each cluster links are confirmed on the full sets, exactly.

Steps 2 and 3 work on blocks of bounded size and give spanning links only, so a large
group of copies makes neither a large task nor a row for each of its pairs, and the work on
it grows with its size alone (see :mod:`hashline.llm.groups`).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import groups
from hashline.llm import words as w
from hashline.llm.components import components
from hashline.llm.scratch import stored

#: Two sets of similarity 0.8 share a band with a chance of 1 - (1 - 0.8**4)**32 = 1 - 5e-8.
REGISTERS, BAND = 128, 4
#: SetSketch parameters: logarithm base, rate of the hash values and largest register.
LOG_BASE, RATE, LARGEST = 1.001, 20.0, 65_535
#: Pairs go on to the full sets unless their likeliest similarity is this far below the threshold.
MARGIN = 0.15
#: Shingles of a block.
BLOCK_SHINGLES = 1 << 19

_rng = np.random.default_rng(128)
_SCALE = (_rng.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit hashes, A to Z lower-cased.

    A row with fewer than ``size`` words has its whole sequence as one shingle, a row
    without words none.
    """
    for part in w.slices(column, lower=True):
        found = w.split(part)
        hashes = w.hashes(part, found)
        runs = w.windows(hashes, size)
        for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            if b - a >= size:
                own = np.sort(runs[a : b - size + 1])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield w.mix((hashes[a:b] * w.powers(b - a)).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each set, one row of registers each; sketches merge by maximum."""
    least = np.full((len(sets), REGISTERS), 2**32 - 1, np.uint32)
    for i, own in enumerate(sets):
        for at in range(0, len(own), 4096):
            values = own[at : at + 4096].astype(np.uint32) * _SCALE
            values += _SHIFT
            np.minimum(least[i], values.min(1), out=least[i])
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(LOG_BASE)), 0, LARGEST).astype("<u2")


def may_reach(similarity: float, above, below, n_one, n_other) -> np.ndarray:
    """Whether the likeliest similarity of two sketched sets is at least ``similarity``.

    ``above`` and ``below`` count the registers in which the first sketch is larger and
    smaller. The log-likelihood has one peak, so it is enough to see if it still rises.
    """
    share = n_one / (n_one + n_other)

    def likelihood(s: float) -> np.ndarray:
        step = (LOG_BASE - 1) / LOG_BASE
        chance = lambda x: -np.log1p(-np.maximum(x, 1e-9) * step) / np.log(LOG_BASE)
        more, less = chance(share - (1 - share) * s), chance((1 - share) - share * s)
        same = np.maximum(1 - more - less, 1e-9)
        return above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)

    return likelihood(similarity + 1e-4) >= likelihood(similarity - 1e-4)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, at = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sets, at
            out = {
                "doc_id": batch.column(0).slice(at, len(sets)),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "set_one": pa.array([int(w.mix(s).sum().astype(np.int64)) for s in sets], pa.int64()),
                "set_two": pa.array([int(w.mix(~s).sum().astype(np.int64)) for s in sets], pa.int64()),
                "registers": pa.array([r.tobytes() if len(s) else None for r, s in zip(registers(sets), sets)], pa.binary()),
            }
            at += len(sets)
            sets = []
            return pa.RecordBatch.from_pydict(out)

        for own in shingle_sets(batch.column(1), size):
            sets.append(own)
            if len(sets) == 512:
                yield flush()
        if sets:
            yield flush()


def _near_sketches(table: pa.Table, similarity: float) -> groups.Near:
    n = table["n"].to_numpy()
    sketch = np.frombuffer(b"".join(table["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        there = sketch[others]
        above, below = (sketch[i] > there).sum(1), (sketch[i] < there).sum(1)
        return may_reach(similarity, above, below, n[i], n[others])

    return near


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        sets: list[bytes] = []
        for own in shingle_sets(batch.column(4), size):
            sets.append(own.tobytes())
            if len(sets) == 512 or at + len(sets) == len(batch):
                keys = [batch.column(k).slice(at, len(sets)) for k in range(4)]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(sets, pa.binary())], ["group", "id", "first", "blocks", "shingles"])
                at, sets = at + len(sets), []


def _near_sets(table: pa.Table, percent: int) -> groups.Near:
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    n = np.array([len(s) for s in sets])
    starts = np.cumsum(n) - n
    distinct, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    has = np.zeros(len(distinct), np.int32)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = shingle[starts[i] : starts[i] + n[i]]
        has[own] = 1
        common = np.add.reduceat(has[shingle], starts)[others]
        has[own] = 0
        return 100 * common >= percent * (n[i] + n[others] - common)

    return near


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept``, one row for each row of ``docs``.

    Two documents are linked when their sets of ``shingle``-word runs have at least
    ``percent`` hundredths of their union in common. ``component_id`` is the smallest id
    that links lead to, and the row that has it is kept. A null, empty or wordless text has
    no shingles and is linked with nothing; a row without an id is
    linked with equal sets alone. Rows that repeat an id count as one document with the texts of all of
    them, so they join the groups of each. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            functools.partial(_sketches, size=shingle),
            "doc_id long, n long, set_one long, set_two long, registers binary",
        ),
        "sketches",
    )
    same_set = ["n", "set_one", "set_two"]
    classes = stored(
        sketches.where("n > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("size"))
        .where("size > 1").drop("size"),
        "equal-sets",
    )
    members = sketches.join(classes, same_set, "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    members = stored(
        members.select("doc_id", "n", "class_id", F.expr("if(class_id = doc_id, registers, null)").alias("registers")),
        "set-classes",
    )

    sketched = members.where("registers is not null").select(F.col("doc_id").alias("id"), "n", "registers")
    width = 2 * BAND
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))),
    )
    bands = sketched.select("id", F.explode(keys).alias("group"))
    rows, first = F.count("*").alias("rows"), F.min("id").alias("first")
    shared = stored(
        bands.groupBy("group").agg(rows, first).where("rows > 1")
        .select("group", "first", F.ceil(F.col("rows") / groups.BLOCK_ROWS).alias("blocks")),
        "shared-bands",
    )
    met = bands.join(shared, "group").join(sketched, "id")
    likely = groups.links(met, functools.partial(_near_sketches, similarity=percent / 100 - MARGIN))

    clusters = stored(components(likely).select(F.col("node").alias("id"), F.col("component").alias("group")), "clusters")
    sizes = clusters.join(sketched, "id").groupBy("group").agg(
        first, F.ceil(F.greatest(F.count("*") / groups.BLOCK_ROWS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    )
    clustered = stored(clusters.join(stored(sizes, "cluster-sizes"), "group"), "clusters")
    # Clusters grow with the corpus, so texts are brought to them by a shuffle at every size.
    sets = texts.join(clustered.hint("merge"), "id").select("group", "id", "first", "blocks", "text").mapInArrow(
        functools.partial(_sets, size=shingle), "group long, id long, first long, blocks long, shingles binary"
    )
    links = groups.links(sets, functools.partial(_near_sets, percent=percent))

    found = stored(components(links), "near-copies")
    component = F.coalesce("component", "class_id")
    return members.join(found, F.col("class_id") == F.col("node"), "left").select(
        F.col("doc_id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
