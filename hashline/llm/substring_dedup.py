"""Remove passages that an earlier document already has.

Every window of ``size`` consecutive words gets two Rabin-Karp hashes, and windows are equal
only if both are, which is 128 bits together. Spark finds the first
document of each repeated window, and the repeated windows of a document merge into
maximal intervals of words to remove.

Most windows occur once, and counting them all would move several times the corpus. So
each window first gets an anchor: the smallest hash among its runs of ``ANCHOR`` words.
Equal windows have equal anchors, and neighbouring windows mostly share theirs, so there
are few of them. Windows are hashed and counted only under anchors that two documents
share, which leaves out no repeated window.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import words as w
from hashline.llm.scratch import stored

ANCHOR = 12


def _windows(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first word in the row, anchor and two independent hashes of each window, slice by slice."""
    run = min(ANCHOR, size)
    for part in w.slices(column):
        found = w.split(part)
        at = w.run_starts(found, size)
        if not len(at):
            continue
        hashes = w.hashes(part, found)
        least, width, span = w.windows(hashes, run), 1, size - run + 1
        while width * 2 <= span:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < span:
            least = np.minimum(least[: width - span], least[span - width :])
        row = np.searchsorted(found.bounds, at, "right") - 1
        both = (w.windows(h, size)[at].view(np.int64) for h in (hashes, w.mix(~hashes)))
        yield row + part.first, at - found.bounds[row], least[at].view(np.int64), *both


def _digest(words: list[bytes]) -> bytes:
    return hashlib.sha256(b" ".join(words)).digest()


def _anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One row for each document (its words and their digest) and for each of its anchors."""
    for batch in batches:
        ids = batch.column(0)
        counts, digests = [], []
        for text in batch.column(1):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            digests.append(_digest(words))
        none = lambda kind: pa.nulls(len(ids), kind)
        yield pa.RecordBatch.from_arrays(
            [ids, none(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
            ["id", "anchor", "n_words", "sha"],
        )
        for row, _, anchor, *_ in _windows(batch.column(1), size):
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
            n = int(new.sum())
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row[new])), pa.array(anchor[new]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())],
                ["id", "anchor", "n_words", "sha"],
            )


def _hashed(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The windows of each document that lie under one of its shared anchors."""
    for batch in batches:
        ids = batch.column(0)
        shared = batch.column(2)
        owner = np.repeat(np.arange(len(ids)), np.diff(shared.offsets.to_numpy()))
        wanted = np.sort(w.mix(shared.flatten().to_numpy().view(np.uint64)) + owner.astype(np.uint64))
        for row, start, anchor, hashes, others in _windows(batch.column(1), size):
            key = w.mix(anchor.view(np.uint64)) + row.astype(np.uint64)
            keep = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep] >> (64 - bits)), pa.array(others[keep]), ids.take(pa.array(row[keep])), pa.array(start[keep].astype(np.int32))],
                ["hash", "other", "id", "start"],
            )


def _trimmed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            starts = starts.values.to_numpy()
            np.add.at(change, starts, 1)
            np.add.at(change, starts + size, -1)
            stays = np.cumsum(change[:-1]) == 0
            removed.append(len(words) - int(stays.sum()))
            kept.append(b" ".join(compress(words, stays.tolist())))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept).cast(pa.string())], ["id", "n_removed", "kept_text"]
        )


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50, with_text: bool = False, bits: int = 64
) -> DataFrame:
    """``id_col, n_words, n_removed, kept_sha256``, one row for each row of ``docs``.

    A word is removed when it lies in a window of ``size`` words whose words also follow
    each other in a document with a smaller id. ``kept_sha256`` is the digest of the words
    that stay, joined by single spaces; ``with_text`` adds them as ``kept_text``, which is
    null for a document that loses nothing. A null text has no words. Rows may repeat an id
    only with the same text, and then each gets the same result. A row without an id loses
    nothing. Other columns are not read. ``bits`` shortens the first hash, which changes no result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(
        texts.mapInArrow(functools.partial(_anchors, size=size), "id long, anchor long, n_words long, sha binary"), "anchors"
    )
    anchors = found.where("anchor is not null").select("id", "anchor")
    shared = stored(
        anchors.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("anchor"),
        "shared-anchors",
    )
    of_doc = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    candidates = stored(texts.join(of_doc, "id"), "candidates")

    windows = candidates.select("id", "text", "anchors").mapInArrow(
        functools.partial(_hashed, size=size, bits=bits), "hash long, other long, id long, start int"
    )
    firsts = stored(
        windows.groupBy("hash", "other").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"),
        "repeated-windows",
    )
    repeats = stored(
        windows.join(firsts, ["hash", "other"]).where("first < id").groupBy("id").agg(F.collect_set("start").alias("starts")), "repeats"
    )
    trimmed = candidates.select("id", "text").join(repeats, "id").mapInArrow(
        functools.partial(_trimmed, size=size), "id long, n_removed long, kept_text string"
    )
    text = ["kept_text"] if with_text else []
    trimmed = trimmed.select("id", "n_removed", F.sha2("kept_text", 256).alias("kept_sha"), *text).dropDuplicates(["id"])
    return found.where("anchor is null").join(trimmed, "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha", F.lower(F.hex("sha"))).alias("kept_sha256"),
        *text,
    )
