"""Rules that reject documents of low quality.

Plain counts reject texts that are too short or repeat themselves. A logistic regression on
hashed n-grams judges the rest: single words, pairs of words and runs of four characters, each
kind as shares of all of its n-grams. It is trained on labelled documents, its scores are
calibrated to chances on documents that it has not learnt from, and a fixed threshold on
the chance decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import labelled, text_stats
from hashline.llm import words as w

#: At most this many labelled documents train the regression.
TRAINING_ROWS = 3_000
#: Their texts have at most this many bytes together, as all of their n-grams come to the driver.
TRAINING_BYTES = 16 << 20
#: Buckets for each of the three kinds of n-grams.
BUCKETS = 1 << 16
STEPS, DECAY = 80, 1e-6
#: Odd numbers that a run's four characters are multiplied by before they are added up.
CHARACTER_FACTORS = (1, 65_599, 8_191_337, 1_000_000_007)
#: A document stays when the chance that it is good is at least this.
THRESHOLD = 0.3
FEWEST_WORDS, MOST_REPEATED = 20, 30


@dataclass
class Regression:
    weights: np.ndarray  # one row of buckets for each kind of n-gram
    bias: float = 0.0
    slope: float = 1.0  # calibration
    shift: float = 0.0

    def margins(self, ngrams: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        total = self.bias
        for weights, (bucket, valid, bounds) in zip(self.weights, ngrams):
            total = total + w.row_sums(weights[bucket] * valid, bounds) / np.maximum(w.row_sums(valid, bounds), 1)
        return total

    def chances(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margins + self.shift)))


def ngrams(part: w.Slice, found: w.Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket of every n-gram, whether it lies within one row, and the rows' bounds, by kind."""
    bits = np.uint64(64 - BUCKETS.bit_length() + 1)
    pairs = w.windows(hashes, 2)
    inside = np.zeros(len(pairs), bool)
    inside[w.run_starts(found, 2)] = True
    text, ends = w.characters(part)
    runs = np.zeros(max(len(text) - 3, 0), np.uint32)
    for k, factor in enumerate(CHARACTER_FACTORS):
        runs += text[k : k + len(runs)] * np.uint32(factor)
    whole = np.ones(len(runs), bool)
    for back in (1, 2, 3):
        last = ends[1:-1] - back
        whole[last[(last >= 0) & (last < len(runs))]] = False
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return [
        (hashes >> bits, np.ones(len(hashes), bool), found.bounds),
        (pairs >> bits, inside, np.minimum(found.bounds, len(pairs))),
        (runs, whole, np.minimum(ends, len(runs))),
    ]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each document that is long enough, as buckets over all kinds and shares."""
    for batch in batches:
        for part in w.slices(batch.column(0)):
            found = w.split(part)
            kinds = ngrams(part, found, w.hashes(part, found))
            buckets, shares = [], []
            rows = np.flatnonzero(np.diff(found.bounds) >= FEWEST_WORDS)
            for i in rows.tolist():
                own = []
                for k, (bucket, valid, bounds) in enumerate(kinds):
                    a, b = bounds[i], bounds[i + 1]
                    counts = np.bincount(bucket[a:b][valid[a:b]].astype(np.int64), minlength=1)
                    at = np.flatnonzero(counts)
                    own.append((at + k * BUCKETS, counts[at] / max(counts.sum(), 1)))
                buckets.append(np.concatenate([x for x, _ in own]).astype("<i4").tobytes())
                shares.append(np.concatenate([x for _, x in own]).astype("<f4").tobytes())
            label = batch.column(1).take(pa.array(part.first + rows))
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.binary()), pa.array(shares, pa.binary()), label],
                                             ["buckets", "shares", "label"])


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray) -> Regression:
    """Train on four fifths of the documents and calibrate on the others."""
    model = Regression(np.zeros((3, BUCKETS)))
    if len(np.unique(labels)) < 2:  # nothing to tell apart: keep everything unless all are bad
        model.shift = 5.0 if not len(labels) or labels[0] else -5.0
        return model
    row = np.repeat(np.arange(len(labels)), [len(b) for b in buckets])
    bucket, share = np.concatenate(buckets), np.concatenate(shares)
    learns = np.arange(len(labels)) % 5 > 0
    learns = learns if len(np.unique(labels[learns])) == 2 == len(np.unique(labels[~learns])) else np.ones(len(labels), bool)
    weights, bias = np.zeros(3 * BUCKETS), float(np.log(labels.mean() / (1 - labels.mean())))
    ahead, ahead_bias = weights, bias
    rate = 2 * len(labels) / (share**2).sum()  # no longer than the curvature of the loss allows
    for step in range(STEPS):
        margin = np.bincount(row, share * ahead[bucket], len(labels)) + ahead_bias
        error = np.where(learns, 1 / (1 + np.exp(-margin)) - labels, 0) / learns.sum()
        slope = np.bincount(bucket, share * error[row], len(weights)) + DECAY * ahead
        before, before_bias = weights, bias
        weights, bias = ahead - rate * slope, ahead_bias - 2 * error.sum()
        push = step / (step + 3)
        ahead, ahead_bias = weights + push * (weights - before), bias + push * (bias - before_bias)
    model.weights, model.bias = weights.reshape(3, BUCKETS), bias
    check = ~learns if (~learns).any() else learns
    margin = (np.bincount(row, share * weights[bucket], len(labels)) + bias)[check]
    good, bad = labels[check].sum(), (1 - labels[check]).sum()
    target = np.where(labels[check] > 0, (good + 1) / (good + 2), 1 / (bad + 2))  # keeps clean splits finite
    middle, width = margin.mean(), margin.std() + 1e-9
    inputs, line = np.stack([(margin - middle) / width, np.ones_like(margin)], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ line))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.1 * np.eye(2)
        move = np.linalg.solve(curve, inputs.T @ (target - chance) - 0.1 * line)
        line = line + move / max(1, np.abs(move).max())
    model.slope, model.shift = float(line[0] / width), float(line[1] - line[0] * middle / width)
    return model


def train(texts: DataFrame) -> Regression:
    """Train on a bounded table of ``text, label``."""
    found = texts.mapInArrow(_shares, "buckets binary, shares binary, label int").toArrow()
    arrays = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in found[name]]
    return fit(arrays("buckets", "<i4"), arrays("shares", "<f4"), found["label"].to_numpy().astype(float))


def trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, training_rows: int) -> Regression:
    return train(labelled.sample(docs, labels, "quality", training_rows, id_col, text_col, TRAINING_BYTES))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _verdicts(part: w.Slice, model: Regression) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text, whether they reject it, and the chance that it is good."""
    found = w.split(part)
    hashes = w.hashes(part, found)
    counts = text_stats.base_counts(part, found, hashes)
    failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
    return counts, failed, model.chances(model.margins(ngrams(part, found, hashes)))


def _judged(batches: Iterator[pa.RecordBatch], model: Regression) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch.column(1)):
            counts, failed, chance = _verdicts(part, model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.rows), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(failed), pa.array(chance)],
                ["id", *COUNTS, "base_failed", "good"],
            )


def judged(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``id_col``, the counts, ``base_failed``, ``good`` and ``kept``, one row for each row of ``docs``.

    ``base_failed`` marks texts of fewer than 20 words or with more than 30 in 100 words in
    repeated windows. ``good`` is the calibrated chance that ``labels.quality`` is 1. A null
    text has no words. Labels other than 0 and 1 are ignored. Repeated rows each have a result,
    the same (but for rounding) where their texts are equal.
    """
    model = trained(docs, labels, id_col, text_col, training_rows)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    schema = "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, good double"
    return texts.mapInArrow(functools.partial(_judged, model=model), schema).select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", "good", (~F.col("base_failed") & (F.col("good") >= threshold)).alias("kept")
    )


def _accepted(batches: Iterator[pa.RecordBatch], model: Regression, text: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch.column(text)):
            _, failed, chance = _verdicts(part, model)
            yield batch.slice(part.first, part.rows).filter(pa.array(~failed & (chance >= threshold)))


def accepted(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD, training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns, in one pass."""
    model = trained(docs, labels, id_col, text_col, training_rows)
    keep = functools.partial(_accepted, model=model, text=docs.columns.index(text_col), threshold=threshold)
    return docs.mapInArrow(keep, docs.schema)
