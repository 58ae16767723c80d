"""Quality scores by gradient-boosted trees over statistics of each document.

Trees are grown on histograms: every statistic is cut into a fixed number of bins, and the
best split of a node comes from sums for each bin. Each tree is complete and lies in flat
arrays, where the children of node i are 2i + 1 and 2i + 2, so a whole batch walks down
all trees with a few numpy operations for each level.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import labelled, text_stats
from hashline.llm import words as w

#: At most this many labelled documents train the trees.
TRAINING_ROWS = 20_000
BINS, DEPTH, TREES, RATE, SMOOTH = 64, 4, 60, 0.15, 5.0


@dataclass
class Trees:
    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        total, at = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Train on rows of statistics with labels 0 and 1; without rows every score is one half."""
    inner, n_features = 2**DEPTH - 1, rows.shape[1]
    positive = labels.sum() + 0.5
    trees = Trees(float(np.log(positive / (len(labels) + 1 - positive))), *(np.zeros((TREES, k)) for k in (inner, inner, inner + 1)))
    trees.feature = trees.feature.astype(np.int64)
    if not len(rows):
        return trees
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    bins = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(n_features)], 1)
    cell = bins + np.arange(n_features) * BINS
    total = np.full(len(rows), trees.start)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (n_features * BINS) + cell).ravel()
            sums = [
                np.bincount(at, np.repeat(x, n_features), width * n_features * BINS).reshape(width, n_features, BINS).cumsum(2)
                for x in (slope, curve)
            ]
            gain = sum(
                g**2 / (h + SMOOTH)
                for g, h in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1]))
            )[..., :-1]
            best = gain.reshape(width, -1).argmax(1)
            feature, edge = best // (BINS - 1), best % (BINS - 1)
            trees.feature[tree, first : first + width] = feature
            trees.threshold[tree, first : first + width] = edges[edge, feature]
            own = node - first
            node = 2 * node + 1 + (bins[np.arange(len(rows)), feature[own]] > edge[own])
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + SMOOTH) * RATE
        trees.leaf[tree] = value
        total += value[leaf]
    return trees


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch.column(0)):
            values = [pa.array(r) for r in (text_stats.statistics(part).tolist(),)]
            yield pa.RecordBatch.from_arrays([*values, batch.column(1).slice(part.first, part.rows)], ["stats", "label"])


def train(texts: DataFrame) -> Trees:
    """Train on a bounded table of ``text, label``."""
    found: pd.DataFrame = texts.mapInArrow(_statistics, "stats array<double>, label int").toPandas()
    width = text_stats.statistics(w.Slice(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]
    rows = np.array(found["stats"].tolist(), np.float32).reshape(-1, width)
    return grow(rows, found["label"].to_numpy(float))


def _scores(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.slices(batch.column(1)):
            score = trees.score(text_stats.statistics(part))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.rows), pa.array(score)], ["id", "score"])


def quality_scores(
    docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``id_col, held_out, score, predicted``, one row for each row of ``docs``.

    ``score`` is the chance that the label is 1, by the text alone; a null text scores like
    an empty one. Labels other than 0 and 1 and those of held-out ids train nothing.
    Repeated rows each have a result, the same (but for rounding) where their texts are equal.
    """
    trees = train(labelled.sample(docs, labels, label, training_rows, id_col, text_col))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return texts.mapInArrow(functools.partial(_scores, trees=trees), "id long, score double").select(
        F.col("id").alias(id_col),
        labelled.held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
