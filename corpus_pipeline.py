"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a Parquet table with the columns of
``documents``. The last one returns the place of every piece of text in its sequence.
Rows that repeat an id and text stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashline.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_rules
from hashline.llm.scratch import stored_alone

#: Tokens of the mix, as a share of all that are left when it is made.
MIX_BUDGET = 0.9


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.accepted(docs, jobs.labels(spark, sf_dir))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_copies(docs).where("kept"))


def separate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, on runs of five words."""
    return _only(docs, near_dedup.near_copies(docs).where("kept"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of a mix that takes none twice, so over-long sources lose what exceeds their share."""
    mix = mixing.mixed(docs, jobs.tokenizer_path(), jobs.MIX_TREE, jobs.MIX_WEIGHTS, budget=MIX_BUDGET, epochs=1)
    return _only(docs, mix.where("copies > 0"))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.packed(docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", separate_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def left_by(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """The documents that ``stages`` leave, one after the other.

    Each stage's result is stored, and then its input and intermediate tables are deleted.
    """
    if not stages:
        return jobs.documents(spark, sf_dir)
    *before, (name, stage) = stages
    return stored_alone(spark, lambda: stage(spark, left_by(spark, sf_dir, before), sf_dir), name.replace(" ", "-"))


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the last one's result."""
    return STAGES[-1][1](spark, left_by(spark, sf_dir, STAGES[:-1]), sf_dir)
