"""Each operator of this package applied to whole tables, with production settings.

Every job takes a session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashline.llm import (
    boosted_quality,
    exact_dedup,
    filter_audit,
    language_id,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    substring_dedup,
    token_files,
    url_rules,
    whitening,
)
from hashline.sources.tables import read_table, table_path

#: The mix's tree. Sources are numbered, and each run of five belongs to one domain; one without a number is its own.
MIX_TREE = {
    "domain": "coalesce('domain' || (try_cast(regexp_extract(source, '([0-9]+)$', 1) as long) div 5), 'domain of ' || source)",
    "language": "lang",
    "source": "source",
}
#: Half of the mix is English wherever a domain has enough of it; all else weighs the same.
MIX_WEIGHTS = {(f"domain{i}", "en"): 3.0 for i in range(4)}

PAGE_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "documents"), "documents")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "labels"), "labels")


def tokenizer_path() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_dedup.exact_copies(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, by boosted trees."""
    return boosted_quality.quality_scores(documents(spark, tables_dir), labels(spark, tables_dir))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the first document of its group of near copies, on runs of four words."""
    return near_dedup.near_copies(documents(spark, tables_dir), shingle=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of the corpus's own size takes each document, four times at most."""
    return mixing.mixed(documents(spark, tables_dir), tokenizer_path(), MIX_TREE, MIX_WEIGHTS)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return quality_rules.judged(documents(spark, tables_dir), labels(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    return packing.packed(documents(spark, tables_dir), tokenizer_path())


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by its letters."""
    return language_id.languages(documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back from them."""
    return token_files.documents(token_files.write(documents(spark, tables_dir), tokenizer_path()))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return substring_dedup.without_repeats(documents(spark, tables_dir))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its rule and whether it may be used."""
    pages = read_table(spark, table_path(tables_dir, "pages"), "pages")
    return url_rules.judged(pages, PAGE_RULES)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its 16 leading axes.

    ``deviation`` is null where it is beyond 64 bits, which takes a billion vectors.
    """
    vectors = read_table(spark, table_path(tables_dir, "embeddings"), "embeddings")
    return whitening.whitened(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def filter_audit_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes in each language, at every step of every order of them."""
    return filter_audit.audited(filter_audit.failure_counts(documents(spark, tables_dir), labels(spark, tables_dir)))
