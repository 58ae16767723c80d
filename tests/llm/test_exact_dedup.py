"""Exact copies and connected components against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from hashline.llm.components import components
from hashline.llm.exact_dedup import exact_copies

# Invented rows: copies, empty and null texts, texts that differ late or in length only.
TEXTS = ["a b c", "a b c", "", None, "x" * 900, "x" * 901, "x" * 900, "y" + "x" * 899, "été", "ete", "x", "x" * 64]


@pytest.mark.parametrize("buckets", [None, 1, 3])
def test_groups_equal_texts(spark, buckets):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(100, "a b c", "de", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, rank int")
    got = {r.doc_id: r for r in exact_copies(docs, block_bytes=64, buckets=buckets).collect()}
    by_text = {}
    for i, t, *_ in rows:
        by_text.setdefault(t or "", []).append(i)
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        same = by_text[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (0, "a")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in exact_copies(docs).collect())
    assert got == [(0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_copies(docs.where("false")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    other = [(7, 7), (300, 200), (200, 300), (250, 200), (None, 3)]
    links = spark.createDataFrame(path + star + other, "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 250: 200, 300: 200}
    assert got == want
    assert components(links.where(F.lit(False))).count() == 0
