"""Counts against plain Python; classifiers by held-out accuracy on the given tables."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hashline.llm import boosted_quality, labelled, language_id, quality_rules, text_stats
from hashline.llm import words as w
from hashline.sources.tables import read_table, table_path

# Invented texts with repeated lines and windows, symbols and white space of every kind.
TEXTS = ["", None, " \n\n ", "a\na\n a\na", "x y\nx y\r\nx y", "é# ü|<b> 100%", "a b c d e f g h " * 3, "a b c d e f g h",
         "\n".join(["same line here", "other", "same line here", "  ", "  "]), "a b\x1cc \x0b d", "日本 語\n語\n語"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {k for i, r in enumerate(runs) if often[r] > 1 for k in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


@pytest.mark.parametrize("limit", [1, 40, 1 << 20])
def test_counts(limit):
    got = []
    for part in w.slices(pa.array(TEXTS), limit=limit):
        found = w.split(part)
        counts = text_stats.base_counts(part, found, w.hashes(part, found))
        got += [list(map(int, row)) for row in zip(*counts.values())]
    assert got == [plain_counts(t) for t in TEXTS]


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return [read_table(spark, table_path(sf01, name), name) for name in ("documents", "labels")]


def accuracy(found, labels, guess):
    rows = found.join(labels, "doc_id").where("held_out").select(guess, "quality").collect()
    return sum(int(r[0]) == r[1] for r in rows) / len(rows)


def test_boosted_trees_on_held_out_documents(tables):
    docs, labels = tables
    found = boosted_quality.quality_scores(docs, labels)
    assert found.where("score between 0 and 1").count() == docs.count()
    assert accuracy(found, labels, "predicted") > 0.95


def test_quality_rules_on_held_out_documents(tables):
    from hashline.llm.labelled import held_out

    docs, labels = tables
    found = quality_rules.judged(docs, labels).where("not base_failed").withColumn("held_out", held_out("doc_id"))
    assert accuracy(found, labels, "kept") > 0.95


def test_languages_of_held_out_documents(tables):
    docs, _ = tables
    rows = language_id.languages(docs).join(docs, "doc_id").where("held_out").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(i, t, None, 1.0, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", "en", 1.0, "x")],
        "doc_id long, text string, lang string, score double, label string",
    )
    none = spark.createDataFrame([(1, None, 0), (2, 7, 0)], "doc_id long, quality int, toxic int")
    n = len(TEXTS) + 1
    assert boosted_quality.quality_scores(docs, none).where("score between 0 and 1").count() == n
    assert quality_rules.judged(docs, none).where("kept is not null").count() == n
    assert language_id.languages(docs).where("lang_pred = 'und'").count() == n
    known = docs.withColumn("lang", docs.text.substr(1, 1))
    found = {r.doc_id: r.lang_pred for r in language_id.languages(known).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[6] != "und"
    for frame in (boosted_quality.quality_scores(docs.where("false"), none), language_id.languages(docs.where("false"))):
        assert frame.count() == 0


def test_every_letter_counts_and_the_score_is_the_cosine(spark):
    rows = [(i, chr(0x30000 + i % 5) * 3 + " ", "rare") for i in range(40)] + [(100 + i, "abc abd", f"l{i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.languages(docs).collect()}
    assert {got[i].lang_pred for i in range(40)} == {"rare"}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    part = next(w.slices(pa.array(["the cat sat", "the"])))
    row, triple, count = language_id.triple_counts(part)
    one, other = language_id.bundles(row, triple, count, 2)
    want = sum(n * language_id.vectors(np.array([t]))[0] for r, t, n in zip(row, triple, count) if r == 0)
    assert np.allclose(one, want) and np.any(other)


def test_base_rules_and_verdicts(spark, tables):
    docs, labels = tables
    for r in quality_rules.judged(docs, labels).join(docs, "doc_id").collect():
        n, *_, repeated = plain_counts(r.text)
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)
        assert r.kept == (not r.base_failed and r.good >= 0.3)


def test_training_texts_are_bounded_together(spark):
    docs = spark.createDataFrame([(i, "x" * 100) for i in range(1, 60)] + [(60, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) as quality")
    rows = labelled.sample(docs, labels, "quality", 30, "doc_id", "text", 1050).collect()
    assert 10 <= len(rows) <= 11 and sum(len(r.text or "") for r in rows) == 1000
