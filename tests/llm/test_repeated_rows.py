"""Repeated rows and very long texts through the operators that judge each row by itself."""

import os
from urllib.parse import urlsplit

import pytest

from hashline.llm import boosted_quality, jobs, language_id, mixing, quality_rules, url_rules
from hashline.sources.tables import read_table, table_path

LONG = 400_000


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents, some of them repeated, and one of 400,000 different words."""
    long = " ".join(f"word{i}" for i in range(LONG))
    rows = [(i, f"The cat number {i} sat on mat {i % 7}. " * (i % 5 + 1), "en" if i % 2 else "de") for i in range(60)]
    return spark.createDataFrame([*rows, *rows[:9], rows[0], (60, long, "en"), (61, None, None), (61, None, None)],
                                 "doc_id long, text string, lang string").repartition(4)


@pytest.fixture(scope="module")
def labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 2) as quality").distinct()


def results(frame, docs):
    """Each id's result, after a check that its rows agree (but for rounding) and that none is missing."""
    rows, found = frame.collect(), {}
    assert len(rows) == docs.count()
    for r in rows:
        first = found.setdefault(r.doc_id, r)
        assert all(a == (pytest.approx(b) if isinstance(b, float) else b) for a, b in zip(r, first))
    return found


def test_rows_are_judged_one_by_one(docs, labels):
    results(boosted_quality.quality_scores(docs, labels), docs)
    languages = results(language_id.languages(docs), docs)
    assert languages[61].lang_pred == "und" and languages[60].lang_pred in ("en", "de")
    verdicts = results(quality_rules.judged(docs, labels), docs)
    assert verdicts[60].n_words == LONG and not verdicts[60].base_failed and verdicts[61].base_failed


def test_repeated_rows_are_mixed_one_by_one(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = mixing.mixed(docs, path, {"language": "lang"}, {}, budget=1.0, epochs=1).collect()
    assert len(rows) == docs.count() and {r.copies for r in rows if r.tokens} == {1}


def plain_verdict(url, rules):
    """A page's rule and verdict by looking at every rule; no page of the table names another address."""
    parts = urlsplit(url or "")
    if "://" not in (url or ""):
        return None, "allow"
    host = parts.netloc.lower()
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and parts.path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, "allow")


def test_verdicts_of_all_pages(spark, odd, sf01):
    for folder in (odd, sf01):
        pages = read_table(spark, table_path(folder, "pages"), "pages")
        urls = pages.select("page_id", "url")
        rows = url_rules.judged(pages, jobs.PAGE_RULES)
        got = sorted(map(repr, ((r.page_id, r.rule, r.verdict) for r in rows.collect())))
        assert got == sorted(map(repr, ((r.page_id, *plain_verdict(r.url, jobs.PAGE_RULES)) for r in urls.collect())))
