"""Each stage of the corpus pipeline on the table that the one before it left."""

import os

import pytest

import corpus_pipeline
from hashline.llm import jobs
from hashline.llm.scratch import stored


def test_stages(spark, sf01):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = jobs.documents(spark, sf01)
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01), "stage")
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and len(set(left)) == 5
    texts = [r.text for r in docs.select("text").collect()]
    assert len(set(texts)) == len(texts)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert pieces.select("doc_id").distinct().count() == left[-1]
    assert corpus_pipeline.run(spark, sf01).count() == pieces.count()


def test_empty_tables(spark, sf01):
    docs = jobs.documents(spark, sf01).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0
