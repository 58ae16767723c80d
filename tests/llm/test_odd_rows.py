"""Rows without an id or text go through every operator and come out once."""

import os

import pytest

from hashline.llm import exact_dedup, near_dedup, packing, substring_dedup, token_files


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (4, None), (5, "z " * 3000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("operator", [exact_dedup.exact_copies, near_dedup.near_copies, substring_dedup.without_repeats])
def test_every_row_has_a_result(docs, operator):
    rows = operator(docs).collect()
    assert len(rows) == 5
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 3, 4, 5]


def test_tokens_of_rows_without_an_id(docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_files.documents(token_files.write(docs, path)).count() == 5
    assert packing.packed(docs, path).where("start = 0").count() == 5
