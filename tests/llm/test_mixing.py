"""Budgets by hand-worked cases, and mixes of small invented documents."""

import os
import time

import pytest

from hashline.llm import jobs, mixing


def test_shortages_go_to_siblings_first():
    leaves = {("a", "x"): 10.0, ("a", "y"): 1000.0, ("b", "x"): 1000.0}
    assert mixing.leaf_budgets(leaves, {}, 200) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    leaves[("a", "y")] = 20.0
    assert mixing.leaf_budgets(leaves, {}, 200) == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 170}
    assert mixing.leaf_budgets(leaves, {("a",): 0.0}, 200) == {("a", "x"): 0, ("a", "y"): 0, ("b", "x"): 200}
    assert sum(mixing.leaf_budgets(leaves, {}, 9999).values()) == 1030


def test_leaves_without_weight_give_no_room():
    leaves = {("a", "x"): 1000.0, ("a", "y"): 10.0, ("b", "x"): 1000.0, ("c", "x"): 50.0}
    got = mixing.leaf_budgets(leaves, {("a", "x"): 0.0, ("c",): 0.0}, 200)
    assert got == {("a", "x"): 0, ("a", "y"): 10, ("b", "x"): 190, ("c", "x"): 0}
    assert set(mixing.leaf_budgets(leaves, {("a",): 0.0, ("b",): 0.0, ("c",): 0.0}, 200).values()) == {0.0}
    assert mixing.leaf_budgets({}, {}, 200) == {}


def test_many_sources_are_planned_quickly():
    leaves = {(f"d{i % 7}", f"s{i}"): 1.0 + i % 13 for i in range(200_000)}
    start = time.process_time()
    got = mixing.leaf_budgets(leaves, {}, 500_000)
    assert sum(got.values()) == pytest.approx(500_000) and time.process_time() - start < 20


def test_any_source_name_has_a_domain(spark):
    rows = spark.createDataFrame([("wiki",), ("source7",), (None,), ("",), ("x99999999999999999999",)], "source string")
    got = [r[0] for r in rows.selectExpr(jobs.MIX_TREE["domain"]).collect()]
    assert got == ["domain of wiki", "domain1", None, "domain of ", "domain of x99999999999999999999"]


@pytest.mark.parametrize("ordered", [50_000, 7])
def test_mix_keeps_to_the_budgets(spark, monkeypatch, ordered):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(mixing, "ORDERED", ordered)
    rows = [(i, "a " * (i % 9 + 1), "big" if i % 4 else "small", 1) for i in range(400)]
    rows += [(1000, None, None, 1), (1001, "", "small", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    args = (path, {"size": "source"}, {("big",): 1.0, ("small",): 1.0})
    got = mixing.mixed(docs, *args, budget=0.9, epochs=3).collect()
    assert len(got) == len(rows) and {r.copies for r in got} <= {0, 1, 2, 3}
    total = sum(r.tokens for r in got)
    for size in ("big", "small"):
        taken = sum(r.tokens * r.copies for r in got if r["size"] == size)
        assert 0.45 * total - 11 <= taken <= 0.45 * total + 1
    again = {r.doc_id: r.copies for r in mixing.mixed(docs.repartition(5), *args, budget=0.9, epochs=3).collect()}
    assert again == {r.doc_id: r.copies for r in got}
    assert mixing.mixed(docs.where("false"), *args).count() == 0
