"""Near copies against a comparison of all pairs."""

import random
import re

import numpy as np

from hashline.llm import groups
from hashline.llm.components import components
from hashline.llm.near_dedup import may_reach, near_copies, registers


def brute_force(rows, size):
    sets = {}
    for i, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
        sets[i] = set(runs)
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 80 * len(sets[i] | sets[j]) and label[j] != label[i]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def texts(seed=11):
    """Invented documents: edited copies in a chain, a wide group, short, empty and null ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    rows = ["", None, " \n ", "One", "one", "one two", "ONE two", "one two three four", "É b c d e", "é b c d e"]
    for group in range(6):
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        rows.append(" ".join(base))
        for _ in range(25 if group == 0 else 4):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
            if group % 2:
                base = copy
    rows += [" ".join(word() for _ in range(200)) for _ in range(20)]
    rng.shuffle(rows)
    return list(enumerate(rows))


def check(spark, rows, size):
    docs = spark.createDataFrame([(i, t, 1, "g") for i, t in rows], "doc_id long, text string, n int, group string")
    got = {r[0]: tuple(r)[1:] for r in near_copies(docs.repartition(4), shingle=size).collect()}
    assert got == brute_force(rows, size)


def test_components_equal_those_of_all_pairs(spark):
    check(spark, texts(), 4)


def test_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("hashline.llm.groups.BLOCK_ROWS", 7)
    check(spark, texts(12), 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert near_copies(docs.where("false")).count() == 0
    assert [tuple(r) for r in near_copies(docs).collect()] == [(1, 1, 1, True)]


def test_likelihood_tells_similar_sets_apart():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for common, expected in ((950, True), (500, False)):
        one, other = registers([pool[:1000], pool[1000 - common : 2000 - common]])
        assert may_reach(0.65, (one > other).sum(), (one < other).sum(), 1000, 1000) == expected


def test_work_on_a_large_group_grows_with_its_size(spark, monkeypatch):
    """Rows that reach the comparing tasks, for a group of near copies and one twice as large."""
    monkeypatch.setattr(groups, "BLOCK_ROWS", 16)
    dealt = []
    in_cells = groups._in_cells
    monkeypatch.setattr(groups, "_in_cells", lambda *a: dealt.append(in_cells(*a)) or dealt[-1])
    numbers = np.arange(1000)
    near = lambda table: lambda i, others: np.ones(len(others), bool)
    for n in (400, 800):
        rows = spark.range(n).selectExpr("7L as group", "id", "0L as first", f"{n // 16}L as blocks")
        links = groups.links(rows, near).collect()
        assert {i for r in links for i in r} == set(numbers[:n].tolist())
    assert [d.count() for d in dealt] == [400 + 24, 800 + 49]


def test_rows_apart_from_the_first_meet_the_whole_group(spark, monkeypatch):
    """Ids are linked when their last digits are equal; the blocks alone would miss many links."""
    monkeypatch.setattr(groups, "BLOCK_ROWS", 5)

    def near(table):
        digit = table["id"].to_numpy() % 10
        return lambda i, others: digit[others] == digit[i]

    rows = spark.range(200).selectExpr("id % 2 as group", "id", "id % 2 as first", "20L as blocks")
    found = {r.node: r.component for r in components(groups.links(rows, near)).collect()}
    assert found == {i: i % 10 for i in range(200)}
