"""Removal of repeated passages against a plain search of every window."""

import hashlib
import random
import re

import pytest

from hashline.llm.substring_dedup import without_repeats


def brute_force(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k : k + size]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - size + 1):
            if first[tuple(own[k : k + size])] < i:
                gone.update(range(k, k + size))
        kept = [x for k, x in enumerate(own) if k not in gone]
        out[i] = (len(own), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), " ".join(kept))
    return out


@pytest.mark.parametrize("size", [50, 13, 5])
def test_removes_what_a_full_search_finds(spark, size):
    """Invented documents that share passages just above and below the window size."""
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcé.") for _ in range(rng.randint(1, 5)))
    passages = [[word() for _ in range(n)] for n in (size - 1, size, size + 1, 3 * size)]
    rows = [None, "", " \t ", "a", "x y " * size, "x y " * size]
    for _ in range(60):
        own = [word() for _ in range(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(passages)
        rows.append(rng.choice([" ", "\n", "  "]).join(own))
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 5, b"") for i, t in rows], "doc_id long, text string, start int, sha binary")
    bits = 64 if size > 13 else 3  # with three bits most windows share their first hash
    got = {r[0]: tuple(r)[1:] for r in without_repeats(docs.repartition(3), size=size, with_text=True, bits=bits).collect()}
    for i, want in brute_force(rows, size).items():
        assert got[i][:3] == want[:3]
        assert got[i][3] == (want[3] if want[1] else None)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a " * 60), (1, "a " * 60), (2, "a " * 60)], "doc_id long, text string")
    assert sorted(tuple(r)[:3] for r in without_repeats(docs).collect()) == [(1, 60, 0), (1, 60, 0), (2, 60, 60)]
    assert without_repeats(docs.where("false")).count() == 0
