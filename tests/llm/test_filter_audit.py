"""Filter outcomes against applying the filters one after the other, in every order."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from hashline.llm import filter_audit

# Made-up texts around each filter's bound; ids don't follow the order of the rows.
TEXTS = [
    "word " * 200, " ".join(f"w{i}" for i in range(200)), " ".join(f"w{i}" for i in range(199)),
    " ".join(f"w{i % 100}" for i in range(200)), " ".join(f"w{i % 99}" for i in range(200)), "ABC" + "d" * 97, "ABCD" + "d" * 96,
    "a & b", "é" * 33 + "A", "é" * 32 + "A", "", None, " \n\t", "Ä ö # ß " * 300, "a b a b c",
]


def documents():
    rows = [(100 - i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(TEXTS)]
    rows += [(500 + i, TEXTS[i % 5], "en") for i in range(40)] + [(7, TEXTS[0], "de"), (8, None, "en")]
    return [(*r, r[0] * 2) for r in rows]


def fails(text, doc, smallest):
    text = text or ""
    words = [x for x in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if x]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc > smallest[text],
    }


def by_hand(docs, labels):
    smallest = {}
    for doc, text, *_ in docs:
        smallest[text or ""] = min(doc, smallest.get(text or "", doc))
    out = {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], fails(d[1], d[0], smallest)) for d in docs if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if f[name]]
                failing = sum(f[name] for _, f in own)
                left = [(d, f) for d, f in left if not f[name]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ]
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                out[part, "".join(order), step].append(total[name])
    return out


def test_every_step_of_every_order(spark):
    docs = documents()
    labels = {100: (1, 0), 99: (0, 1), 7: (1, 1), 505: (1, None), 92: (None, 1), 9999: (1, 1)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed int").repartition(4)
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audited(filter_audit.failure_counts(table, marks)).collect()
    got = {(r["part"], r.filter_order, r.step): list(r)[3:] for r in rows}
    assert len(rows) == len(got) and got == by_hand(docs, labels)


def test_fields_hold_the_largest_counts(spark):
    most = 2**56
    counts = spark.createDataFrame([("x", 31, most, most, 0), ("x", 0, most - 1, 0, 0)], "part string, failed int, docs long, good long, toxic long")
    rows = filter_audit.audited(counts).collect()
    assert len(rows) == 600
    for r in rows:
        assert (r.kept, r.removed, r.redundant) == (most - 1, *((most, 0) if r.step == 1 else (0, most)))
        assert r.good_lost == r.removed and r.unique_fails == r.toxic_lost == 0
        assert r.shapley == 24 * most  # a document that fails all five is removed by each first in 24 orders


def test_empty_tables_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(filter_audit.failure_counts(docs.where("false"), labels)).count() == 0
    counts = filter_audit.failure_counts(docs, labels)
    assert counts.agg(F.sum("docs")).first()[0] == 3
    assert np.all([r.failed & 1 for r in counts.collect()])
