"""Language of a text by hyperdimensional profiles of its letters.

Every letter has a random vector of ones and minus ones. The vector of a letter triple is
the product of its three letters' vectors, the second rotated by one place and the third by
two. A language's profile is the sum of the vectors of all triples in its documents, and so
is a text's; the text has the language whose profile is closest by cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashline.llm import labelled
from hashline.llm import words as w

DIMENSIONS = 1024
#: Code 0 is all that is no letter, 1 to 26 are a to z, and other letters share the rest.
CODES = 64
UNKNOWN = "und"
#: Texts bundled at a time, and triples whose vectors are made at a time.
ROWS, VECTORS = 256, 4096


@functools.cache
def letter_codes() -> np.ndarray:
    """Code of every character, the same for upper and lower case."""
    codes = np.zeros(0x110000, np.uint8)
    for i in range(len(codes)):
        c = chr(i)
        if c.isalpha():
            lower = ord(c.lower()[0])
            codes[i] = lower - 96 if lower < 128 else 27 + lower % (CODES - 27)
    return codes


def vectors(triples: np.ndarray) -> np.ndarray:
    """Vectors of letter triples, given as numbers in base ``CODES``."""
    letters = np.random.default_rng(1024).choice(np.array([-1, 1], np.float32), (CODES, DIMENSIONS))
    one, two, three = triples // CODES**2, triples // CODES % CODES, triples % CODES
    return letters[one] * np.roll(letters, 1, 1)[two] * np.roll(letters, 2, 1)[three]


def triple_counts(part: w.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, triple and count of each row's distinct triples that have a letter in the middle."""
    text, chars = w.characters(part)
    codes = np.zeros(len(text) + 2, np.int64)
    codes[1:-1] = letter_codes()[text]
    middle = np.flatnonzero(codes[1:-1]) + 1
    row = np.searchsorted(chars, middle - 1, "right") - 1
    before = np.where(middle - 1 == chars[row], 0, codes[middle - 1])
    after = np.where(middle == chars[row + 1], 0, codes[middle + 1])
    keys = np.sort(((row * CODES + before) * CODES + codes[middle]) * CODES + after)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
    return keys[starts] // CODES**3, keys[starts] % CODES**3, np.diff(np.append(starts, len(keys)))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        own = names.indices.to_numpy()
        for part in w.slices(batch.column(0)):
            row, triple, count = triple_counts(part)
            at, place = np.unique(own[part.first + row].astype(np.int64) * CODES**3 + triple, return_inverse=True)
            sums = np.bincount(place, count, len(at)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(at // CODES**3)), pa.array(at % CODES**3), pa.array(sums)],
                ["lang", "triple", "n"],
            )


def _bundled(rows: pd.DataFrame) -> pd.DataFrame:
    total, triples, n = np.zeros(DIMENSIONS), rows["triple"].to_numpy(), rows["n"].to_numpy()
    for at in range(0, len(rows), 8192):
        total += n[at : at + 8192] @ vectors(triples[at : at + 8192])
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "profile": [total / np.linalg.norm(total)]})


def profiles(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their profiles, from every row of ``text, lang``.

    Triples are counted before they are bundled, so a language's rows are at most
    ``CODES**3`` however many documents it has.
    """
    counts = texts.mapInArrow(_counts, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").applyInPandas(_bundled, "lang string, profile array<double>").orderBy("lang").collect()
    return [r.lang for r in rows], np.array([r.profile for r in rows]).reshape(-1, DIMENSIONS)


def bundles(row: np.ndarray, triple: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
    """The vector of each of ``rows`` texts: the sum of its triples' vectors."""
    out = np.zeros((rows, DIMENSIONS), np.float32)
    distinct, place = np.unique(triple, return_inverse=True)
    for at in range(0, len(distinct), VECTORS):
        own = (place >= at) & (place < at + VECTORS)
        counts = np.zeros((rows, len(distinct[at : at + VECTORS])), np.float32)
        counts[row[own], place[own] - at] = count[own]
        out += counts @ vectors(distinct[at : at + VECTORS])
    return out


def _predicted(batches: Iterator[pa.RecordBatch], names: list[str], found: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = np.array([*names, UNKNOWN], object)
    for batch in batches:
        for part in w.slices(batch.column(1)):
            row, triple, count = triple_counts(part)
            for first in range(0, part.rows, ROWS):
                n = min(ROWS, part.rows - first)
                a, b = np.searchsorted(row, [first, first + n])
                own = bundles(row[a:b] - first, triple[a:b], count[a:b], n)
                length = np.linalg.norm(own, axis=1)
                cosine = np.full((n, len(names)), -1.0)
                cosine[:, :-1] = own @ found.T.astype(np.float32) / np.maximum(length, 1)[:, None]
                has_letters = np.bincount(row[a:b] - first, minlength=n) > 0
                best = np.where(has_letters, cosine.argmax(1), len(names) - 1)
                score = np.clip(cosine[np.arange(n), best], 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first + first, n), pa.array(names[best], pa.string()), pa.array(score)],
                    ["id", "lang_pred", "score"],
                )


def languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col, held_out, lang_pred, score``, one row for each row of ``docs``.

    Profiles come from all documents with a language whose id is not held out. ``score`` is
    the cosine with the language's profile, 0 at least. A text without letters, or null, is
    ``und`` with score 0, and so is every text when no document has a language. Of languages that
    are equally close, the first by name is taken. Repeated rows each have a result, and each counts
    for its language's profile.
    """
    known = docs.where(F.col(lang_col).isNotNull() & ~labelled.held_out(id_col))
    names, found = profiles(known.select(text_col, F.col(lang_col).cast("string").alias("lang")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    return texts.mapInArrow(
        functools.partial(_predicted, names=names, found=found), "id long, lang_pred string, score double"
    ).select(F.col("id").alias(id_col), labelled.held_out("id").alias("held_out"), "lang_pred", "score")
