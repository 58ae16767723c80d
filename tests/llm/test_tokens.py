"""Token ids, packing and token files against the tokenizer itself and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hashline.llm import packing, token_files
from hashline.llm.tokens import Encoder

# Invented texts with every kind of white space, punctuation and special-token strings.
TEXTS = ["", None, " ", "  a", "a  b \n", "\n\nx", "a  b", "it's, they're. x", "....", "a., b", "<|endoftext|> hi", "a<|endoftext|>b <|endoftext|", "x <|endoftext|>",
         "é, è. ñ", "日本語 テキスト。 a　b", "x\r\n\ty  ", "A1,2. 3.", "a\x1c b \x85 c", "’q’ – d", ",", "don't.", " 's",
         "the same words the same words " * 400]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(path):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 3, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, pool string").repartition(3)


@pytest.mark.parametrize("most_words", [4, 20, 1000])
def test_ids_equal_the_tokenizers(path, ids, most_words):
    encoder = Encoder(path, most_words)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(pa.array(TEXTS))] == ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_cover_every_id_once(docs, path, ids):
    rows = packing.packed(docs, path, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, own in enumerate(ids):
        own, at = [*own, 0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(own), crc(own[at : at + r.length]))
            at += r.length
        assert at == len(own)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_fillings_are_closest_to_capacity():
    counts = np.zeros(11, int)
    counts[[3, 5, 7]] = [2, 1, 1]
    assert packing.best_filling(counts, 10) in ({7: 1, 3: 1},)
    assert packing.best_filling(counts, 9) == {5: 1, 3: 1}
    lengths = np.random.default_rng(5).integers(1, 1025, 3000)
    window, _ = packing.pack_lengths(lengths, 1024)
    sums = np.bincount(window, lengths)
    assert sums.max() <= 1024 and sums.sum() == lengths.sum()
    assert (1024 - sums).sum() < 0.02 * lengths.sum()


def test_token_files_round_trip(docs, path, ids):
    shards = token_files.write(docs, path)
    got = {r.doc_id: r for r in token_files.documents(shards).collect()}
    at = 0
    for i, own in enumerate(ids):
        own = [*own, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(own), crc(own))
        at += len(own)
    assert token_files.documents(token_files.write(docs.where("false"), path)).count() == 0
    assert packing.packed(docs.where("false"), path).count() == 0


def test_no_frequent_pair_is_left():
    draw = np.random.default_rng(9)
    ids = np.minimum(draw.zipf(1.3, 60_000), 3000).astype(np.uint32)
    ends = draw.random(len(ids)) < 0.01
    ends[-1] = True
    symbols, left, _ = token_files.compress(ids, ends.copy())
    lengths = np.concatenate([np.ones(token_files.FIRST_RULE, int), token_files.expansions(left.astype(int), _.astype(int))[0]])
    last = np.isin(np.cumsum(lengths[symbols]), np.flatnonzero(ends) + 1)
    pairs, counts = np.unique((symbols[:-1].astype(np.int64) << 16 | symbols[1:])[~last[:-1]], return_counts=True)
    assert counts.max() < token_files.LEAST or len(left) == token_files.MOST_RULES


def test_any_range_of_a_shard_can_be_read():
    rng = np.random.default_rng(3)
    ids = np.tile(rng.integers(0, 50, 700), 20).astype(np.uint32)
    ends = np.zeros(len(ids), bool)
    ends[[99, 100, 5000, -1]] = True
    symbols, left, right = token_files.compress(ids, ends.copy())
    assert len(symbols) < len(ids) / 4
    expands, _ = token_files.expansions(left.astype(int), right.astype(int))
    shard = token_files.Shard({
        "symbols": symbols.astype("<u2").tobytes(), "left": left.astype("<u2").tobytes(),
        "right": right.astype("<u2").tobytes(), "expands": expands.astype("<u4").tobytes(),
        "doc_ids": b"", "doc_lengths": b"",
    })
    for a, b in [(0, len(ids)), (99, 101), (5, 5), *np.sort(rng.integers(0, len(ids), (50, 2))).tolist()]:
        assert (shard.read(a, b) == ids[a:b]).all()
