"""Token ids of whole texts by a byte-level BPE, encoded once per distinct word.

The split rule of such a tokenizer never joins the end of a word to the white space
after it, nor a letter to a comma or full stop, so a text can be cut there and its parts
encoded alone. Parts are looked up by hash in a table of bounded size; only parts that it
lacks go to the tokenizer. Rows with white space other than ASCII or with the name of a
special token are encoded whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hashline.llm import words as w

#: Words remembered by one Python worker, about 60 bytes each.
MOST_WORDS = 1 << 20

# Byte-level BPE writes a byte as itself where it prints, else as the next character from 256 on.
_PRINTS = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTS)}
_SPACE_CHAR = chr(_BYTE_CHARS[32])


class _Memo:
    """Open-addressing table from 64-bit keys to runs of ids."""

    def __init__(self, slots: int):
        self.slots = slots
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.slots, np.uint64)
        self.value = np.zeros(self.slots, np.int32)
        self.count = self.missed = 0
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(self.slots - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key's run, or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_, slot = np.arange(len(keys)), self._slot(keys)
        while len(open_):
            there = self.keys[slot]
            hit = there == keys[open_]
            out[open_[hit]] = self.value[slot[hit]]
            more = ~hit & (there != 0)
            open_, slot = open_[more], (slot[more] + 1) & (self.slots - 1)
        return out

    def add(self, keys: np.ndarray, runs: list[list[int]]) -> None:
        """Add new, distinct keys."""
        open_, slot = np.arange(len(keys)), self._slot(keys)
        while len(open_):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[open_[free]]
            placed = free & (self.keys[slot] == keys[open_])
            self.value[slot[placed]] = self.count + open_[placed]
            open_, slot = open_[~placed], (slot[~placed] + 1) & (self.slots - 1)
        self.starts, self.ids = self.followed_by(runs)
        self.count += len(keys)

    def followed_by(self, runs: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the table's runs and then of ``runs``."""
        ends = np.cumsum([len(r) for r in runs]) + self.starts[-1]
        return np.append(self.starts, ends), np.append(self.ids, np.array([i for r in runs for i in r], np.uint32))


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes ``start .. start + count - 1`` of every run, one run after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _wide_space(data: np.ndarray) -> np.ndarray:
    """Positions of white-space characters outside ASCII (U+0085, U+00A0, U+1680, U+2000 and so on)."""
    at = np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3))
    a, b, c = data[at], data[np.minimum(at + 1, len(data) - 1)], data[np.minimum(at + 2, len(data) - 1)]
    two = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
    dash = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    rest = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F))
    return at[two | dash | rest | ((a == 0xE3) & (b == 0x80) & (c == 0x80))]


class Encoder:
    def __init__(self, path: str, most_words: int = MOST_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self.memo = _Memo(1 << (2 * most_words - 1).bit_length())

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _parts(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts; a part that is one run of letters goes straight to the merge model."""
        out, other, model = [None] * len(parts), [], self.tokenizer.model
        for i, part in enumerate(parts):
            if (part[1:] if part[0] == " " else part).isalpha():
                if part.isascii():  # letters and at most a space before them
                    chars = part.replace(" ", _SPACE_CHAR)
                else:
                    chars = part.encode().decode("latin-1").translate(_BYTE_CHARS)
                out[i] = [t.id for t in model.tokenize(chars)]
            else:
                other.append(i)
        for i, ids in zip(other, self._whole([parts[i] for i in other])):
            out[i] = ids
        return out

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Ids of every row's whole text in order; null reads as empty."""
        for part in w.slices(column):
            yield from self._slice(part)

    def _slice(self, part: w.Slice) -> Iterator[np.ndarray]:
        data, found = part.data, w.split(part)
        ends = found.ends
        tail = data[ends - 1]
        before = data[np.maximum(ends - 2, 0)] | 32
        cut = ((tail == 44) | (tail == 46)) & (ends - found.starts > 1) & (before >= 97) & (before <= 122)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[part.bounds] = is_cut[ends] = is_cut[ends[cut] - 1] = True
        cuts = np.flatnonzero(is_cut)
        starts, ends = cuts[:-1], cuts[1:]
        keys = w.segment_hashes(data, starts, ends) | np.uint64(1)
        memo = self.memo
        at = memo.find(keys)
        missing = np.flatnonzero(at < 0)
        if not len(missing):
            yield from self._rows(part, starts, memo.starts, memo.ids, at)
            return
        new, first = np.unique(keys[missing], return_index=True)
        where = missing[first]
        runs = self._parts([data[a:b].tobytes().decode() for a, b in zip(starts[where], ends[where])])
        at[missing] = memo.count + np.searchsorted(new, keys[missing])
        if memo.count + len(new) <= self.most_words:
            memo.add(new, runs)
            yield from self._rows(part, starts, memo.starts, memo.ids, at)
            return
        # A full table has the frequent words, so it stays until it has missed as many as it holds.
        yield from self._rows(part, starts, *memo.followed_by(runs), at)
        memo.missed += len(new)
        if memo.missed > self.most_words:
            memo.clear()

    def _added(self, data: np.ndarray) -> list[int]:
        """Positions of the names of special and other added tokens."""
        text, found = data.tobytes(), []
        for name in self.added:
            at = text.find(name)
            while at >= 0:
                found.append(at)
                at = text.find(name, at + 1)
        return found

    def _rows(self, part, starts, runs, ids, at) -> Iterator[np.ndarray]:
        counts = runs[at + 1] - runs[at]
        ids = ids[ragged(runs[at], counts)] if len(at) else np.zeros(0, np.uint32)
        bounds = np.append(0, np.cumsum(counts))[np.searchsorted(starts, part.bounds)]
        whole = np.append(_wide_space(part.data), self._added(part.data)) if len(part.data) else []
        odd = set((np.searchsorted(part.bounds, whole, "right") - 1).tolist())
        for i in range(part.rows):
            if i in odd:
                text = part.data[part.bounds[i] : part.bounds[i + 1]].tobytes().decode()
                yield np.array(self._whole([text])[0], np.uint32)
            else:
                yield ids[bounds[i] : bounds[i + 1]]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This worker's encoder, kept from task to task.

    Each task has a core of its own, where the tokenizer's threads would only wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
