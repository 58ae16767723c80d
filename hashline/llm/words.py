"""Words of text columns as numpy arrays, a few megabytes of text at a time.

A word is a run of characters other than the six ASCII white-space characters
(space and 0x09 to 0x0D). All of those are single bytes in UTF-8 and never part
of another character, so words are found and hashed on the raw bytes of an Arrow
column without making a Python object for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is taken in slices of whole rows of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = np.where(_SPACE, np.uint64(0), _BYTE_CODES)


@dataclass
class Slice:
    """Rows ``first`` to ``first + rows`` of a column: their bytes and where each row ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # rows + 1 offsets into data

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Start and end byte of every word, and the ``rows + 1`` word offsets of the rows."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's text in slices; null reads as empty, ``lower`` lower-cases A to Z only."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        part = data[offsets[at] : offsets[end]]
        yield Slice(at, _LOWER[part] if lower else part, offsets[at : end + 1] - offsets[at])
        at = end


def split(part: Slice) -> Words:
    """Find the words of a slice; a word never runs over the end of its row."""
    n = len(part.data)
    inner = np.ones(n + 2, bool)
    inner[1:-1] = _SPACE[part.data]
    is_word = ~inner[1:-1]
    first = np.zeros(n + 1, bool)
    first[part.bounds] = True
    starts = np.flatnonzero(is_word & (inner[:-2] | first[:-1]))
    ends = np.flatnonzero(is_word & (inner[2:] | first[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, part.bounds))


def characters(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a slice, and the ``rows + 1`` offsets of its rows in them."""
    text = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), "<u4")
    return text, np.append(0, np.cumsum((part.data & 0xC0) != 0x80))[part.bounds]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashes(part: Slice, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    return segment_hashes(part.data, words.starts, words.ends, _WORD_CODES)


def segment_hashes(data, starts, ends, codes=None, block: int = 1 << 18) -> np.ndarray:
    """A 64-bit polynomial hash of each byte range; the ranges ascend and don't overlap.

    With the default codes white space counts too, and the ranges must leave no gaps.
    """
    codes = _BYTE_CODES if codes is None else codes
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(out):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + block, "right")))
        firsts = starts[at:to] - low
        values = codes[data[low : ends[to - 1]]]
        place = np.arange(len(values)) - np.repeat(firsts, np.diff(np.append(firsts, len(values))))
        values *= powers(int(place.max()) + 1)[place]
        out[at:to] = np.add.reduceat(values, firsts)
        at = to
    return mix(out)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive words, by first word.

    The hash of a run is the polynomial of its word hashes, taken from one running
    sum and moved to the run's start with the inverse of the base (which is odd).
    """
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers(len(word_hashes)), out=total[1:])
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    return mix((total[size:] - total[:-size]) * powers(n, inverse))


def run_starts(words: Words, size: int) -> np.ndarray:
    """First words of all runs of ``size`` words that lie within one row."""
    counts = np.diff(words.bounds)
    row_end = np.repeat(words.bounds[1:], counts)
    keep = np.arange(len(words.starts)) + size <= row_end
    return np.flatnonzero(keep)
