"""Counts that describe each text of a column, taken over whole texts."""

from __future__ import annotations

import numpy as np

from hashline.llm import words as w

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words of a window that counts as repeated when the text has it twice.
REPEAT = 8


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_IS_SYMBOL = _table(SYMBOLS)
_IS_UPPER, _IS_DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_IS_MARK, _IS_LINE = _table("!?.,;:"), _table("\n")
_LINE_CODES = np.where(_IS_LINE, np.uint64(0), w._BYTE_CODES)


def _seen_before(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items whose key another item of the row has, and those that are not the first with it."""
    keys = w.mix(keys ^ w.mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def base_counts(part: w.Slice, found: w.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of the quality rules for each row of a slice.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words within windows of eight
    words that the text has at least twice.
    """
    data, rows = part.data, np.arange(part.rows)
    chars = ((data & 0xC0) != 0x80) & ~w._SPACE[data]
    ends = np.zeros(len(data) + 1, bool)
    ends[part.bounds] = ends[:-1][_IS_LINE[data]] = ends[1:][_IS_LINE[data]] = True
    cuts = np.flatnonzero(ends)
    line = np.flatnonzero(~_IS_LINE[data[cuts[:-1]]]) if len(data) else np.zeros(0, int)
    starts, stops = cuts[line], cuts[line + 1] if len(line) else cuts[:0]
    keys = w.segment_hashes(data, starts, stops, _LINE_CODES)
    worded = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, stops)
    of = np.searchsorted(part.bounds, starts[worded], "right") - 1
    _, again = _seen_before(keys[worded], of)

    at = w.run_starts(found, REPEAT)
    own = np.repeat(rows, np.diff(found.bounds))
    twice, _ = _seen_before(w.windows(hashes, REPEAT)[at], own[at]) if len(at) else (at > 0, None)
    change = np.zeros(len(hashes) + REPEAT + 1, np.int64)
    change[at[twice]] += 1
    change[at[twice] + REPEAT] -= 1
    covered = np.cumsum(change)[: len(hashes)] > 0
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": w.row_sums(chars, part.bounds),
        "n_symbols": w.row_sums(_IS_SYMBOL[data], part.bounds),
        "n_dup_lines": np.bincount(of[again], minlength=part.rows),
        "n_repeat_words": w.row_sums(covered, found.bounds),
    }


def statistics(part: w.Slice) -> np.ndarray:
    """One row of numbers for each text, for classifiers; the same whatever its language or id."""
    found = w.split(part)
    hashes = w.hashes(part, found)
    counts = base_counts(part, found, hashes)
    data = part.data
    words, size = np.maximum(counts["n_words"], 1), np.maximum(np.diff(part.bounds), 1)
    own = np.repeat(np.arange(part.rows), np.diff(found.bounds))
    _, again = _seen_before(hashes, own)
    stutter = np.append(False, (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1]))[: len(hashes)]
    initial = _IS_UPPER[data[found.starts]]
    share = lambda table: w.row_sums(table[data], part.bounds) / size
    long = (found.ends - found.starts) > 20
    columns = [
        np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / words,
        counts["n_dup_lines"] / words, counts["n_repeat_words"] / words, share(_IS_UPPER), share(_IS_DIGIT),
        share(_IS_MARK), share(_IS_LINE), share(_table("!")), w.row_sums(again, found.bounds) / words,
        w.row_sums(stutter, found.bounds) / words, w.row_sums(initial, found.bounds) / words,
        w.row_sums(long, found.bounds) / words,
    ]
    return np.stack(columns, 1).astype(np.float32)
