"""Words and word five-grams of lines, hashed for whole batches at once.

A word is a run of letters, marks and digits in lower case; in scripts without spaces
every character is one. All characters of a batch go through a few numpy steps together,
so a line costs its characters and no loop runs over words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GRAM = 5
#: Characters handled at once. A longer line is handled alone, whole.
_BATCH = 1 << 18
#: Scripts that put no spaces between words, as ranges of code points.
_UNSPACED = (
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF),
    (0x20000, 0x3FFFD),
)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODDER = np.uint64(0xD6E8FEB86659FD93)


class LineTokens(NamedTuple):
    """All tokens of the lines in one batch; ``line`` numbers the lines from 0."""

    n_words: np.ndarray  # of every line
    line_id: np.ndarray  # of every line: a hash of all its words
    line: np.ndarray  # of every token
    token: np.ndarray


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point: its lower case, or 0 between words; and whether it is a word by itself."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x40000):  # no letters, marks or digits beyond, save for invisible selectors
        character = chr(code)
        if unicodedata.category(character)[0] in "LMN":
            small = character.lower()
            lower[code] = ord(small) if len(small) == 1 else code
    alone = np.zeros(0x110000, bool)
    for first, last in _UNSPACED:
        alone[first : last + 1] = True
    return lower, alone & (lower > 0)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODDER
    return values ^ (values >> np.uint64(32))


def _hashed_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash of each run of ``values``, which depends on their order."""
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    return _mix(np.add.reduceat(_mix(values) * powers[place], starts) + lengths.astype(np.uint64))


def tokens_of(lines: pa.Array) -> LineTokens:
    """The tokens of ``lines``, none of which holds a line break.

    A line of fewer than five words has one token made of them all, one without words none.
    """
    lower, alone = _characters()
    codes = np.frombuffer("\n".join(lines.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = lower[codes]
    inside = letters > 0
    starts = inside.copy()
    single = alone[codes]
    starts[1:] &= ~inside[:-1] | single[1:] | single[:-1]
    starts = np.flatnonzero(starts)
    line_id = np.zeros(len(lines), np.uint64)
    if not len(starts):
        return LineTokens(np.zeros(len(lines), np.int64), line_id, np.zeros(0, np.int64), np.zeros(0, np.uint64))
    before = np.cumsum(inside) - 1
    words = _hashed_runs(letters[inside].astype(np.uint64), before[starts])
    edges = np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(codes == 10)), [len(starts)]])
    n_words = np.diff(edges)
    filled = np.flatnonzero(n_words)
    line_id[filled] = _hashed_runs(words, edges[filled])

    n_grams = np.where(n_words >= GRAM, n_words - GRAM + 1, 0)
    line = np.repeat(np.arange(len(lines)), n_grams)
    first = np.arange(len(line)) + np.repeat(edges[:-1] - (np.cumsum(n_grams) - n_grams), n_grams)
    grams = words[first]
    for step in range(1, GRAM):
        grams = _mix(grams) + words[first + step]
    short = np.flatnonzero((n_words > 0) & (n_words < GRAM))
    line = np.concatenate([line, short])
    token = _mix(np.concatenate([grams, line_id[short]]))
    return LineTokens(n_words, line_id, line, token)


def distinct(line: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of line and token in ascending order, each once."""
    order = np.lexsort((token, line))
    line, token = line[order], token[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (token[1:] != token[:-1])
    return line[new], token[new]


def batches_of_lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(row, line_no, lines) of all ``texts``, some lines at a time; texts of NULL have none."""
    split = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    lines = split.flatten()
    counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), counts)
    line_no = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    size = np.cumsum(pc.utf8_length(lines).to_numpy(zero_copy_only=False) + 1)
    start = 0
    while start < len(lines):
        done = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, done + _BATCH, "right")))
        yield row[start:end], line_no[start:end], lines[start:end]
        start = end
