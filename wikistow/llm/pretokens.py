"""Pre-tokens of byte-level tokenizers, cut out of whole Arrow batches at once.

Byte-level tokenizers first cut a text into pre-tokens: contractions, runs of
letters, digits or other signs with one space before them, and white space.
Here every character gets a class, and the borders follow from neighbouring
classes, so no pattern runs over the text.  Strings of special tokens are
pre-tokens of their own.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import regex

from wikistow.llm import hashing

#: What a pre-token is; ``cut`` gives the same pieces.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_OTHER, _LETTER, _DIGIT, _SPACE, _SPECIAL = range(5)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
    # Surrogates never occur in UTF-8; leaving them out keeps each run's places equal to its code points.
    for first, last in ((0, 0xD7FF), (0xE000, sys.maxunicode)):
        points = "".join(map(chr, range(first, last + 1)))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\s+")):
            for run in regex.finditer(pattern, points):
                table[first + run.start():first + run.end()] = kind
    return table


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each character in UTF-8 bytes, and its code point."""
    if not len(data) or data.max() < 0x80:
        return np.arange(len(data)), data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    points = lead.astype(np.int32)
    for size, low, high, bits in ((2, 0xC0, 0xE0, 0x1F), (3, 0xE0, 0xF0, 0x0F), (4, 0xF0, 0x100, 0x07)):
        which = np.flatnonzero((lead >= low) & (lead < high))
        value = points[which] & bits
        for i in range(1, size):
            value = (value << 6) | (data[at[which] + i] & 0x3F)
        points[which] = value
    return at, points


def _specials(data: np.ndarray, edge: np.ndarray, special: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Where special tokens stand, the first and longest first, none across the border of two texts."""
    if not special:
        return
    pattern = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(special, key=len, reverse=True)))
    raw, place = data.tobytes(), 0
    while found := pattern.search(raw, place):
        begin, end = found.span()
        if edge[begin + 1:end].any():
            place = begin + 1
        else:
            yield begin, end
            place = end


def cut(data: np.ndarray, offsets: np.ndarray, special: Sequence[str] = ()) -> np.ndarray:
    """Where the pre-tokens of texts start, given their bytes and their offsets in them."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    at, points = _code_points(data)
    kind = _classes()[points]
    edge = np.zeros(len(data) + 1, dtype=bool)  # where no pre-token goes on: borders of texts and special tokens
    edge[offsets] = True
    for begin, end in _specials(data, edge, special):
        edge[begin] = edge[end] = True
        kind[np.searchsorted(at, begin):np.searchsorted(at, end)] = _SPECIAL
    first = edge[at]
    n = len(at)
    run = np.ones(n + 1, dtype=bool)  # where a run of one class starts
    run[1:-1] = first[1:] | (kind[1:] != kind[:-1])
    space = kind == _SPACE
    blank = np.zeros(n, dtype=bool)  # a space that the next run takes along
    blank[:-1] = (points[:-1] == 0x20) & ~first[1:] & (kind[1:] != _SPACE)
    starts = run[:-1].copy()
    starts[1:] &= ~blank[:-1]
    # The last white space before other characters stands alone or joins them.
    last = np.zeros(n, dtype=bool)
    last[:-1] = space[:-1] & ~space[1:] & ~first[1:]
    starts |= last
    quote = np.flatnonzero((points == 0x27) & starts)
    if len(quote):
        room = np.diff(np.append(np.flatnonzero(first), n))
        left = (np.flatnonzero(first) + room)[np.cumsum(first)[quote] - 1] - quote
        after = np.concatenate([points, np.zeros(2, dtype=points.dtype)])
        one, two = after[quote + 1], after[quote + 2]
        short = (left > 1) & np.isin(one, [ord(c) for c in "stmd"])
        long = (left > 2) & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        starts[quote[short | long] + 1] = False
        follow = np.concatenate([quote[short] + 2, quote[long] + 3])
        starts[follow[follow < n]] = True
    return at[starts]


def piece_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit hash per piece of ``data``; the pieces start at ``starts`` and leave no gaps."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    powers, inverses = hashing.power_tables(len(data))
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers, starts)
    return hashing.mix(sums * inverses[starts])
