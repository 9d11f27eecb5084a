"""Hashes of words and word runs, computed for whole Arrow batches at once.

A batch of texts is handled as one byte array.  A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage
return.  Each word gets a polynomial hash from running sums, so no step
loops over words in Python, and memory is bounded by the block size or by the
longest single word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return _SPACE[data]


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers[0][:n], _powers[1][:n]


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``BLOCK_BYTES`` bytes.

    Yields (first row, end row, bytes, row offsets in those bytes).  A text is
    never cut, so one longer than a block gets a block of its own.  NULL counts
    as the empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=width)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + BLOCK_TEXTS, n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def _pieces(data: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long block at white space, so that running sums stay short."""
    start = 0
    while len(data) - start > BLOCK_BYTES:
        ahead = space[start + BLOCK_BYTES:]
        step = int(ahead.argmax()) if ahead.size else 0
        if not ahead.size or not ahead[step]:
            break
        yield start, start + BLOCK_BYTES + step
        start += BLOCK_BYTES + step
    yield start, len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and each text's offsets into them.

    ``lower`` maps A-Z to a-z first.
    """
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets[:-1]] = True
    found, places = [], []
    for a, b in _pieces(data, space):
        if a == b:
            continue
        word = ~space[a:b]
        before = np.empty_like(word)
        before[0], before[1:] = False, word[:-1]
        opens = np.flatnonzero(word & (~before | starts_text[a:b]))
        after = np.empty_like(word)
        after[-1], after[:-1] = False, word[1:]
        closes = np.flatnonzero(word & (~after | starts_text[a + 1:b + 1])) + 1
        powers, inverses = power_tables(b - a)
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum((data[a:b].astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
        found.append(mix((sums[closes] - sums[opens]) * inverses[opens]))
        places.append(opens + a)
    hashes = np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
    place = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    return hashes, np.searchsorted(place, offsets)


def _run_hash(columns: list[np.ndarray]) -> np.ndarray:
    """Hash the runs whose i-th words are in ``columns[i]``."""
    total = mix(columns[0] ^ np.uint64(len(columns)))
    for column in columns[1:]:
        total = mix(total + column)
    return total


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of ``size`` words, repeats included, and each text's offsets into them.

    A text with fewer words than ``size`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    inside = np.ones(len(words), dtype=bool)
    for back in range(1, size):
        at = bounds[1:] - back
        inside[at[at >= bounds[:-1]]] = False
    full = np.repeat(lengths >= size, counts)
    if full.any():
        count = len(words) - size + 1
        runs = _run_hash([words[i:i + count] for i in range(size)])
        out[full] = runs[inside[:len(runs)]]
    for short in range(1, size):
        which = np.flatnonzero(lengths == short)
        if len(which):
            out[out_bounds[which]] = _run_hash([words[bounds[which] + i] for i in range(short)])
    return out, out_bounds
