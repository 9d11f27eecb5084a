"""Runs of chosen bytes, such as letters, found in whole Arrow batches at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from wikistow.llm import hashing

ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: Letters A-Z and a-z and all bytes of characters beyond ASCII.
LETTER_OR_WIDE = ASCII_LETTER | (np.arange(256) >= 0x80)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to characters A-Z, a-z or U+00C0 to U+00FF, whose first byte is 0xC3."""
    lead = data == 0xC3
    member = ASCII_LETTER[data] | lead
    member[1:] |= lead[:-1]
    return member


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of member bytes, none across texts, and the row of each run's text."""
    edge = np.zeros(len(member) + 1, dtype=bool)
    edge[offsets] = True
    before, after = np.zeros(len(member), dtype=bool), np.zeros(len(member), dtype=bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return starts, ends, rows


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run."""
    powers, inverses = hashing.power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return hashing.mix((sums[ends] - sums[starts]) * inverses[starts])


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of UTF-8 bytes as a string column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    spelled = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(spelled)])


@lru_cache(maxsize=1)
def _crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32 checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run, going on from the checksums ``begun``; all runs move on together."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes, state = starts[order], (ends - starts)[order], ~begun[order]
    table = _crc_table()
    for i in range(int(sizes[0]) if len(order) else 0):
        going = int(np.searchsorted(-sizes, -i, side="left"))
        now = state[:going]
        state[:going] = table[(now ^ data[at[:going] + i]) & 0xFF] ^ (now >> 8)
    found = np.empty_like(state)
    found[order] = ~state
    return found
