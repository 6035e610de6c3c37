"""Vectorised word splitting for text columns.

Tasks receive Arrow batches.  A text column is one UTF-8 buffer plus row
offsets, so words can be found and hashed for many rows with a few NumPy
passes instead of one Python object per word.  Rows are handled in slices of
about `SLICE_BYTES`, which bounds a task's memory whatever the batch holds;
only a single longer text makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# A-Z to a-z, every other byte as it is: words compare alike in either case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that end a word: space and the controls from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True

# For letter words: every ASCII byte that is no letter or digit ends a word.
PUNCTUATED = np.ones(256, dtype=bool)
PUNCTUATED[128:] = False
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    PUNCTUATED[_low:_high] = False

_BASE = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, grown by doubling."""
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << (size - 1).bit_length()
        base = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers, _inverses = np.cumprod(base), np.cumprod(inverse)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), starts


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of rows of about `limit` bytes.

    Yields first row, end row, the run's bytes and its row offsets from 0.
    """
    if not len(column):
        return
    data, starts = text_buffer(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
        row = end


class Words:
    """Words of a run of rows.

    `hash` has one 64-bit value a word, `begin` and `end` its bytes, `row`
    the row it stands in, and words of row r are at first[r]:first[r + 1].
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE):
        rows = len(offsets) - 1
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~breaks[data]
        after = np.zeros(len(data) + 1, dtype=bool)  # no word goes on from the byte before
        after[1:] = ~inside[:-1]
        after[offsets] = True
        after[0] = True
        self.begin = np.flatnonzero(inside & after)
        stops = inside[:-1] & (~inside[1:] | after[1:])
        self.end = np.flatnonzero(stops) + 1
        powers, inverses = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.begin]) * inverses[self.begin])
        self.first = np.searchsorted(self.begin, offsets)
        self.row = np.repeat(np.arange(rows), np.diff(self.first))


def word_hash(word: str) -> int:
    """The hash that `Words` gives to one word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(Words(data, np.array([0, len(data)]), np.zeros(256, dtype=bool)).hash[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words of one row, and their rows.

    A row with fewer words, but at least one, gives its whole sequence.
    """
    counts = np.diff(words.first)
    n = len(words.hash)
    sums = np.zeros(n, dtype=np.uint64)
    short = (counts > 0) & (counts < size)
    for k in range(min(size, n)):
        part = words.hash[k:] * np.uint64(2 * 0x632BE59BD9B4E019 * (k + 1) + 1 & 0xFFFFFFFFFFFFFFFF)
        sums[:n - k] += part ^ (part >> np.uint64(29))
    last = words.first[1:][words.row]
    full = np.arange(n) + size <= last
    hashes, rows = mix(sums[full]), words.row[full]
    if short.any():
        extra = np.flatnonzero(short)
        own = [mix(np.array([np.sum(mix(words.hash[words.first[r]:words.first[r + 1]]
                                        + np.arange(1, counts[r] + 1, dtype=np.uint64)))
                             + np.uint64(counts[r])], dtype=np.uint64))[0] for r in extra]
        hashes, rows = np.concatenate([hashes, np.array(own, dtype=np.uint64)]), np.concatenate([rows, extra])
        order = np.argsort(rows, kind="stable")
        hashes, rows = hashes[order], rows[order]
    return hashes, rows
