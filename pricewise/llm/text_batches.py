"""Words and lines of Arrow text batches as NumPy arrays.

A batch of texts is one byte buffer with row offsets.  Word and line spans,
their hashes and per-row counts come from a few array passes over that buffer,
so no Python code runs per word.  Hashes are 64-bit; distinct strings share
one with a chance of about n*n / 2**65 for n strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of one working chunk; longer rows form a chunk of their own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# One random 64-bit code for each byte value, and the same with A-Z read as a-z.
BYTE_CODES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

# Space and \t \n \v \f \r separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[48:58] = NOT_ALPHANUMERIC[65:91] = NOT_ALPHANUMERIC[97:123] = NOT_ALPHANUMERIC[128:] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class SpanHasher:
    """Hashes of any byte spans of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class TextChunk:
    """Rows ``first_row`` and on of a batch: their bytes and the offsets of each row in them."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def words(self, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each row the number of its first word."""
        inside = ~separators[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        at = self.bounds[:-1][self.bounds[:-1] < len(self.data)]
        first[at] = inside[at]
        at = self.bounds[1:][self.bounds[1:] > 0] - 1
        last[at] = inside[at]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all lines between newlines, and for each row its first line.

        A row has one line more than it has newlines; an empty row has one empty line.
        """
        breaks = np.flatnonzero(self.data == 10)
        per_row = np.diff(np.searchsorted(breaks, self.bounds)) + 1
        offsets = np.concatenate([[0], np.cumsum(per_row)])
        starts = np.empty(offsets[-1], np.int64)
        ends = np.empty(offsets[-1], np.int64)
        is_first, is_last = np.zeros(offsets[-1], bool), np.zeros(offsets[-1], bool)
        is_first[offsets[:-1]] = is_last[offsets[1:] - 1] = True
        starts[is_first], ends[is_last] = self.bounds[:-1], self.bounds[1:]
        starts[~is_first], ends[~is_last] = breaks + 1, breaks
        return starts, ends, offsets


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a string column into chunks of whole rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(column.buffers()[1], width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield TextChunk(row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row])
        row = stop


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets; empty rows give 0."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def max_by_row(values: np.ndarray, offsets: np.ndarray, empty: float = 0) -> np.ndarray:
    """Largest of ``values`` between consecutive offsets, by column; empty rows give ``empty``."""
    out = np.full((len(offsets) - 1, *values.shape[1:]), empty, values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.maximum.reduceat(values, offsets[:-1][full], axis=0)
    return out
