"""Texts of an Arrow batch as flat NumPy arrays.

Tasks that measure or shingle text work on whole batches at once: all bytes
lie in one array, and words, lines and windows are index arrays into it, so
no step loops over words in Python.  A null text counts as empty.

Words are runs of characters other than space and U+0009..U+000D; hashes are
64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; one longer text is taken alone.
SPAN_BYTES = 1 << 20

_U64 = np.uint64
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    h = values ^ (values >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h ^= h >> _U64(33)
    h *= _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd multiplier, modulo 2**64."""
    steps = np.full(max(n, 1), _MULTIPLIER, dtype=_U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=_U64)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty segments give 0."""
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Texts:
    """``data[bounds[i]:bounds[i + 1]]`` holds the UTF-8 bytes of text i."""

    data: np.ndarray
    bounds: np.ndarray
    first_row: int = 0

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.bounds, self.first_row)

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of runs of true values that don't cross texts, and each text's range of runs."""
        if not len(inside):
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(len(self.bounds), dtype=np.int64)
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word starts, word ends, and the range of words of each text."""
        return self._runs(~_SPACES[self.data])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and ranges of the lines that are not empty."""
        return self._runs(self.data != 10)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; the ranges are in order and don't overlap."""
        if not len(starts):
            return np.zeros(0, dtype=_U64)
        lengths = ends - starts
        total = np.concatenate([[0], np.cumsum(lengths)])
        inner = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
        codes = _BYTE_CODES[self.data[inner + np.repeat(starts, lengths)]]
        codes *= powers(int(lengths.max()))[inner]
        return mix(np.add.reduceat(codes, total[:-1]) + lengths.astype(_U64))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words[:2])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``width`` successive words, and the index of its first word;
        windows don't cross texts."""
        ranges, words = self.words[2], self.word_hashes
        last = np.repeat(ranges[1:], np.diff(ranges))
        first = np.flatnonzero(np.arange(len(words)) + width <= last)
        found = np.zeros(len(first), dtype=_U64)
        for k, power in enumerate(powers(width + 1)[1:]):
            found += words[first + k] * power
        return mix(found), first


def spans(column: pa.Array | pa.ChunkedArray, span_bytes: int = SPAN_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in groups of about ``span_bytes``, in order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    bounds = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + span_bytes, side="right")) - 1)
        yield Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row], row)
        row = end
