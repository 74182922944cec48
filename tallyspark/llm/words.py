"""Words of whole UTF-8 texts as numpy arrays, for jobs that run over Arrow batches.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as an empty one. Texts are
handled in blocks of about four megabytes, so memory does not grow with the
number of rows in a batch, and nothing is cut off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(count: int) -> np.ndarray:
    factors = np.full(count, _BASE, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = np.zeros(0, dtype=np.uint64)


def _block_powers() -> np.ndarray:
    global _POWERS
    if not len(_POWERS):
        _POWERS = _powers(BLOCK_BYTES + 1)
    return _POWERS


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole number."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(32))


def seeded(value: int) -> np.uint64:
    """A fixed 64-bit number for a small integer, to tell kinds of features apart."""
    return mix(np.array([value + 1], dtype=np.uint64) * _BASE)[0]


@dataclass
class TextBlock:
    """Consecutive texts of a batch: their bytes, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~IS_SPACE[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._spans[1]

    @cached_property
    def bounds(self) -> np.ndarray:
        """Number of the first word of each text, and at the end the count of words."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same wherever the word stands."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        powers, at = _block_powers(), 0
        while at < len(out):
            origin = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.starts, origin + BLOCK_BYTES)))
            stop = min(stop, max(at + 1, int(np.searchsorted(self.ends, origin + BLOCK_BYTES, "right"))))
            values = _BYTE_VALUES[self.data[origin:self.ends[stop - 1]]]
            values *= powers[:len(values)] if len(values) <= len(powers) else _powers(len(values))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
            begin, end = self.starts[at:stop] - origin, self.ends[at:stop] - origin
            # A word at offset p carries the factor base^p; this brings all to one exponent.
            out[at:stop] = (sums[end] - sums[begin]) * powers[BLOCK_BYTES - begin]
            at = stop
        return mix(out)

    def per_text(self, values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sums of values (by default one for each word) over each text."""
        bounds = self.bounds if bounds is None else bounds
        sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]


def text_blocks(texts: pa.Array, lower: bool = False, marks: bool = True) -> Iterator[TextBlock]:
    """Cut a column of texts into blocks.

    ``lower`` turns A-Z, and only these, into a-z. Without ``marks``, ASCII
    characters other than letters and digits part words as white space does.
    """
    texts = texts.fill_null("")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        piece = data[offsets[row]:offsets[stop]]
        if lower:
            piece = piece + ((piece >= 65) & (piece <= 90)).astype(np.uint8) * np.uint8(32)
        if not marks:
            piece = np.where(_IS_MARK[piece], np.uint8(0x20), piece)
        yield TextBlock(row, piece, offsets[row:stop + 1] - offsets[row])
        row = stop


def window_hashes(hashes: np.ndarray, size: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of each run of ``size`` values; runs may cross texts, see ``whole_windows``."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor, out = np.uint64(base), np.zeros(count, dtype=np.uint64)
    for at in range(size):
        out *= factor
        out += hashes[at:at + count]
    return mix(out)


def whole_windows(block: TextBlock, size: int) -> np.ndarray:
    """First words of all windows of ``size`` words that lie within one text."""
    count = max(0, len(block.starts) - size + 1)
    at = np.arange(count)
    return at[at + size <= block.bounds[1:][block.text_of_word[:count]]]
