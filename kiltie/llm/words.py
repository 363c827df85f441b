"""Words of Arrow text columns as numpy arrays, without a Python object per word.

A word is a run of bytes other than space and the control characters 0x09-0x0D.
Each word gets a 64-bit hash of its bytes, and the hash of any run of words
comes from running sums, so an operator can look at every window of a text at a
few nanoseconds a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_U = np.uint64
_M1, _M2, _STEP = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93), 0xBF58476D1CE4E5B9
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = values ^ (values >> _U(32))
    x = x * _M2
    x ^= x >> _U(32)
    x *= _M2
    return x ^ (x >> _U(32))


@dataclass
class Words:
    """The words of a few texts in order; `text` is each word's row in the column."""

    rows: range
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray(len(self.data) + 1, dtype="<u8", buffer=padded, strides=(1,))
        left = self.end - self.start
        out = left.astype(np.uint64) * _M1
        at, todo = self.start, slice(None)
        while len(left):
            part = eight[at] & _KEEP[np.minimum(left, 8)]
            out[todo] = mix(out[todo] ^ part) * _M1
            more = np.flatnonzero(left > 8)
            todo = more if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return mix(out)

    def bounds(self) -> np.ndarray:
        """Positions in the word arrays where each row's words start, and the end."""
        return np.searchsorted(self.text, np.arange(self.rows.start, self.rows.stop + 1))

    def byte(self, back: int) -> np.ndarray:
        """The byte `back` places before each word's end, 0 in shorter words."""
        at = self.end - back
        return np.where(at >= self.start, self.data[np.maximum(at, 0)], 0)


def texts(column: pa.Array, lower: bool = False, block: int = BLOCK_BYTES) -> Iterator[Words]:
    """The words of a text column in blocks of whole rows of about `block` bytes.

    NULL counts as an empty text. A text longer than a block is one block.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    whole = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block, "right")) - 1)
        data = whole[offsets[first]:offsets[last]]
        if lower:
            data = data + (data - np.uint8(65) < 26) * np.uint8(32)
        edges = offsets[first:last + 1] - offsets[first]
        inside = (data != 32) & (data - np.uint8(9) > 4)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cut = edges[:-1][edges[:-1] < len(data)]
        begins[cut] = inside[cut]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        before = cut[cut > 0] - 1
        ends[before] = inside[before]
        start = np.flatnonzero(begins)
        text = np.repeat(np.arange(first, last), np.diff(np.searchsorted(start, edges)))
        yield Words(range(first, last), data, start, np.flatnonzero(ends) + 1, text)
        first = last


class Windows:
    """Hashes of runs of consecutive words, from the words' own hashes."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, hashes: np.ndarray):
        n = len(hashes) + 1
        if len(Windows._powers) < n:
            size = max(n, 1 << 19)
            for name, step in (("_powers", _STEP), ("_inverse", pow(_STEP, -1, 1 << 64))):
                steps = np.full(size, step, dtype=np.uint64)
                steps[0] = 1
                setattr(Windows, name, np.cumprod(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * Windows._powers[:n - 1])])

    def of(self, length: int) -> np.ndarray:
        """One hash per start of a run of `length` words, also across texts."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:length + n] - self.sums[:n]) * Windows._inverse[:n])


def within(text: np.ndarray, length: int) -> np.ndarray:
    """For each start of a run of `length` words, whether the run stays in one text."""
    n = max(0, len(text) - length + 1)
    return text[:n] == text[length - 1:length - 1 + n]
