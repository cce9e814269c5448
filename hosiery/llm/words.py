"""Words of whole texts as flat arrays.

A column of texts lies in memory as one run of UTF-8 bytes. The functions here
find the words of many texts at once in that run, and name each word and each
run of consecutive words by a 64-bit hash, without a Python object per word.

Words are told apart by single-byte separators, so a separator table of 256
entries decides every byte; bytes of non-ASCII characters are never separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def separator_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte inside one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


WHITE_SPACE = separator_table((0x09, 0x0D), (0x20, 0x20))
NOT_ALPHANUMERIC = separator_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_STEP, SLICE_BYTES + 1)
_DOWN = _powers(_STEP_INVERSE, SLICE_BYTES + 1)


@dataclass
class Words:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def whole_runs(self, length: int) -> np.ndarray:
        """Words at which ``length`` consecutive words of one text begin."""
        last = np.repeat(self.first[1:], self.counts()) - length
        return np.flatnonzero(np.arange(len(last)) <= last)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of at most ``most`` bytes, one
    text at least. Yields first and last row, the bytes, and each text's offsets
    in them. A null text counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, lower: bool = False,
               cuts: np.ndarray | None = None) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``. ``cuts`` are further
    places in ``data`` at which a word ends and the next begins."""
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    bound = np.zeros(len(data) + 1, dtype=bool)
    bound[offsets] = True
    if cuts is not None:
        bound[cuts] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    here = np.zeros(len(data) + 1, dtype=bool)
    here[:-1] = inside
    starts = np.flatnonzero(here & (bound | ~before))
    ends = np.flatnonzero(before & (bound | ~here))
    up, down = (_UP, _DOWN) if len(data) <= SLICE_BYTES else (_powers(_STEP, len(data) + 1), _powers(_STEP_INVERSE, len(data) + 1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """At i, a hash of ``hashes[i : i + length]``, in order; as many as there are
    whole runs. Runs are put together from runs of half the length."""
    if len(hashes) < length:
        return hashes[:0]
    count = len(hashes) - length + 1
    out, done, step, size = None, 0, hashes, 1
    while True:
        if length & size:
            piece = step[done : done + count]
            out = piece if out is None else mix(out * _JOIN + piece)
            done += size
        if done == length:
            return out
        step = mix(step[:-size] * _JOIN + step[size:])
        size *= 2
