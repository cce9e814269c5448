"""A compact trie of byte n-grams with smoothed probabilities.

Level k holds the n-grams of k bytes, ordered by their first k - 1 bytes (the
parent) and then by the last. A node's value is its parent's place times 256 plus its
byte, so each level is one rising sequence: its low bits are kept as they are, its
high bits in unary (Elias-Fano coding). Looking for the successor of a value finds a
byte among the children of one parent. Probabilities are kept as 16-bit steps.

A trie may hold a part of all n-grams: those of some contexts, with all that share
their last bytes.
"""

from __future__ import annotations

import io

import numpy as np

ORDER = 6
_STEPS = 65535
_AT_ONCE = 1 << 16
_ZEROS = 8 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1, dtype=np.uint8)


class RisingSequence:
    """Elias-Fano code of strictly rising numbers."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, zeros: np.ndarray, shift: int):
        self.low, self.bits, self.zeros, self.shift = low, bits, zeros, shift

    @staticmethod
    def encode(values: np.ndarray, limit: int) -> dict[str, np.ndarray]:
        shift = max(0, min(8, int(np.log2(max(1, limit / max(1, len(values)))))))
        high = values >> shift
        bits = np.zeros((int(limit >> shift) + 1 + len(values)) // 64 * 64 + 64, dtype=np.uint8)
        bits[high + np.arange(len(values))] = 1
        before = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])[:-1]
        return {"low": (values & ((1 << shift) - 1)).astype(np.uint8), "bits": np.packbits(bits, bitorder="little"),
                "zeros": before, "shift": np.array([shift])}

    def _zero(self, rank: np.ndarray) -> np.ndarray:
        """Where the zero stands that ``rank`` zeros precede."""
        word = np.searchsorted(self.zeros, rank, side="right") - 1
        own, rank = self.bits.reshape(-1, 8)[word], (rank - self.zeros[word]).astype(np.uint8)[:, None]
        upto = np.cumsum(_ZEROS[own], axis=1, dtype=np.uint8)
        byte = np.argmax(upto > rank, axis=1)[:, None]
        own, upto = np.take_along_axis(own, byte, axis=1), np.take_along_axis(upto, byte, axis=1)
        inside = np.cumsum(1 - np.unpackbits(own, axis=1, bitorder="little"), axis=1, dtype=np.uint8)
        return word * 64 + byte[:, 0] * 8 + np.argmax(inside + upto > rank + _ZEROS[own], axis=1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Places of ``values``, -1 for those that are not in the sequence."""
        high, low = values >> self.shift, (values & ((1 << self.shift) - 1)).astype(np.uint8)
        end = self._zero(high) - high
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        before = np.flatnonzero(at < end)
        while len(before):
            before = before[self.low[at[before]] < low[before]]
            at[before] += 1
            before = before[at[before] < end[before]]
        found = at < end
        found[found] = self.low[at[found]] == low[found]
        return np.where(found, at, -1)


def build(counted: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Arrays of a trie over n-grams of 1 to ``ORDER`` bytes and their counts, packed
    into integers in rising order with the first byte highest.

    N-grams of other contexts may be missing. After a context, its known successors share what they
    have of its count; the rest, with one more for each known successor, goes to the
    probabilities after the context one byte shorter. Below single bytes, all 256 are
    equally likely.
    """
    arrays: dict[str, np.ndarray] = {}
    levels = []
    for size, (keys, times) in enumerate(counted, 1):
        contexts, own = np.unique(keys >> 8, return_inverse=True)
        held, kinds = np.bincount(own, weights=times), np.bincount(own)
        total = held.copy()
        if size > 1:
            # A text's first bytes follow line feeds alone, as often as a line feed ends a text.
            before, often = counted[size - 2]
            ends = counted[0][1][counted[0][0] == 10].sum()
            at = np.minimum(np.searchsorted(before, contexts), len(before) - 1)
            total = np.maximum(held, np.where(contexts & 255 == 10, ends, np.where(before[at] == contexts, often[at], 0)))
        rest = (total - held + kinds) / (total + kinds)
        lower = 1 / 256
        if size > 1:
            at = np.searchsorted(levels[-1][0], keys & ((1 << 8 * (size - 1)) - 1))
            lower = 10 ** levels[-1][1][at]
        levels.append((keys, np.log10(times / (total + kinds)[own] + rest[own] * lower), contexts, np.log10(rest)))
    # Every context is needed as a path, also one that no n-gram of its length ends in.
    paths = [levels[-1][0]]
    for size in range(ORDER - 1, 0, -1):
        paths.insert(0, np.unique(np.concatenate([levels[size - 1][0], paths[0] >> 8])))
    for size in range(1, ORDER + 1):
        keys, path = levels[size - 1][0], paths[size - 1]
        parents = paths[size - 2] if size > 1 else np.zeros(1, dtype=np.int64)
        code = RisingSequence.encode(np.searchsorted(parents, path >> 8) * 256 + (path & 255), len(parents) * 256)
        arrays |= {f"{name}_{size}": array for name, array in code.items()}
        p = np.full(len(path), np.nan)
        p[np.searchsorted(path, keys)] = levels[size - 1][1]
        rest = np.full(len(path), np.nan)
        if size < ORDER:
            rest[np.searchsorted(path, levels[size][2])] = levels[size][3]
        for name, numbers in (("p", p), ("rest", rest)):
            least = min(-1e-9, np.nanmin(numbers, initial=0))
            codes = np.where(np.isnan(numbers), _STEPS, np.rint(numbers / least * (_STEPS - 1)))
            arrays |= {f"{name}_{size}": codes.astype(np.uint16), f"{name}_least_{size}": np.array([least])}
    arrays["rest_0"] = np.array([levels[0][3][0] if len(levels[0][3]) else 0.0])
    return arrays


def packed(arrays: dict[str, np.ndarray]) -> bytes:
    """All arrays of a trie in one run of bytes."""
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


class NgramTrie:
    """A trie read from its packed arrays."""

    def __init__(self, data: bytes):
        with np.load(io.BytesIO(data)) as arrays:
            self.arrays = dict(arrays)
        self.levels = [RisingSequence(*(self.arrays[f"{part}_{k}"] for part in ("low", "bits", "zeros")), int(self.arrays[f"shift_{k}"][0]))
                       for k in range(1, ORDER + 1)]

    def _number(self, name: str, size: int, at: np.ndarray) -> np.ndarray:
        """Kept logarithms; NaN where there is none."""
        out = np.full(len(at), np.nan)
        codes = self.arrays[f"{name}_{size}"][at[at >= 0]]
        out[at >= 0] = np.where(codes == _STEPS, np.nan, codes * (self.arrays[f"{name}_least_{size}"][0] / (_STEPS - 1)))
        return out

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of each n-gram's last byte after the others."""
        return np.concatenate([self._log10(grams[i : i + _AT_ONCE]) for i in range(0, len(grams), _AT_ONCE)] or [np.zeros(0)])

    def _places(self, grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of n-grams of ``size`` bytes and of their contexts, -1 where there is none. Each context is looked up once."""
        context = np.zeros(len(grams), dtype=np.int64)
        if size > 1:
            contexts, which = np.unique(grams >> 8, return_inverse=True)
            context = self._places(contexts, size - 1)[0][which]
        place, live = np.full(len(grams), -1, dtype=np.int64), np.flatnonzero(context >= 0)
        place[live] = self.levels[size - 1].find(context[live] * 256 + (grams[live] & 255))
        return place, context

    def _log10(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """The same for n-grams of ``size`` bytes. Many share their last bytes, which are looked up once."""
        if not size:
            return np.full(len(grams), -np.log10(256))
        shorter, which = np.unique(grams & ((1 << 8 * (size - 1)) - 1), return_inverse=True)
        result = self._log10(shorter, size - 1)[which]
        place, context = self._places(grams, size)
        rest = self._number("rest", size - 1, context) if size > 1 else np.full(len(grams), self.arrays["rest_0"][0])
        known = self._number("p", size, place)
        return np.where(~np.isnan(known), known, np.where(np.isnan(rest), result, rest + result))
