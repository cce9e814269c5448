"""Few bins for many items of few sizes, by column generation."""

from __future__ import annotations

import numpy as np

#: Patterns are added until they save this share of the bins at most.
TOLERANCE = 2e-3


def best_pattern(values: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable filling of one bin: how many items of each size 1, 2, ...
    it takes. Dynamic programming over the filled room."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        fits = min(room, len(values))
        worth = values[:fits] + best[room - fits : room][::-1]
        size = int(np.argmax(worth))
        if worth[size] > best[room - 1] + 1e-12:
            best[room], choice[room] = worth[size], size + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), dtype=np.int64), capacity
    while room > 0:
        pattern[choice[room] - 1] += choice[room] > 0
        room -= max(1, choice[room])
    return pattern, float(best[capacity])


def fractional_patterns(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, with the fewest bins in a
    linear program that may use a pattern a fraction of times.

    ``counts[i]`` items have size ``i + 1``. The simplex method keeps one pattern per
    size; the prices of sizes that it implies tell which new pattern saves bins.
    """
    sizes = np.flatnonzero(counts)
    rows = len(sizes)
    if not rows:
        return np.zeros((len(counts), 0), dtype=np.int64), np.zeros(0)
    single = capacity // (sizes + 1)
    basis, costs = np.diag(single), np.ones(rows)
    inverse, used = np.diag(1 / single), counts[sizes] / single
    enough = (1 + TOLERANCE) * counts @ np.arange(1, len(counts) + 1) / capacity  # no packing needs fewer bins than the items' room
    for _ in range(20 * rows):
        if costs @ used <= enough:
            break
        prices = costs @ inverse
        if prices.min() < -1e-9:  # more places than items of a size cost nothing
            column, cost = np.zeros(rows, dtype=np.int64), 0.0
            column[np.argmin(prices)] = -1
        else:
            values = np.zeros(len(counts))
            values[sizes] = prices
            pattern, worth = best_pattern(values, capacity)
            if worth <= 1 + TOLERANCE:  # the bins in use are at most this share above the fewest
                break
            column, cost = pattern[sizes], 1.0
        move = inverse @ column
        limits = np.where(move > 1e-9, used / np.where(move > 1e-9, move, 1), np.inf)
        leaves = int(np.argmin(limits))
        if not np.isfinite(limits[leaves]):
            break
        used = np.maximum(0, used - limits[leaves] * move)
        used[leaves] = limits[leaves]
        basis[:, leaves], costs[leaves] = column, cost
        row = inverse[leaves] / move[leaves]
        inverse -= np.outer(move, row)
        inverse[leaves] = row
    real = costs > 0
    patterns = np.zeros((len(counts), int(real.sum())), dtype=np.int64)
    patterns[sizes] = basis[:, real]
    return patterns, used[real]


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all items, as ranges of their ranks among items of one size.

    Rows are (size, first rank, end rank, first bin, items a bin): the item of rank r
    goes to bin ``first bin + (r - first rank) // items a bin``. Patterns are used
    a whole number of times; what rounding leaves over is packed largest first.
    """
    patterns, used = fractional_patterns(counts, capacity)
    placed, plan, bins = np.zeros(len(counts), dtype=np.int64), [], 0
    for pattern, times in zip(patterns.T, np.floor(used + 1e-6).astype(np.int64).tolist()):
        taken = 0
        for i in np.flatnonzero(pattern).tolist():
            share = int(min(times * pattern[i], counts[i] - placed[i]))
            if share > 0:
                plan.append((i + 1, int(placed[i]), int(placed[i]) + share, bins, int(pattern[i])))
                placed[i] += share
                taken = max(taken, -(-share // int(pattern[i])))
        bins += taken
    left = counts - placed
    while left.any():
        room = capacity
        for i in np.flatnonzero(left)[::-1].tolist():
            share = int(min(left[i], room // (i + 1)))
            if share:
                plan.append((i + 1, int(placed[i]), int(placed[i]) + share, bins, share))
                placed[i] += share
                left[i] -= share
                room -= share * (i + 1)
        bins += 1
    return plan
