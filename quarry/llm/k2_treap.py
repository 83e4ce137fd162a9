"""A sparse grid of numbers as a compressed quadtree that knows the maximum of every cell."""

from __future__ import annotations

import numpy as np

ONES = np.array([bin(x).count("1") for x in range(16)], np.int64)
BEAM = 32


class K2Treap:
    """Finds the columns with the largest sums over chosen rows.

    A cell has four bits that say which quarters hold anything. Cells are numbered level by
    level, so a quarter's number follows from how many bits are set before it, and no pointers
    are kept. Each cell's maximum bounds what any column inside it can add to a sum.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        """``values`` are positive, at most one for each row and column."""
        largest = max(rows.max(initial=0), columns.max(initial=0))
        self.height = max(1, int(largest).bit_length())
        codes = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            codes |= (rows >> bit & 1) << (2 * bit + 1) | (columns >> bit & 1) << (2 * bit)
        order = np.argsort(codes)
        codes, most = codes[order], values[order].astype(np.int64)
        quarters, maxima = [], [most]
        for _ in range(self.height):
            if not len(codes):
                break
            first = np.flatnonzero(np.concatenate([[True], codes[1:] >> 2 != codes[:-1] >> 2]))
            quarters.append(np.bitwise_or.reduceat(1 << (codes & 3), first).astype(np.uint8))
            most = np.maximum.reduceat(most, first)
            maxima.append(most)
            codes = codes[first] >> 2
        self.quarters = np.concatenate(quarters[::-1]) if quarters else np.zeros(0, np.uint8)
        self.maxima = np.concatenate(maxima[::-1])
        self.before = np.concatenate([[0], np.cumsum(ONES[self.quarters])])[:-1] + 1

    def _halves(self, level: int, owner: np.ndarray, cell: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
        """The paths one level down: both halves of each range of columns, as far as they hold anything."""
        bits = self.quarters[cell].astype(np.int64)
        lower = row >> (self.height - level - 1) & 1
        found = []
        for side in (0, 1):
            quarter = 2 * lower + side
            there = np.flatnonzero(bits >> quarter & 1)
            below = ONES[bits[there] & ((1 << quarter[there]) - 1)]
            found.append((2 * owner[there] + side, self.before[cell[there]] + below, there))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def best_columns(self, item: np.ndarray, row: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every item, its ``most`` columns with the largest sums: items, columns and sums.

        An item is one or more entries of ``item`` with a row and how often it counts. The
        paths of all its rows descend together over ranges of columns. The ranges with the
        highest bounds go first, all the way down; what they find rules out most others.
        Equal sums are ordered by column, and sums of 0 are left out.
        """
        items = int(item.max(initial=-1)) + 1
        found = [np.zeros(0, np.int64)] * 3
        enough = np.ones(items, np.int64)
        if not len(self.quarters) or not items:
            return tuple(found)
        # a block: level, then item, column and bound per range, then range, cell, row and times per path
        waiting = [(0, np.arange(items), np.zeros(items, np.int64), np.full(items, np.iinfo(np.int64).max), item, np.zeros(len(item), np.int64), row, times)]
        diving = True
        while waiting:
            level, of, column, bound, owner, cell, row, times = waiting.pop()
            if level == self.height:
                diving = False
                found = [np.concatenate(x) for x in zip(found, (of, column, bound), strict=True)]
                order = np.lexsort((found[1], -found[2], found[0]))
                order = order[_place(found[0][order]) < most]
                found = [x[order] for x in found]
                full = np.flatnonzero(_place(found[0]) == most - 1)
                enough[found[0][full]] = found[2][full]
                continue
            live = bound >= enough[of]
            if not live.all():
                of, column, (owner, cell, row, times) = of[live], column[live], _of_ranges(live, owner, cell, row, times)
            owner, cell, path = self._halves(level, owner, cell, row)
            row, times = row[path], times[path]
            # sums stay far below 2**53, so doubles hold them exactly
            bound = np.bincount(owner, self.maxima[cell] * times, minlength=2 * len(of)).astype(np.int64)
            of, column = np.repeat(of, 2), np.stack([2 * column, 2 * column + 1], axis=1).ravel()
            live = bound >= enough[of]
            first = live
            if diving:
                order = np.lexsort((column, -bound, of))
                first = np.zeros(len(of), bool)
                first[order[_place(of[order]) < BEAM]] = True
                first &= live
            for chosen in (live & ~first, first):
                if chosen.any():
                    waiting.append((level + 1, of[chosen], column[chosen], bound[chosen], *_of_ranges(chosen, owner, cell, row, times)))
        return tuple(found)


def _place(groups: np.ndarray) -> np.ndarray:
    """The place of each entry in its run of equal numbers."""
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, np.int64)
    return np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))


def _of_ranges(chosen: np.ndarray, owner: np.ndarray, *paths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The paths of the chosen ranges, which are numbered anew."""
    kept = chosen[owner]
    return ((np.cumsum(chosen) - 1)[owner[kept]], *[x[kept] for x in paths])
