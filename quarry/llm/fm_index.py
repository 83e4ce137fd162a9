"""Full-text index over a sequence of numbers: Burrows-Wheeler transform and wavelet ranks."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length."""
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class FmIndex:
    """Finds where phrases occur in a sequence of non-negative numbers.

    The last column of the sorted rotations is held as a wavelet matrix: one bit string per
    binary digit with running counts, so the number of equal symbols before any row takes
    one look-up per digit. Every 16th position is kept; others are found by walking back.
    """

    def __init__(self, sequence: np.ndarray):
        text = np.append(np.asarray(sequence, np.int64) + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        column = self.last
        for digit in reversed(range(int(text.max()).bit_length())):
            ones = column >> digit & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((digit, len(text) - int(counts[-1]), counts))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        sampled = order % SAMPLE == 0
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before each row."""
        start = np.zeros_like(rows)
        for digit, zeros, counts in self.levels:
            one = (symbols >> digit & 1).astype(bool)
            rows = np.where(one, zeros + counts[rows], rows - counts[rows])
            start = np.where(one, zeros + counts[start], start - counts[start])
        return rows - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted rotations that start with each phrase.

        Row ``i`` of ``phrases`` ends in the last column and has ``lengths[i]`` symbols.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (high > low))
            if not len(live):
                break
            symbols = phrases[live, -1 - step] + 1
            known = symbols < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            start = self.before[symbols]
            low[live], high[live] = start + self._rank(symbols, low[live]), start + self._rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the sequence of each row of the sorted rotations."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(self.sampled[rows + 1] == self.sampled[rows])
        while len(walking):
            at = rows[walking]
            symbols = self.last[at]
            rows[walking] = self.before[symbols] + self._rank(symbols, at)
            steps[walking] += 1
            at = rows[walking]
            walking = walking[self.sampled[at + 1] == self.sampled[at]]
        return self.positions[self.sampled[rows]] + steps
