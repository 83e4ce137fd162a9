"""Sets of hashed word shingles for batches of texts, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, in order, and the index of each text's first word.

    Words are runs of bytes other than ASCII white space, with A to Z folded. A word's hash
    is a polynomial in its bytes, taken from running sums over the whole array.
    """
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    cut = offsets[1:-1]  # a text's last word ends with it, also if the next starts with a word
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    starts[cut[cut < len(data)]] = inside[1:-1][cut[cut < len(data)]]
    ends[cut[cut > 0] - 1] = inside[1:-1][cut[cut > 0] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers = np.full(len(data), BASE)
    terms = np.cumprod(powers, dtype=np.uint64) * (FOLD[data].astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    powers[:] = BASE_INVERSE
    back = np.cumprod(powers, dtype=np.uint64)[starts] if len(starts) else np.zeros(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * back), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted per text, and where each text's begin.

    A shingle is five consecutive words. A text with fewer words has its whole sequence as
    its only one, and a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    counts = np.diff(first)
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][owner] - np.arange(len(words))
    short = counts[owner] < WORDS
    for i in range(WORDS):
        term = padded[i : i + len(words)] * PLACES[i]
        total += np.where(left > i, term, np.uint64(i + 1)) if short.any() else term
    kept = (left >= WORDS) | (short & (left == counts[owner]))
    hashes, owner = mix(total[kept]), owner[kept]
    ends = np.searchsorted(owner, np.arange(len(counts) + 1))
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        hashes[low:high].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
