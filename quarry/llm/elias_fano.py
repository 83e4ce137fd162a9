"""Elias-Fano lists: non-decreasing numbers in about two bits each plus log(range / count)."""

from __future__ import annotations

import struct

import numpy as np

HEADER = struct.Struct("<IBII")
SAMPLE = 64
ONES = np.array([bin(x).count("1") for x in range(256)], np.uint8)
PLACES = np.array([([i for i in range(8) if x >> i & 1] + [0] * 8)[:8] for x in range(256)], np.int64)  # of set bits


class EliasFano:
    """Reads numbers out of an encoded list, one by one or many at once.

    The low bits of each number are packed side by side. The high bits are a unary bit
    string in which number ``i`` sets bit ``high + i``. The byte that holds every 64th set
    bit is noted with the count before it, so ``select`` scans a few bytes only.
    """

    def __init__(self, data: bytes):
        self.count, self.width, low, high = HEADER.unpack_from(data)
        at = HEADER.size
        self.low = np.frombuffer(data, np.uint8, low, at)
        self.high = np.frombuffer(data, np.uint8, high, at + low)
        self.samples = np.frombuffer(data, "<u4", -(-self.count // SAMPLE), at + low + high)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Pack non-decreasing numbers from 0 to 2**32 - 1."""
        values = np.asarray(values, np.int64)
        count = len(values)
        if count == 0:
            return HEADER.pack(0, 0, 0, 0)
        width = max(0, int(values[-1] // count).bit_length() - 1)
        shifts = np.arange(width)
        low = np.packbits((values[:, None] >> shifts) & 1, bitorder="little") if width else np.zeros(0, np.uint8)
        ones = (values >> width) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        samples = ones[::SAMPLE].astype("<u4")
        return HEADER.pack(count, width, len(low), len(high)) + low.tobytes() + high.tobytes() + samples.tobytes()

    def select(self, index: int) -> int:
        """The position of set bit ``index`` of the high bits."""
        at = int(self.samples[index // SAMPLE])
        left = index % SAMPLE
        byte = at >> 3
        bits = int(self.high[byte]) >> (at & 7) << (at & 7)
        while left >= ONES[bits]:
            left -= int(ONES[bits])
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        return byte * 8 + (bits & -bits).bit_length() - 1

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        first = index * self.width
        window = int.from_bytes(self.low[first >> 3 : (first + self.width + 7) >> 3].tobytes(), "little")
        low = window >> (first & 7) & ((1 << self.width) - 1)
        return (self.select(index) - index << self.width) + low

    def __len__(self) -> int:
        return self.count

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """The numbers at many places, by one ``select`` for all of them."""
        if not len(indexes):
            return np.zeros(0, np.int64)
        upto = np.cumsum(ONES[self.high], dtype=np.int64)
        byte = np.searchsorted(upto, indexes, side="right")
        bits = self.high[byte]
        high = byte * 8 + PLACES[bits, indexes - upto[byte] + ONES[bits]] - indexes
        places = indexes[:, None] * self.width + np.arange(self.width)
        low = (self.low[places >> 3] >> (places & 7) & 1) @ (1 << np.arange(self.width, dtype=np.int64))
        return (high << self.width) + low
