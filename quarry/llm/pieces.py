"""Tables of encoded words for byte-level BPE, which never merges across its split pattern.

Every match of the split pattern is encoded on its own, so the ids of a text are those of
its matches in order. Natural text repeats its words. Texts are therefore cut into pieces
where a match must end, which their bytes tell without a pattern search, and Arrow numbers
the distinct pieces. Python only sees each piece once, and looks up or encodes it; the ids of
the texts are then gathered by number.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex

from quarry.llm.batches import slices, utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOGETHER = 1 << 22  # bytes of text whose pieces are numbered together

FOREIGN, LETTER, DIGIT, MARK, WHITE, UNSURE = range(6)
#: What kind of character a byte stands for. Characters beyond ASCII are letters or not, except
#: that some beginning with 0xC2 or 0xE1 to 0xE3 are white space, as may be 0x1C to 0x1F.
KIND = np.full(256, FOREIGN, np.uint8)
KIND[:128] = MARK
KIND[[*range(65, 91), *range(97, 123), 0xC3]] = LETTER
KIND[48:58] = DIGIT
KIND[[9, 10, 11, 12, 13, 32]] = WHITE
KIND[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = UNSURE


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: only where matches of ``SPLIT`` do.

    That is at white space after other characters, at the last white space before other
    characters, as it either belongs to them or is a match of its own, and after it, unless
    it is a space. Known letters, digits and marks are also cut apart, except that what
    follows an apostrophe stays with it.
    """
    kind, before = KIND[data], data[:-1]
    long = (before >= 0xE1) & (before <= 0xE3)
    kind[1:][long | (before == 0xC2)] = UNSURE
    kind[2:][long[:-1]] = UNSURE
    latin = np.flatnonzero(before == 0xC3)  # all letters but two signs
    sign = (data[latin + 1] == 0x97) | (data[latin + 1] == 0xB7)
    kind[latin + 1] = np.where(sign, FOREIGN, LETTER)
    kind[latin[sign]] = FOREIGN
    white, other = kind == WHITE, kind < WHITE
    starts = np.zeros(len(data), bool)
    starts[:-1] = white[:-1] & other[1:]
    starts[offsets[1:][offsets[1:] > 0] - 1] = False  # nothing follows the end of a text
    starts[1:] |= white[1:] & other[:-1] | white[:-1] & (before != 32) & other[1:]
    known = (kind > FOREIGN) & other
    starts[1:] |= known[1:] & known[:-1] & (kind[1:] != kind[:-1]) & (before != ord("'"))
    starts[offsets[offsets < len(data)]] = True
    return np.flatnonzero(starts)


@contextmanager
def without_collector() -> Iterator[None]:
    """Keep Python from searching millions of new strings for cycles, which they can't have."""
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


class PieceTable:
    """Encodes texts through a table of pieces and words, which is emptied when it is full.

    ``encode`` gets distinct matches of the split pattern in UTF-8 and returns the ids of each
    as little-endian 32-bit numbers.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], split: str = SPLIT, most: int = 500_000):
        self.encode, self.split = encode, regex.compile(split).findall
        self.known: dict[bytes, bytes] = {}
        self.most = most

    def _add(self, pieces: list[bytes]) -> None:
        texts = [x.decode() for x in pieces]
        mixed = {x: [m.encode() for m in self.split(text)] for x, text in zip(pieces, texts, strict=True) if not text.removeprefix(" ").isalpha()}
        words = list(set(pieces).difference(mixed).union(*mixed.values()).difference(self.known))
        self.known.update(zip(words, self.encode(words), strict=True))
        for piece, matches in mixed.items():
            self.known[piece] = b"".join(map(self.known.__getitem__, matches))

    def _look_up(self, pieces: list[bytes]) -> pa.ListArray:
        if len(self.known) > self.most:
            self.known.clear()
        self._add([x for x in pieces if x not in self.known])
        found = list(map(self.known.__getitem__, pieces))
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL has none."""
        with without_collector():
            return self._ids(texts)

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        out = []
        data, offsets = utf8(texts)
        for low, high in slices(offsets, TOGETHER):
            part, ends = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            starts = piece_starts(part, ends)
            cuts = pa.py_buffer(np.append(starts, len(part)).astype(np.int64))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, cuts, pa.py_buffer(part)]).dictionary_encode()
            found = self._look_up(pieces.dictionary.to_pylist()).take(pieces.indices)
            of_text = found.offsets.to_numpy()[np.searchsorted(starts, ends)]
            out.append(pa.ListArray.from_arrays(pa.array(of_text), found.values))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def forget(self) -> None:
        """Empty the table and give free memory back, as the worker may wait or go on to other tasks."""
        self.known.clear()
        pa.default_memory_pool().release_unused()
