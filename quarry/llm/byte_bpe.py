"""Byte-level BPE encoding and decoding from a rank file.

Merging pairs by rank is replaced by a search over whole tokens. An automaton over all
tokens finds the longest one that starts at a byte; it is tried first, then shorter ones. A sequence of
tokens is the result of merging exactly if merging the bytes of every two neighbours gives
those two tokens again, so a token is accepted when it is compatible with the one before
it and the search steps back when none is. Compatibility is remembered per pair.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import SPLIT, PieceTable
from quarry.sources import read_table

PAIRS_KEPT, NONE = 250_000, 1 << 40


class ByteBpe:
    """Encoder and decoder for one rank file of ``<base64 token> <rank>`` lines."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        lines = (x.split() for x in rank_file.splitlines() if x.strip())
        self.names = {int(rank): base64.b64decode(token).decode("latin-1") for token, rank in lines}
        self.ranks = {token: rank for rank, token in self.names.items()}
        tokens = (self.names.get(i) for i in range(max(self.names) + 1))
        self.tokens = pa.array([x if x is None else x.encode("latin-1") for x in tokens], pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, len(token))
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[int, bool] = {}  # by the two ranks in one number, which takes a third of the memory of two strings
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.table = PieceTable(lambda words: [self._word(x) for x in words], split)

    def _edges(self, token: str) -> tuple[list, list] | None:
        """The tokens that stand first and last in ``token`` while it is merged, with ranks.

        None if merging its bytes doesn't give the token.
        """
        if token not in self.edges:
            parts, ranks = list(token), self.ranks
            first, last = [(parts[0], -1)], [(parts[-1], -1)]
            while len(parts) > 1:
                rank, at = min((ranks.get(parts[i] + parts[i + 1], NONE), i) for i in range(len(parts) - 1))
                if rank == NONE:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 1:
                    last.append((parts[-1], rank))
            self.edges[token] = (first, last) if len(parts) == 1 else None
        return self.edges[token]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens before both are complete."""
        if not (a := self._edges(left)) or not (b := self._edges(right)):
            return False
        last, first, ranks = a[1], b[0], self.ranks
        i = j = 0
        while True:
            across = ranks.get(last[i][0] + first[j][0], NONE)
            grows = last[i + 1][1] if i + 1 < len(last) else NONE
            starts = first[j + 1][1] if j + 1 < len(first) else NONE
            if across < grows and across <= starts:
                return False
            if grows == starts == NONE:
                return True
            if grows <= starts:
                i += 1
            else:
                j += 1

    def _fits(self, last: int, rank: int) -> bool:
        """Whether the token of ``rank`` may follow that of ``last``, or start a match if that is -1."""
        token = self.names[rank]
        return self._edges(token) is not None if last < 0 else self._compatible(self.names[last], token)

    def _match(self, text: str) -> list[int]:
        """The ids of one match of the split pattern, given as Latin-1 characters."""
        if (whole := self.ranks.get(text)) is not None and self._edges(text):
            return [whole]
        pairs, ranks, size, longest = self.pairs, self.ranks, len(text), self.automaton.longest_prefix
        found: list[int] = []
        closed: set[int] = set()  # positions from which the rest has no encoding
        at, last, rest = 0, -1, text[: self.longest]
        token = rest[: longest(rest)]
        while at < size:
            while token:
                if (rank := ranks.get(token)) is not None and (end := at + len(token)) not in closed:
                    pair = last << 32 | rank
                    if (fits := pairs.get(pair)) is None:
                        fits = pairs[pair] = self._fits(last, rank)
                    if fits:
                        break
                token = token[:-1]
            if token:
                found.append(rank)
                at, last, rest = end, rank, text[end : end + self.longest]
                token = rest[: longest(rest)]
            else:
                closed.add(at)
                token = self.names[found.pop()]
                last = found[-1] if found else -1
                at -= len(token)
                token = token[:-1]
        return found

    def _word(self, word: bytes) -> bytes:
        found = self._match(word.decode("latin-1"))
        return struct.pack(f"<{len(found)}i", *found)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL has none."""
        if len(self.pairs) > PAIRS_KEPT:
            self.pairs.clear()
        return self.table.ids(texts)

    def forget(self) -> None:
        """Free what was remembered of the texts so far."""
        self.pairs.clear()
        self.edges.clear()
        self.table.forget()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; an id without a token is an error."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("ids without a token in the rank file")
        ends = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        _, offsets, data = tokens.buffers()
        offsets = np.frombuffer(offsets, np.int64)[ends] if len(tokens) else ends
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``, an array with the ids of the whole text; NULL and empty texts give none.

    Special tokens are not recognised: their strings are ordinary text. A column already
    named ``ids_col`` is replaced; all other columns and rows stay.
    """
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks)
        try:
            yield from map(coder.encode, batches)
        finally:  # the worker may go on to other tasks
            coder.forget()

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, rank_file: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids stand for; NULL and empty lists give no bytes.

    Bytes rather than a string, as a list of ids may end inside a character.
    """
    ranks = Path(rank_file).read_bytes()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(ranks)
        try:
            yield from map(coder.decode, batches)
        finally:
            coder.forget()

    return docs.withColumn(bytes_col, decode(F.col(ids_col)))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode ``documents``; counts and digests of the ids and the decoded bytes.

    Uses ``byte_bpe_multi_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    decimal = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
