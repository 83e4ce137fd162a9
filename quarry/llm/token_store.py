"""Tokenised corpora as blocks of ids with Elias-Fano coded document boundaries.

A store is a Parquet folder. Each row is one block: the ids of consecutive documents back
to back as little-endian unsigned numbers of 2 or 4 bytes, the documents' ids, and the end
of each document in the block as an Elias-Fano list. Blocks are numbered by shard (a range
of document ids written by one task) and carry how many ids of the shard stand before
them. Spark's commit protocol makes a rewritten block replace a lost one.
"""

from __future__ import annotations

import codecs
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from quarry.llm.elias_fano import EliasFano
from quarry.llm.pieces import PieceTable
from quarry.session import work_dir
from quarry.sources import read_table

BLOCK_IDS = 1 << 20
BLOCKS = "shard int, first long, doc_ids array<bigint>, n_ids long, id_bytes int, ends binary, ids binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
#: The character that stands for each byte in byte-level vocabularies: itself if it is printed, else one from U+0100 on.
BYTE_NAMES = "".join(chr(b if b in PRINTED else 0x100 + sum(x not in PRINTED for x in range(b))) for b in range(256))


@lru_cache(maxsize=2)
def _piece_table(definition: str) -> PieceTable:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    # words are matches of the split pattern already, so only their ends are left to split at; bytes are
    # turned into the characters that stand for them here, which is faster than in the tokenizer
    tokenizer.pre_tokenizer = CharDelimiterSplit(BYTE_NAMES[10])
    names = tokenizer.get_vocab()
    sizes = np.zeros(max(names.values()) + 1, np.int64)  # bytes of each token
    sizes[[*names.values()]] = [*map(len, names)]
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True

    def encode(words: list[bytes]) -> list[bytes]:
        found = {x: struct.pack(f"<{len(ids)}I", *ids) for x in words if b"\n" in x for ids in [plain.encode(x.decode(), add_special_tokens=False).ids]}
        lines = [x for x in words if b"\n" not in x]
        for low in range(0, len(lines), 1000):
            part = lines[low : low + 1000]
            named, _ = codecs.charmap_decode(b"\n".join(part), "strict", BYTE_NAMES)
            ids = np.array(tokenizer.encode_batch_fast([named], add_special_tokens=False)[0].ids, "<u4")
            data = ids.tobytes()
            # a word ends with the token that brings the bytes so far to the length of the words so far
            ends = (4 * np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([*map(len, part)])) + 4).tolist()
            found.update(zip(part, [data[i:j] for i, j in zip([0, *ends], ends, strict=False)], strict=True))
        return [found[x] for x in words]

    return PieceTable(encode)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids in ascending order of ``id_col``.

    The tokenizer must be byte-level BPE with the split pattern of ``quarry.llm.pieces``. ``end_id`` closes
    each document. A NULL or empty text gives the end id alone; documents with equal ids
    are all kept, ordered by text; a NULL id comes first; no rows give an empty store.
    Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table, shard, before = _piece_table(definition), TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            flat = np.concatenate(ids)
            width = 2 if flat.max() < 1 << 16 else 4
            row = {"shard": shard, "first": before, "doc_ids": names, "n_ids": held, "id_bytes": width, "ends": EliasFano.encode(ends), "ids": flat.astype(f"<u{width}").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_SCHEMA)

        for batch in batches:
            lists = table.ids(batch.column(1))
            closed = lists.offsets.to_numpy().astype(np.int64)
            flat = np.insert(lists.values.to_numpy(), closed[1:], end_id)
            closed += np.arange(len(closed))
            for name, low, high in zip(batch.column(0).to_pylist(), closed[:-1], closed[1:], strict=True):
                names.append(name)
                ids.append(flat[low:high])
                held += int(high - low)
                if held >= BLOCK_IDS:
                    yield block()
                    before, names, ids, held = before + held, [], [], 0
        if names:
            yield block()
        # words stay known for the worker's next task; the table limits their number itself
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(blocks, BLOCKS).write.parquet(path)


BLOCK_SCHEMA = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ends", pa.binary()), ("ids", pa.binary())])


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers).

    Only one total per shard is put in order, so the offsets need no sort of documents.
    """
    stored = spark.read.parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in ("first", "shard_start", "doc_ids", "id_bytes", "ends", "ids")}
                packed = EliasFano(row["ends"])
                ends = packed.take(np.arange(len(packed)))
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64))
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                start = begins + row["first"] + row["shard_start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(ends - begins), data.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"]
                )

    return stored.join(starts, "shard").mapInArrow(documents, DOCUMENTS)


def token_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise ``documents`` into a new store and list where each document lies in it.

    Uses ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR and 2 as the end id.
    ``ids_crc32`` is the checksum of a document's ids as stored, for loaders to verify.
    """
    path = work_dir(spark, "token-store")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
