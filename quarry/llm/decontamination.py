"""Finds and removes passages of benchmark items in training documents.

Each group of documents that a task holds is one shard with an FM-index of its own. The
test phrases (10 consecutive words, or all words of a shorter item) are searched in it
backwards, all at once; occurrences are located and merged into spans of words.

Words that no item has can't be part of an occurrence. They are all indexed as one
separator, and stretches of known words shorter than the shortest phrase are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices
from quarry.llm.columns import helper_columns
from quarry.llm.fm_index import FmIndex
from quarry.sources import read_table

WINDOW = 10
BLOCK_WORDS = 1_000_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A to Z folded; every other ASCII character but digits and letters becomes a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start:int,end:int>>"

Spans = list[tuple[int, int]]


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Phrases:
    """The distinct windows of a block of benchmark items and the items that have them."""

    def __init__(self, items: list[tuple[str, str]]):
        self.words: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text.encode())]
            for i in range(max(1, len(ids) - WINDOW + 1) if ids else 0):
                windows.setdefault(tuple(ids[i : i + WINDOW]), set()).add(item)
        self.items = list(windows.values())
        self.lengths = np.array([len(x) for x in windows], np.int64)
        self.rows = np.array([(0,) * (WINDOW - len(x)) + x for x in windows], np.int64).reshape(-1, WINDOW)

    def search(self, docs: list[list[bytes]]) -> list[tuple[Spans, set[str]]]:
        """Merged spans of hit words, and the items found, for each document's words."""
        found: list[tuple[Spans, set[str]]] = [([], set()) for _ in docs]
        if not len(self.rows):
            return found
        ends = np.cumsum([len(x) + 1 for x in docs])
        ids = np.zeros(ends[-1], np.int64)
        for words, end in zip(docs, ends.tolist(), strict=True):
            ids[end - 1 - len(words) : end - 1] = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.lengths.min()
        starts, sizes = starts[long], (stops - starts)[long] + 1  # each with the separator after it
        if not len(starts):
            return found
        places = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        index = FmIndex(ids[places])
        low, high = index.search(self.rows, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        start = places[index.locate(rows)]
        doc = np.searchsorted(ends, start, side="right")
        order = np.lexsort((start, doc))
        for d, s, p in zip(doc[order].tolist(), start[order].tolist(), phrase[order].tolist(), strict=True):
            spans, items = found[d]
            items.update(self.items[p])
            s -= int(ends[d]) - 1 - len(docs[d])
            spans.append((s, s + int(self.lengths[p])))
        return [(_joined(spans), items) for spans, items in found]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, each to be searched on its own."""
    block, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), text_col)
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text) // 5
        if size > BLOCK_WORDS:
            yield Phrases(block)
            block, size = [], 0
    if block:
        yield Phrases(block)


def _joined(spans: Spans) -> Spans:
    """Sorted spans with those that touch or overlap merged."""
    out: Spans = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search_all(blocks: list[Phrases], docs: list[list[bytes]]) -> list[tuple[Spans, set[str]]]:
    merged: list[tuple[Spans, set[str]]] = [([], set()) for _ in docs]
    for phrases in blocks:
        for (spans, items), (more, names) in zip(merged, phrases.search(docs), strict=True):
            items |= names
            if more:
                spans[:] = _joined(sorted([*spans, *more]))
    return merged


def _cut(text: bytes, spans: Spans) -> bytes:
    """``text`` without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text.translate(FOLD))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


@helper_columns("_found")
def with_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans`` to every document.

    A span holds the numbers of its first hit word and of the word after its last. ``items``
    are the ids, as strings in order, of the items with an occurring phrase. NULL texts have
    no words, and items without words find nothing. Columns of these names are replaced.
    """
    blocks = list(_blocks(benchmark, item_col, item_text_col))

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_slices(texts):
            whole, ends = data.tobytes(), offsets.tolist()
            words = [words_of(whole[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            for own, (spans, items) in zip(words, _search_all(blocks, words), strict=True):
                out.append({"n_words": len(own), "n_hit": sum(b - a for a, b in spans), "items": sorted(items), "spans": [{"start": a, "end": b} for a, b in spans]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]))

    found = docs.withColumn("_found", F.arrow_udf(find, FOUND)(F.col(text_col)))
    return found.withColumns({k: F.col(f"_found.{k}") for k in ("n_words", "n_hit", "items", "spans")}).drop("_found")


@helper_columns("_clean")
def without_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Cut all spans of benchmark phrases out of the texts; rows and other columns stay.

    What a cut brings together is searched again until no phrase is left. NULL stays NULL.
    """
    blocks = list(_blocks(benchmark, item_col, item_text_col))

    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in text_slices(texts):
            whole, ends = data.tobytes(), offsets.tolist()
            parts = [whole[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            open_rows = list(range(len(parts)))
            while open_rows:
                found = _search_all(blocks, [words_of(parts[i]) for i in open_rows])
                open_rows = [i for i, (spans, _) in zip(open_rows, found, strict=True) if spans]
                for i, spans in zip(open_rows, [s for s, _ in found if s], strict=True):
                    parts[i] = _cut(parts[i], spans)
            out += [x.decode() for x in parts]
        return pa.array(out, pa.string())

    # else a condition on the cleaned text would have every text searched a second time
    cleaned = F.arrow_udf(clean, "string").asNondeterministic()(F.col(text_col))
    return docs.withColumn("_clean", cleaned).withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col("_clean"))).drop("_clean")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages of ``benchmark``, and a digest of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
