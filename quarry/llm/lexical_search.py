"""Ranked search for the documents that share the most telling terms with each item.

Documents are read once per block of items: what is kept of them is their length and how
often they hold each term of the block. Each task then builds quadtrees over the grid of
terms and documents, whose cells know the largest part that a term adds to a score, and
looks for the best documents of every item in them. The best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import text_slices
from quarry.llm.decontamination import words_of
from quarry.llm.k2_treap import K2Treap
from quarry.session import work_dir
from quarry.sources import read_table

MOST = 20
BLOCK_CHARS = 5_000_000  # of items searched together
GRID_CELLS = 1_000_000  # of documents indexed together
PATHS = 2_000_000  # of items descending together


class _Items:
    """A block of items: the terms of all, and how often each item has each."""

    def __init__(self, texts: list[str]):
        self.terms: dict[bytes, int] = {}
        counts = []
        for item, text in enumerate(texts):
            ids = [self.terms.setdefault(w, len(self.terms)) for w in words_of(text.encode())]
            rows, times = np.unique(np.array(ids, np.int64), return_counts=True)
            counts.append((np.full(len(rows), item), rows, times))
        self.item, self.row, self.times = (np.concatenate(x) for x in zip(*counts, strict=True))


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in items.select(id_col, F.coalesce(text_col, F.lit(""))).toLocalIterator():
        block.append(tuple(row))
        size += len(row[1]) + 100
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counted(docs: DataFrame, terms: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc``, its number of terms ``n``, and the known ``terms`` with their ``counts``."""

    def count(texts: pa.Array) -> pa.Array:
        sizes, ends, found, times = [], [0], [], []
        for data, offsets in text_slices(texts):
            whole, cuts = data.tobytes(), offsets.tolist()
            words = [words_of(whole[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            own = np.array([len(x) for x in words], np.int64)
            ids = np.concatenate([np.fromiter(map(terms.get, x, repeat(-1)), np.int64, len(x)) for x in words])
            doc = np.repeat(np.arange(len(own)), own)[ids >= 0]
            keys, counts = np.unique(doc * len(terms) + ids[ids >= 0], return_counts=True)
            sizes.append(own)
            found.append(keys % max(1, len(terms)))
            times.append(counts)
            ends += (ends[-1] + np.cumsum(np.bincount(keys // max(1, len(terms)), minlength=len(own)))).tolist()
        join = lambda x: pa.array(np.concatenate(x) if x else np.zeros(0, np.int64), pa.int64()).cast(pa.int32())
        ends = pa.array(ends, pa.int32())
        lists = [pa.ListArray.from_arrays(ends, join(x)) for x in (found, times)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), *lists], ["n", "terms", "counts"])

    counted = F.arrow_udf(count, "n bigint, terms array<int>, counts array<int>")
    return docs.select(F.col(id_col).alias("doc"), counted(F.col(text_col)).alias("found")).select("doc", "found.*").where("n > 0")


def _best_of_tasks(counted: DataFrame, items: _Items, weights: np.ndarray, documents: int, length: int, most: int) -> DataFrame:
    """``item``, ``doc`` and ``score``: the best documents of every grid that a task builds."""
    schema = f"item int, doc {counted.schema['doc'].dataType.simpleString()}, score long"

    def best(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.take(pc.sort_indices(table, sort_keys=[("doc", "ascending")], null_placement="at_start")).combine_chunks()
        flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy().astype(np.int64)
        sizes = table.column("terms").combine_chunks().value_lengths().to_numpy()
        column, row, tf = np.repeat(np.arange(len(table)), sizes), flat("terms"), flat("counts")
        damping = 75 + 25 * table.column("n").to_numpy().astype(np.int64) * documents // length
        parts = weights[row] * (1_000_000_000 * tf // (1000 * tf + 12 * damping[column]))
        told = parts > 0
        grid = K2Treap(row[told], column[told], parts[told])
        held = np.bincount(row[told], minlength=len(weights))[items.row]
        use = np.flatnonzero(held)
        group = np.cumsum(np.bincount(items.item, held)).astype(np.int64)[items.item[use]] // PATHS
        for number in np.unique(group):
            own = use[group == number]
            first = items.item[own[0]]
            item, doc, score = grid.best_columns(items.item[own] - first, items.row[own], items.times[own], most)
            docs = table.column("doc").take(pa.array(doc)).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(item + first, pa.int32()), docs, pa.array(score, pa.int64())], names=["item", "doc", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cells = [], 0
        for batch in batches:
            held.append(batch)
            cells += len(batch.column("terms").flatten())
            if cells >= GRID_CELLS:
                yield from best(pa.Table.from_batches(held))
                held, cells = [], 0
        if held:
            yield from best(pa.Table.from_batches(held))

    return counted.mapInArrow(search, schema)


def best_documents(
    docs: DataFrame, items: DataFrame, most: int = MOST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Each item's ``most`` highest-scoring documents: ``item_id``, ``rank``, ``doc_id``, ``score``.

    The two id columns keep their names. Terms are runs of letters, digits and non-ASCII
    characters with A to Z folded. Rare terms weigh more, repeats count less each time, and
    long documents need more of them. Only scores above 0 are listed; equal ones are ordered
    by id, NULL first. NULL and blank texts have no terms. Rows with equal ids are separate
    documents, or items with a list each. No items or documents give no rows.

    Items are searched in blocks of bounded size, so neither the driver nor a task holds all.
    """
    spark, root = docs.sparkSession, work_dir(docs.sparkSession, "lexical-search")
    types = {name: frame.schema[name].dataType.simpleString() for frame, name in ((docs, id_col), (items, item_col))}
    schema = f"`{item_col}` {types[item_col]}, rank int, `{id_col}` {types[id_col]}, score long"
    spark.createDataFrame([], schema).write.parquet(f"{root}/best")
    for number, block in enumerate(_blocks(items, item_col, item_text_col)):
        searched = _Items([text for _, text in block])
        path = f"{root}/terms-{number}"
        _counted(docs, searched.terms, id_col, text_col).write.option("compression", "zstd").parquet(path)
        counted = spark.read.parquet(path)
        documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not documents:
            break
        weights = np.zeros(len(searched.terms), np.int64)
        for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
        best = _best_of_tasks(counted, searched, weights, documents, length, most)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc").asc_nulls_first()))
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"item int, name {types[item_col]}")
        ranked = best.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(names), "item")
        ranked.select(F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score").write.mode("append").parquet(f"{root}/best")
    return spark.read.schema(schema).parquet(f"{root}/best")


def documents_of_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each item of ``benchmark``."""
    return best_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
