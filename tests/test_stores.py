"""Stored tables: failed reads, versions, repeated batches; changes that must not lose data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.functions.strings import plus_one
from quarry.operators import cells as ops
from quarry.operators import pagerank as pr
from quarry.plans import jobs
from quarry.session import work_dir
from quarry.sources import text as io

CELLS = "seq long, row_key string, family string, qualifier string, ts long, kind string, value string"
POLICY = "family string, max_versions int, keep_deleted boolean"


def cells(spark, *rows):
    return spark.createDataFrame(list(rows), CELLS)


def test_plus_one_has_no_length_limit(spark):
    values = ["0", "9", "007", "000", "1299", "9" * 38, "1" * 40, "5" + "9" * 60]
    found = spark.createDataFrame([(x,) for x in values], "v string").select("v", plus_one(F.col("v"))).collect()
    assert {r[0]: r[1] for r in found} == {x: str(int(x) + 1) for x in values}


def _spoil(folder: str) -> None:
    """Replace the Parquet files of a folder the test made by text."""
    folder = folder.removeprefix("file:")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            with open(os.path.join(folder, name), "w") as out:
                out.write("not a table")
        elif name.endswith(".crc"):
            os.remove(os.path.join(folder, name))


def test_new_family_starts_empty(spark):
    log = cells(spark, (1, "a", "cf4", "old", 5, "put", "x"), (2, "a", "cf1", "age", 5, "put", "7"))
    policy = spark.createDataFrame([("cf1", 3, False)], POLICY)
    changed, families = ops.alter_families(log, policy, add={"cf4": (1, False), "cf1": (2, False)})
    assert [r.family for r in ops.scan_latest(changed, families).collect()] == ["cf1"]


def test_rank_state_keeps_carriage_returns(spark):
    source, state = work_dir(spark, "links"), work_dir(spark, "ranks")
    io.write_lines(spark.createDataFrame([("A\tB\r",), ("B\r\tA\tC",), ("C\tA",)], "value string").coalesce(1), source)
    jobs.pagerank_job(spark, source, state, stop_after=2)
    # a later round that was cut off has state files but no progress line
    io.write_compressed(spark.createDataFrame([("A\t9.0\tB",)], "value string"), f"{state}/text/round=0003-cut", "bzip2")
    number, _ = jobs.last_saved_round(spark, state)
    assert number == 2
    assert {r.id for r in jobs.pagerank_resume(spark, state).ranks.collect()} == {"A", "B\r", "C"}


def test_links_are_read_once_for_all_rounds(spark):
    reads = []
    for rounds in (1, 3):
        read = spark.sparkContext.accumulator(0)

        @F.udf("string")
        def counted(line, read=read):
            read.add(1)
            return line

        lines = spark.createDataFrame([("A\tB",), ("B\tA\tC",), ("C\tA",)], "value string").select(counted("value").alias("value"))
        graph = pr.build_graph(lines, "value")
        jobs._run_rounds(spark, graph, pr.initial_ranks(graph), work_dir(spark, "ranks"), 0, 0.001, 100, rounds)
        reads.append(read.value)
    assert reads[0] == reads[1] > 0
