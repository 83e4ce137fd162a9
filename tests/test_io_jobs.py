"""Text sources and sinks, multi-stage jobs and restartable streams on small inputs."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from quarry.operators import pagerank as pr
from quarry.plans import jobs
from quarry.session import work_dir
from quarry.sources import text as io

LINES = ["a b", "", "tab\there\tthere", "trail\r", "  spaced  ", "é 😀", "a b"]


def lines_df(spark, lines, col="value"):
    return spark.createDataFrame([(x,) for x in lines], f"{col} string")


@pytest.mark.parametrize("codec", ["bzip2", "gzip", "lz4", "snappy", "deflate"])
def test_codecs_round_trip(spark, codec):
    target = work_dir(spark, f"codec-{codec}")
    io.write_compressed(lines_df(spark, LINES), target, codec)
    back = Counter(r.value for r in io.read_compressed(spark, target).collect())
    assert back == Counter(x.rstrip("\r") for x in LINES)


def test_recompress_and_append(spark):
    plain = work_dir(spark, "plain")
    io.write_lines(lines_df(spark, LINES[:3]), plain)
    io.append_lines(lines_df(spark, LINES[3:]), plain)
    packed = io.recompress(spark, plain, work_dir(spark, "packed"), "bzip2")
    assert Counter(r.value for r in packed.collect()) == Counter(x.rstrip("\r") for x in LINES)
    listing = io.file_inventory(spark, plain).collect()
    assert all(r.length > 0 and not r.file_name.startswith("_") for r in listing)
    assert sum(r.length for r in listing) == sum(len(x.encode()) + 1 for x in LINES)


def test_key_value_and_excluding(spark):
    target = work_dir(spark, "kv")
    io.write_lines(lines_df(spark, LINES), target)
    kv = {(r.key, r.value) for r in io.read_key_value(spark, target).collect()}
    assert ("tab", "here\tthere") in kv and ("a b", "") in kv
    names = {r.file for r in io.read_lines_with_file(spark, target).collect()}
    skipped = sorted(names)[0]
    kept = {r.file for r in io.read_excluding(spark, target, skipped).collect()}
    assert skipped not in kept and kept <= names


def test_word_count_job_replaces_output(spark):
    source, out = work_dir(spark, "wc-in"), work_dir(spark, "wc-out")
    io.write_lines(lines_df(spark, LINES), source)
    io.write_lines(lines_df(spark, ["stale\t9"]), out)
    got = {r.word: r["count"] for r in jobs.word_count_job(spark, source, out).collect()}
    assert got == {"a": 2, "b": 2, "tab": 1, "here": 1, "there": 1, "trail": 1, "spaced": 1, "é": 1, "😀": 1}


def test_hottest_days_job_routes(spark):
    source = work_dir(spark, "hot-in")
    io.write_lines(lines_df(spark, ["2011-03-04 06:30:00\t12c", "2011-03-09 15:45:10\t19c", "bad line", "2012-3-01 x"]), source)
    out, rejects = work_dir(spark, "hot-out"), work_dir(spark, "hot-rej")
    result = {(r.label, r.route) for r in jobs.hottest_days_job(spark, source, out, rejects).collect()}
    assert result == {("2011-3-9", 1), ("2011-3-4", 1)}
    assert {r.value for r in spark.read.text(f"{out}/route=1").collect()} == {"2011-3-9\t19", "2011-3-4\t12"}
    assert spark.read.text(rejects).count() == 2


def test_friend_job_compressed(spark):
    source = work_dir(spark, "fof-in")
    io.write_compressed(lines_df(spark, ["ana ben cleo", "ben ana dov"]), source, "gzip")
    io.append_lines(lines_df(spark, ["cleo ana dov eli", "dov ben cleo", "eli cleo"]), source, "bzip2")
    out = work_dir(spark, "fof-out")
    got = {(r.pair, r.mutual) for r in jobs.friend_recommendation_job(spark, source, out).collect()}
    assert got == {("ana_dov", 2), ("ana_eli", 1), ("ben_cleo", 2), ("dov_eli", 1)}
    assert {r.value for r in spark.read.text(out).collect()} == {"ana_dov\t2", "ana_eli\t1", "ben_cleo\t2", "dov_eli\t1"}
    assert all(p.endswith(".bz2") for p in os.listdir(out.replace("file:", "")) if p.startswith("part-"))


def test_pagerank_resume_equals_uninterrupted(spark, data_root):
    links = spark.read.parquet(os.path.join(data_root, "sf0.001", "link_lines.parquet")).select(F.col("line").alias("value"))
    source = work_dir(spark, "links")
    io.write_lines(links, source)
    whole = jobs.pagerank_job(spark, source, work_dir(spark, "pr-whole"))
    state = work_dir(spark, "pr-stopped")
    first = jobs.pagerank_job(spark, source, state, stop_after=3)
    assert first.rounds == 3 and not first.converged
    resumed = jobs.pagerank_resume(spark, state)
    assert resumed.rounds == whole.rounds
    a = {r.id: r.rank for r in whole.ranks.collect()}
    b = {r.id: r.rank for r in resumed.ranks.collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-12) for k in a)
    with pytest.raises(RuntimeError):
        jobs.pagerank_job(spark, source, work_dir(spark, "pr-capped"), max_rounds=2)


def test_tfidf_stages_restart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{folder}/post_lines.parquet").select("line_id", "line")
    dictionary = spark.read.parquet(f"{folder}/seg_terms.parquet")
    stages = work_dir(spark, "tfidf")
    full = rows_of(jobs.tfidf_job(spark, lines, dictionary, stages), 9)
    again = rows_of(jobs.tfidf_scoring_from_saved(spark, stages, work_dir(spark, "vectors")), 9)
    assert full == again
    assert spark.read.text(f"{stages}/vectors").count() == len({k[0] for k in full})


def _installments(spark, table, order, start):
    source = work_dir(spark, "source")
    middle = table.agg(F.percentile(order, 0.5)).first()[0]
    for part in (table.where(F.col(order) <= middle), table.where(F.col(order) > middle)):
        part.repartitionByRange(3, order).write.mode("append").parquet(source)
        query = start(source)
        query.processAllAvailable()
        query.stop()
