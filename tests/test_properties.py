"""Properties over generated inputs: order and partitioning do not change results."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from quarry.operators import cells as cell_ops
from quarry.operators import friends as fof
from quarry.operators import text as text_ops

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

handles = st.sampled_from(["a", "b", "c", "d", "e", "B", "x_1", ""])
friend_line = st.lists(handles, min_size=0, max_size=6).map(" ".join)


@SETTINGS
@given(st.lists(friend_line, min_size=1, max_size=12), st.integers(1, 5))
def test_suggestions_never_direct_and_order_free(spark, lines, parts):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    edges = fof.friend_edges(df)
    recs = fof.recommend_friends(edges, edges_per_task=2)
    direct = {(min(r.src, r.dst), max(r.src, r.dst)) for r in edges.collect()}
    got = rows_of(recs)
    assert not {(a, b) for a, b, _ in got} & direct
    shuffled = spark.createDataFrame([(x,) for x in reversed(lines)], "line string").repartition(parts)
    assert rows_of(fof.recommend_friends(fof.friend_edges(shuffled), edges_per_task=10_000)) == got


words = st.sampled_from(["tea", "Tea", "milk", "今天早餐", "豆浆", "x1", "!!", "  "])
post = st.tuples(st.sampled_from(["1", "2", "a_1", ""]), st.lists(words, max_size=5).map(" ".join)).map(
    lambda t: f"{t[0]}\t{t[1]}"
)


@SETTINGS
@given(st.lists(post, min_size=1, max_size=10), st.integers(1, 4))
def test_document_frequency_bounds(spark, lines, parts):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(parts)
    docs = text_ops.load_documents(df)
    n = text_ops.corpus_size(docs).first()[0]
    dictionary = spark.createDataFrame([("今天",), ("早餐",), ("豆浆",)], "term string")
    tf = text_ops.term_frequency(text_ops.corpus_terms(docs, dictionary))
    for r in text_ops.document_frequency(tf).collect():
        assert 1 <= r.df <= n


kinds = st.sampled_from(["put", "put", "put", "del_row", "del_column", "del_version", "del_family_version"])
cell = st.tuples(
    st.sampled_from(["r1", "r2", "r3"]), st.sampled_from(["cf1", "cf3", "cf9"]), st.sampled_from(["age", "tag"]),
    st.integers(1, 6), kinds, st.sampled_from(["1", "22", "x"]),
)


@SETTINGS
@given(st.lists(cell, min_size=1, max_size=25))
def test_compaction_keeps_newest_reads(spark, writes):
    rows = []
    for seq, (row, fam, qual, ts, kind, value) in enumerate(writes):
        if kind == "del_row":
            fam = qual = value = None
        elif kind == "del_family_version":
            qual = value = None
        elif kind != "put":
            value = None
        rows.append((seq, row, fam, qual, ts, kind, value))
    log = spark.createDataFrame(rows, "seq long, row_key string, family string, qualifier string, ts long, kind string, value string")
    policy = spark.createDataFrame([("cf1", 2, False), ("cf3", 1, True)], "family string, max_versions int, keep_deleted boolean")
    compacted = cell_ops.compact(log, policy)
    assert rows_of(cell_ops.scan_latest(compacted, policy)) == rows_of(cell_ops.scan_latest(log, policy))
    assert rows_of(cell_ops.get_versions(compacted, policy)) == rows_of(cell_ops.get_versions(log, policy))
