"""Word counts, post parsing, segmentation and TF-IDF against plain-Python rules."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

import text_oracle as oracle
from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import text as ops
from quarry.plans import text as plans
from quarry.sources import read_table


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_word_count_fixture(spark):
    lines = ["a b a", " a  b  ", "A\tb,", "", "  "]
    got = {r.word: r["count"] for r in ops.word_count(lines_df(spark, lines)).collect()}
    assert got == {"a": 3, "b": 2, "A": 1, "b,": 1}


def test_word_count_spaces_fixture(spark):
    lines = ["a b a", " a  b  ", "A\tb,", "", "  "]
    got = {r.word: r["count"] for r in ops.word_count_spaces(lines_df(spark, lines)).collect()}
    assert got == {"a": 3, "b": 2, "": 3, "A\tb,": 1}


def test_tf_idf_fixture(spark):
    lines = ["1\ttea tea milk", "2\ttea rice", "3\ttea milk", "4\tegg egg", "5\t!!!", "6"]
    docs = ops.load_documents(lines_df(spark, lines))
    n = ops.corpus_size(docs).first()[0]
    assert n == 5
    dictionary = spark.createDataFrame([("今天",)], "term string")
    tf = ops.term_frequency(ops.corpus_terms(docs, dictionary))
    dfreq = ops.document_frequency(tf)
    floor = {(r.doc_id, r.term): round(r.weight, 5) for r in ops.tf_idf(tf, dfreq, n).collect()}
    real = {(r.doc_id, r.term): round(r.weight, 5) for r in ops.tf_idf(tf, dfreq, n, "real").collect()}
    assert floor[("1", "milk")] == 0.69315 and floor[("1", "tea")] == 0
    assert floor[("4", "egg")] == 3.21888 and floor[("2", "rice")] == 1.60944
    assert real[("1", "tea")] == 1.02165 and real[("2", "tea")] == 0.51083
    assert len(floor) == 7


def test_segmentation_fixture(spark):
    docs = spark.createDataFrame([(1, "a_1", "今天早餐用豆浆机")], "line_id bigint, doc_id string, text string")
    dictionary = spark.createDataFrame([(t,) for t in ["今天", "早餐", "豆浆", "豆浆机"]], "term string")
    got = [r.term for r in ops.segment_corpus(docs, dictionary).orderBy("pos").collect()]
    assert got == ["今天", "早餐", "用", "豆浆机"]


def test_weight_display(spark):
    df = spark.createDataFrame([(1234.567891,), (0.0,), (0.015625,)], "weight double")
    got = [r.weight_text for r in ops.with_weight_text(df).collect()]
    assert got == ["1,234.56789", "0", "0.01562"]
    assert [oracle.display(x) for x in (1234.567891, 0.0, 0.015625)] == got


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_tf_idf_matches_rules(spark, data_root, which):
    folder = os.path.join(data_root, which)
    lines = [(r.line_id, r.line) for r in read_table(spark, folder, "post_lines").collect()]
    dictionary = [r.term for r in read_table(spark, folder, "seg_terms").collect()]
    n, expected = oracle.weights(lines, dictionary)
    got = plans.tf_idf(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        tf, dfreq, w = expected[(r.doc_id, r.term)]
        assert (r.tf, r.df) == (tf, dfreq)
        assert math.isclose(r.weight, w, rel_tol=1e-12, abs_tol=1e-12)
    vectors = {r.doc_id: r.vector for r in plans.term_vectors(spark, folder).collect()}
    assert vectors == oracle.vectors(expected)


def test_segment_corpus_law(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    seg = plans.segment_corpus(spark, folder)
    docs = {r.line_id: r.text for r in plans.load_documents(spark, folder).collect()}
    joined = {}
    for r in seg.orderBy("line_id", "pos").collect():
        joined.setdefault(r.line_id, []).append(r.term)
    for line_id, terms in joined.items():
        assert "".join(terms) == "".join(oracle.RUN.findall(docs[line_id].lower()))


@pytest.mark.parametrize(
    "name",
    ["word_count", "word_count_spaces", "load_documents", "rejected_posts", "corpus_size"],
)
def test_sql_statements(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    got = rows_of(getattr(plans, name)(spark, folder))
    want = sql_rows(duck(folder), getattr(plans, f"{name.upper()}_SQL"))
    assert_same(got, want)


def test_approximate_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = {r.term: r.df for r in plans.document_frequency(spark, folder).collect()}
    approx = {r.term: r.df_estimate for r in plans.approx_document_frequency(spark, folder).collect()}
    assert set(approx) == set(exact)
    worst = max(abs(approx[t] - exact[t]) / exact[t] for t in exact)
    assert worst <= 0.05
    estimate = plans.approx_distinct_terms(spark, folder).first()[0]
    assert abs(estimate - len(exact)) / len(exact) <= 0.02
