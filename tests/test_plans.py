"""Plan shape: built-in expressions only, bounded top-k, filters reaching the scans."""

from __future__ import annotations

import os

import pytest

from quarry.plans import cells, graph, profiles, text, weather


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        weather.top_days_per_month, weather.month_ordered_readings, text.word_count,
        text.word_count_spaces, text.tokenize_corpus, graph.recommend_friends,
        cells.scan_latest, cells.get_versions, cells.filter_rows, profiles.max_float,
    ],
)
def test_no_python_evaluation(spark, sf001, report):
    plan = plan_of(report(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_segmentation_python_is_one_arrow_step(spark, sf001):
    plan = plan_of(text.segment_corpus(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "report", [weather.top_days_per_month, graph.top_friend_suggestions, text.top_terms_per_post, cells.get_versions]
)
def test_top_k_is_limited_before_shuffle(spark, sf001, report):
    assert "WindowGroupLimit" in plan_of(report(spark, sf001))


def test_key_range_reaches_scan(spark, sf001):
    plan = plan_of(cells.scan_range(spark, sf001))
    assert "GreaterThanOrEqual(row_key,rk0-1)" in plan and "LessThan(row_key,rk0-2)" in plan


def test_cell_reads_shuffle_puts_three_times(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = plan_of(cells.scan_latest(spark, sf001))
    finally:
        spark.conf.set(limit, before)
    # three more are those of the delete markers of rows, columns and family versions
    assert plan.count("Exchange hashpartitioning") <= 6


def test_projection_is_pruned(spark, sf001):
    plan = plan_of(weather.daily_max(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_no_cross_joins(spark, sf001):
    for report in (text.tf_idf, graph.pagerank_step, cells.put_cells, graph.recommend_friends):
        plan = plan_of(report(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, report.__name__


def test_paths_exist(sf001):
    assert os.path.isdir(sf001)
