"""Reports over the tables with nulls, repeated rows and repeated keys agree with SQL."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from quarry.plans import cells, graph, profiles, text, weather

CASES = [
    (weather, "top_days_per_month"), (weather, "rejected_lines"), (weather, "month_ordered_readings"),
    (text, "word_count"), (text, "word_count_spaces"), (text, "load_documents"), (text, "rejected_posts"),
    (graph, "recommend_friends"), (graph, "top_friend_suggestions"), (graph, "load_adjacency"),
    (cells, "scan_latest"), (cells, "get_versions"), (cells, "scan_as_of"), (cells, "filter_rows"),
    (cells, "filter_by_column"), (cells, "cells_to_rows"), (cells, "delete_latest_version"), (cells, "put_cells"),
    (profiles, "max_float"), (profiles, "mask_columns"), (profiles, "row_label"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_against_sql(spark, data_root, module, name):
    folder = os.path.join(data_root, "odd")
    assert_same(rows_of(getattr(module, name)(spark, folder), 5), sql_rows(duck(folder), getattr(module, f"{name.upper()}_SQL"), 5))
