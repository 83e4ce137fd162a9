"""Masking, labels and the float maximum on small rows with odd values."""

from __future__ import annotations

import math

from quarry.operators import profiles as ops

ROWS = [
    (1, "tom", 1.5, "a"), (2, None, None, "a"), (3, "", -2.0, "a"), (4, "早餐", float("nan"), "b"),
    (5, " x", 1.0, "b"), (6, "😀bc", None, None), (7, "ann", -0.0, "c"), (8, "bo", 0.0, "c"),
    (9, "cy", float("inf"), "d"), (10, "di", 3.0, "d"),
]
SCHEMA = "id long, name string, score float, team string"


def test_mask(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.id: r.name for r in ops.mask_columns(df, ["name"]).collect()}
    assert got[1] == "t***" and got[2] is None and got[3] == "***" and got[4] == "早***"
    assert got[5] == " ***" and got[6] == "😀***"


def test_labels(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.id: r.label for r in ops.row_labels(df).collect()}
    assert got[1] == "1-tom" and got[2] == "2-null" and got[3] == "3-"


def test_max_float(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.team: r.max_score for r in ops.max_float(df, "team", "score").collect()}
    assert got["a"] == 1.5 and math.isnan(got["b"]) and got[None] is None
    assert got["c"] == 0.0 and got["d"] == float("inf")


def test_sql_functions(spark):
    ops.register_sql_functions(spark)
    spark.createDataFrame(ROWS, SCHEMA).createOrReplaceTempView("people")
    got = {r.id: (r.m, r.l) for r in spark.sql("SELECT id, mask_name(name) AS m, row_label(id, name) AS l FROM people").collect()}
    assert got[1] == ("t***", "1-tom") and got[2] == (None, "2-null") and got[3] == ("***", "3-")
    assert got[6][0] == "😀***"
