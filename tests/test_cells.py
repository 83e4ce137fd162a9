"""Versioned cell reads and changes against worked examples and SQL statements."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import cells as ops
from quarry.plans import cells as plans

SCHEMA = "seq long, row_key string, family string, qualifier string, ts long, kind string, value string"
# Made-up machine states: every kind of delete marker hides one put or more.
ROWS = [
    (1, "pump-7", "state", "mode", 10, "put", "idle"),
    (2, "pump-7", "state", "load", 10, "put", "55"),
    (3, "pump-7", "state", "load", 30, "put", "72"),
    (4, "pump-7", "state", "load", 50, "put", "90"),
    (5, "pump-7", "state", "load", 50, "del_version", None),
    (6, "valve-2", "state", "load", 20, "put", "8"),
    (7, "valve-2", "state", "mode", 20, "put", "open"),
    (8, "valve-2", "state", "mode", 40, "del_column", None),
    (9, "fan-1", "state", "load", 20, "put", "640"),
    (10, "fan-1", "notes", "text", 20, "put", "noisy"),
    (11, "fan-1", None, None, 25, "del_row", None),
    (12, "fan-1", "state", "load", 60, "put", "700"),
    (13, "door-3", "state", "mode", 70, "put", "shut"),
    (14, "door-3", "state", "mode", 80, "put", "ajar"),
    (15, "door-3", "state", None, 80, "del_family_version", None),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def policy(spark):
    return spark.createDataFrame([("state", 3, False), ("notes", 2, True)], "family string, max_versions int, keep_deleted boolean")


def latest(df):
    return {(r.row_key, r.family, r.qualifier): r.value for r in df.collect()}


def test_latest_fixture(log, policy):
    assert latest(ops.scan_latest(log, policy)) == {
        ("pump-7", "state", "mode"): "idle", ("pump-7", "state", "load"): "72", ("valve-2", "state", "load"): "8",
        ("fan-1", "state", "load"): "700", ("door-3", "state", "mode"): "shut",
    }


def test_filters_fixture(log, policy):
    bounds = [("state", "load", ">=", "60"), ("state", "load", "<=", "75")]
    assert {r.row_key for r in ops.filter_rows(log, policy, bounds).collect()} == {"pump-7", "fan-1", "door-3"}
    typed = ops.filter_rows(log, policy, bounds, keep_missing=False, cast="int")
    assert {r.row_key for r in typed.collect()} == {"pump-7"}


def test_versions_and_history(log, policy):
    at = {(r.qualifier, r.value) for r in ops.get_at_timestamp(log, policy, 10).collect()}
    assert at == {("mode", "idle"), ("load", "55")}
    versions = ops.get_versions(log, policy).where("row_key = 'pump-7' and qualifier = 'load'")
    assert {(r.version, r.value) for r in versions.collect()} == {(1, "72"), (2, "55")}
    assert latest(ops.scan_as_of(log, policy, 22))[("fan-1", "notes", "text")] == "noisy"


def test_range(log, policy):
    assert {r.row_key for r in ops.scan_range(log, policy, "fan-1", "pump-7").collect()} == {"fan-1"}
    both = ops.scan_range(log, policy, "fan-1", "pump-7", include_stop=True)
    assert {r.row_key for r in both.collect()} == {"fan-1", "pump-7"}


def test_delete_latest_then_retention(spark, log, policy):
    changed = ops.delete_latest_version(log, policy, "state", "load", 16)
    keys = spark.createDataFrame([("pump-7",)], "row_key string")
    assert ops.get_column(changed, policy, keys, "state", "load").first().value == "55"
    tight = spark.createDataFrame([("state", 1, False), ("notes", 2, True)], "family string, max_versions int, keep_deleted boolean")
    after = ops.delete_latest_version(ops.compact(log, tight), tight, "state", "load", 16)
    assert ops.get_column(after, tight, keys, "state", "load").first().value is None
    assert ops.scan_raw(log).count() == len(ROWS)


def test_bulk_line_cells(spark):
    lines = spark.createDataFrame([(0, "r1\thttp://example.com/a\tAlpha"), (1, "r2\tonly")], "line_id long, line string")
    cells = {(r.qualifier, r.value) for r in ops.rows_to_cells(lines).collect()}
    assert cells == {("url", "http://example.com/a"), ("name", "Alpha")}
    assert [r.fields for r in ops.rejected_load_lines(lines).collect()] == [2]


SQL_NAMES = [
    "scan_latest", "get_versions", "get_at_timestamp", "scan_as_of", "scan_range", "scan_raw",
    "get_rows", "get_column", "filter_by_column", "filter_rows", "cells_to_rows",
    "filtered_wide_rows", "key_slice", "delete_rows", "delete_columns", "delete_family_version",
    "delete_latest_version", "put_cells",
]


@pytest.mark.parametrize("name", SQL_NAMES)
def test_cell_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    got = rows_of(getattr(plans, name)(spark, folder))
    want = sql_rows(duck(folder), getattr(plans, f"{name.upper()}_SQL"))
    assert_same(got, want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_compaction_keeps_reads(spark, data_root, which):
    folder = os.path.join(data_root, which)
    log = plans._log(spark, folder)
    policy = plans._policy(spark, folder)
    compacted = ops.compact(log, policy)
    assert rows_of(ops.scan_latest(compacted, policy)) == rows_of(ops.scan_latest(log, policy))
    assert rows_of(ops.get_versions(compacted, policy)) == rows_of(ops.get_versions(log, policy))
    assert compacted.count() < ops.scan_raw(log).count()


def test_compaction_moves_the_log_once(log, policy, capsys):
    ops.compact(log, policy).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert "(seq#" not in "".join(x for x in plan.splitlines() if "Join" in x)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_audit_agrees_with_reads(spark, data_root, which):
    folder = os.path.join(data_root, which)
    log, policy = plans._log(spark, folder), plans._policy(spark, folder)
    audit = ops.audit_puts(log, policy).cache()
    statuses = {r.status for r in audit.select("status").distinct().collect()}
    assert statuses <= {
        "newest", "retained", "beyond_limit", "superseded", "unknown_family", "hidden_by_del_row",
        "hidden_by_del_column", "hidden_by_del_version", "hidden_by_del_family_version",
    }
    assert audit.count() == ops.scan_raw(log).where("kind = 'put'").count()
    newest = audit.where("status = 'newest'").select("row_key", "family", "qualifier", "ts")
    assert rows_of(newest) == rows_of(ops.scan_latest(log, policy).select("row_key", "family", "qualifier", "ts"))
    kept = audit.where("status in ('newest', 'retained')").select("row_key", "family", "qualifier", "ts", "version")
    assert rows_of(kept) == rows_of(ops.get_versions(log, policy).select("row_key", "family", "qualifier", "ts", "version"))
    compacted_puts = {r.seq for r in ops.compact(log, policy).where("kind = 'put'").collect()}
    keep_deleted = {r.family for r in policy.where("keep_deleted").collect()}
    expected = {
        r.seq for r in audit.collect()
        if r.status in ("newest", "retained") or (r.status.startswith("hidden_by_") and r.family in keep_deleted)
    }
    assert compacted_puts == expected


def test_audit_fixture(log, policy):
    got = {r.seq: r.status for r in ops.audit_puts(log, policy).collect()}
    assert got == {
        1: "newest", 2: "retained", 3: "newest", 4: "hidden_by_del_version", 6: "newest", 7: "hidden_by_del_column",
        9: "hidden_by_del_row", 10: "hidden_by_del_row", 12: "newest", 13: "newest", 14: "hidden_by_del_family_version",
    }
