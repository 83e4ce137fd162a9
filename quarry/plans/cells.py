"""Reports over the versioned cell table: ``cell_log``, ``family_policy`` and ``load_lines``.

Each report applies one read or one change to the whole log. The parameters of the
reports (times, keys, columns) are stated once below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import key_slice as slice_of
from quarry.functions.strings import plus_one
from quarry.operators import cells as ops
from quarry.session import work_dir
from quarry.sources import read_table

# Report parameters: epoch-millisecond times and the columns the reports address.
AS_OF_TS = 1704067200000  # 2024-01-01T00:00:00Z, time of historical reads and deletes
LOAD_TS = 1735689600000  # 2025-01-01T00:00:00Z, version of loaded and updated cells
BULK_IMPORT_TS = 1700000000000  # version shared by one bulk import of the log
HOT_ROW = "rk-0"
RANGE_START, RANGE_STOP = "rk0-1", "rk0-2"
AGE = ("cf1", "age")
WIDE_COLUMNS = [
    ("cf1", "age"), ("cf1", "sex"), ("cf1", "city"),
    ("cf3", "note"), ("cf3", "tag"), ("f1", "url"), ("f1", "name"),
]


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_log").select(*ops.LOG_COLUMNS)


def _policy(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "family_policy")


def _load_keys(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "load_lines")
    return lines.select(F.substring_index("line", "\t", 1).alias("row_key")).distinct()


def scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest visible version of every column."""
    return ops.scan_latest(_log(spark, folder), _policy(spark, folder))


def scan_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The unresolved log, exact repeats once."""
    return ops.scan_raw(_log(spark, folder))


def get_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every retained version of every column, newest first."""
    return ops.get_versions(_log(spark, folder), _policy(spark, folder))


def get_at_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Retained cells written at the bulk import's version."""
    return ops.get_at_timestamp(_log(spark, folder), _policy(spark, folder), BULK_IMPORT_TS)


def scan_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The table as it read at the start of 2024."""
    return ops.scan_as_of(_log(spark, folder), _policy(spark, folder), AS_OF_TS)


def scan_range(spark: SparkSession, folder: str) -> DataFrame:
    """Newest cells of the rows with keys in ``[rk0-1, rk0-2)``."""
    return ops.scan_range(_log(spark, folder), _policy(spark, folder), RANGE_START, RANGE_STOP)


def get_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows for the row keys named by the load lines."""
    return ops.get_rows(_log(spark, folder), _policy(spark, folder), _load_keys(spark, folder))


def get_column(spark: SparkSession, folder: str) -> DataFrame:
    """``cf1:age`` for the row keys named by the load lines."""
    return ops.get_column(_log(spark, folder), _policy(spark, folder), _load_keys(spark, folder), *AGE)


def filter_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose newest ``cf1:age`` is at least ``'10'`` as bytes (rows without it pass)."""
    return ops.filter_by_column(_log(spark, folder), _policy(spark, folder), *AGE, ">=", "10")


def filter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose newest ``cf1:age`` lies between ``'10'`` and ``'30'`` as bytes."""
    return ops.filter_rows(
        _log(spark, folder), _policy(spark, folder), [(*AGE, ">=", "10"), (*AGE, "<=", "30")]
    )


def cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One wide record per row key over the seven known columns."""
    return ops.cells_to_rows(scan_latest(spark, folder), WIDE_COLUMNS)


def filtered_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Wide records of the rows whose newest ``cf1:age`` lies between ``'10'`` and ``'30'``."""
    return ops.cells_to_rows(filter_rows(spark, folder), WIDE_COLUMNS)


def key_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Four bytes of each distinct row key from offset 2."""
    keys = _log(spark, folder).select("row_key").distinct()
    return keys.select("row_key", slice_of("row_key", 2, 4).alias("slice"))


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """``f1:url`` and ``f1:name`` cells of every accepted load line."""
    return ops.rows_to_cells(read_table(spark, folder, "load_lines"))


def rejected_load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load lines without a row key, url and name."""
    return ops.rejected_load_lines(read_table(spark, folder, "load_lines"))


# ---------------------------------------------------------------- changes


def put_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored numeric age gets a new version one higher; then read the table."""
    log, policy = _log(spark, folder), _policy(spark, folder)
    seq = ops.next_seq(log)
    ages = ops.scan_latest(log, policy).where(
        (F.col("family") == AGE[0]) & (F.col("qualifier") == AGE[1]) & F.col("value").rlike(r"\A[0-9]+\z")
    )
    puts = ages.select(
        ops.fresh_seq(seq).alias("seq"), "row_key", "family", "qualifier",
        F.lit(LOAD_TS).cast("long").alias("ts"),
        plus_one(F.col("value")).alias("value"),
    )
    return ops.scan_latest(ops.put_cells(log, puts), policy)


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delete row ``rk-0`` up to the start of 2024; then read the table."""
    log, policy = _log(spark, folder), _policy(spark, folder)
    keys = spark.range(1).select(F.lit(HOT_ROW).alias("row_key"))
    return ops.scan_latest(ops.delete_rows(log, keys, AS_OF_TS, ops.next_seq(log)), policy)


def delete_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Delete ``cf1:age`` up to the start of 2024 in every row; then read the table."""
    log, policy = _log(spark, folder), _policy(spark, folder)
    keys = log.select("row_key").distinct()
    changed = ops.delete_columns(log, keys, *AGE, AS_OF_TS, ops.next_seq(log))
    return ops.scan_latest(changed, policy)


def delete_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the newest ``cf1:age`` of every row; the age each such row shows afterwards."""
    log, policy = _log(spark, folder), _policy(spark, folder)
    is_age = (F.col("family") == AGE[0]) & (F.col("qualifier") == AGE[1])
    before = ops.scan_latest(log, policy).where(is_age).select("row_key")
    changed = ops.delete_latest_version(log, policy, *AGE, ops.next_seq(log))
    after = ops.scan_latest(changed, policy).where(is_age).select("row_key", "ts", "value")
    return before.join(after, "row_key", "left")


def delete_family_version(spark: SparkSession, folder: str) -> DataFrame:
    """Delete each row's ``cf3`` cells at its newest ``cf3`` version; then read the table."""
    log, policy = _log(spark, folder), _policy(spark, folder)
    changed = ops.delete_family_version(log, policy, "cf3", ops.next_seq(log))
    return ops.scan_latest(changed, policy)


def alter_families(spark: SparkSession, folder: str) -> DataFrame:
    """Drop ``cf3`` with its cells and add an empty ``cf4``; then read the table.

    The new policy and the new log are written to a new location and read back, so
    readers of the old location are not disturbed.
    """
    log, policy = _log(spark, folder), _policy(spark, folder)
    cells, new_policy = ops.alter_families(log, policy, drop=["cf3"], add={"cf4": (1, False)})
    target = work_dir(spark, "cells-altered")
    new_policy.write.mode("errorifexists").parquet(f"{target}/family_policy")
    cells.write.mode("errorifexists").parquet(f"{target}/cell_log")
    return ops.scan_latest(
        spark.read.parquet(f"{target}/cell_log"), spark.read.parquet(f"{target}/family_policy")
    )


def cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct put of the log with what reads make of it (newest, retained,
    beyond the version limit, hidden and by which delete, superseded, unknown family)."""
    return ops.audit_puts(_log(spark, folder), _policy(spark, folder))


def retain_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The log without writes no read can see: version limits applied, deleted cells purged."""
    return ops.compact(_log(spark, folder), _policy(spark, folder))


# ---------------------------------------------------------------- SQL checks


def _resolved_sql(extra_rows: str = "", as_of: int | None = None) -> str:
    """Retained puts with ``version`` under the resolution rules, as a DuckDB query."""
    extra = f"UNION ALL {extra_rows}" if extra_rows else ""
    gate = "" if as_of is None else f"AND (NOT p.keep_deleted OR m.ts <= {as_of})"
    return f"""
WITH log AS (SELECT DISTINCT * FROM (SELECT seq, row_key, family, qualifier, ts, kind, value FROM cell_log {extra})),
puts AS (
  SELECT row_key, family, qualifier, ts, seq, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY seq DESC) AS w
    FROM log WHERE kind = 'put') WHERE w = 1),
pp AS (SELECT p.*, f.max_versions, f.keep_deleted FROM puts p JOIN family_policy f ON p.family = f.family),
vis AS (
  SELECT * FROM pp p
  WHERE NOT EXISTS (SELECT 1 FROM log m WHERE m.kind = 'del_row' AND m.row_key = p.row_key
                    AND m.ts >= p.ts {gate})
    AND NOT EXISTS (SELECT 1 FROM log m WHERE m.kind = 'del_column' AND m.row_key = p.row_key
                    AND m.family = p.family AND m.qualifier = p.qualifier AND m.ts >= p.ts {gate})
    AND NOT EXISTS (SELECT 1 FROM log m WHERE m.kind = 'del_version' AND m.row_key = p.row_key
                    AND m.family = p.family AND m.qualifier = p.qualifier AND m.ts = p.ts {gate})
    AND NOT EXISTS (SELECT 1 FROM log m WHERE m.kind = 'del_family_version' AND m.row_key = p.row_key
                    AND m.family = p.family AND m.ts = p.ts {gate})
)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS version FROM vis
) WHERE version <= max_versions
"""


def _latest_sql(extra_rows: str = "") -> str:
    return f"""
SELECT row_key, family, qualifier, ts, value FROM ({_resolved_sql(extra_rows)}) WHERE version = 1
"""


SCAN_LATEST_SQL = _latest_sql()

GET_VERSIONS_SQL = f"SELECT row_key, family, qualifier, ts, value, version FROM ({_resolved_sql()})"

GET_AT_TIMESTAMP_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({_resolved_sql()}) WHERE ts = {BULK_IMPORT_TS}
"""

SCAN_AS_OF_SQL = f"""
SELECT row_key, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS k
  FROM ({_resolved_sql(as_of=AS_OF_TS)}) WHERE ts <= {AS_OF_TS}
) WHERE k = 1
"""

SCAN_RANGE_SQL = f"""
SELECT * FROM ({SCAN_LATEST_SQL}) WHERE row_key >= '{RANGE_START}' AND row_key < '{RANGE_STOP}'
"""

SCAN_RAW_SQL = "SELECT DISTINCT seq, row_key, family, qualifier, ts, kind, value FROM cell_log"

_LOAD_KEYS_SQL = "SELECT DISTINCT split_part(line, chr(9), 1) AS row_key FROM load_lines"

GET_ROWS_SQL = f"SELECT * FROM ({SCAN_LATEST_SQL}) WHERE row_key IN ({_LOAD_KEYS_SQL})"

GET_COLUMN_SQL = f"""
SELECT k.row_key, l.value FROM ({_LOAD_KEYS_SQL}) k
LEFT JOIN (SELECT * FROM ({SCAN_LATEST_SQL}) WHERE family = 'cf1' AND qualifier = 'age') l
  ON k.row_key = l.row_key
"""

_AGE_SQL = f"""
SELECT row_key, value AS age, true AS has_age FROM ({SCAN_LATEST_SQL}) WHERE family = 'cf1' AND qualifier = 'age'
"""

FILTER_BY_COLUMN_SQL = f"""
SELECT l.* FROM ({SCAN_LATEST_SQL}) l LEFT JOIN ({_AGE_SQL}) a ON l.row_key = a.row_key
WHERE a.has_age IS NULL OR coalesce(a.age >= '10', false)
"""

FILTER_ROWS_SQL = f"""
SELECT l.* FROM ({SCAN_LATEST_SQL}) l LEFT JOIN ({_AGE_SQL}) a ON l.row_key = a.row_key
WHERE a.has_age IS NULL OR coalesce(a.age >= '10' AND a.age <= '30', false)
"""


def _wide_sql(source: str) -> str:
    picks = ", ".join(
        f"max(CASE WHEN family = '{f}' AND qualifier = '{q}' THEN value END) AS {f}_{q}" for f, q in WIDE_COLUMNS
    )
    wanted = " OR ".join(f"(family = '{f}' AND qualifier = '{q}')" for f, q in WIDE_COLUMNS)
    return f"SELECT row_key, {picks} FROM ({source}) WHERE {wanted} GROUP BY row_key"


CELLS_TO_ROWS_SQL = _wide_sql(SCAN_LATEST_SQL)

FILTERED_WIDE_ROWS_SQL = _wide_sql(FILTER_ROWS_SQL)

KEY_SLICE_SQL = "SELECT DISTINCT row_key, substr(row_key, 3, 4) AS slice FROM cell_log"

_NEXT_SEQ = "(SELECT max(seq) + 1 FROM cell_log)"

DELETE_ROWS_SQL = _latest_sql(
    f"SELECT {_NEXT_SEQ}, '{HOT_ROW}', NULL, NULL, {AS_OF_TS}, 'del_row', NULL"
)

DELETE_COLUMNS_SQL = _latest_sql(
    f"SELECT DISTINCT {_NEXT_SEQ}, row_key, 'cf1', 'age', {AS_OF_TS}, 'del_column', NULL FROM cell_log"
)

DELETE_FAMILY_VERSION_SQL = _latest_sql(
    f"""SELECT {_NEXT_SEQ}, row_key, family, NULL, max(ts), 'del_family_version', NULL
        FROM ({SCAN_LATEST_SQL}) WHERE family = 'cf3' GROUP BY row_key, family"""
)

DELETE_LATEST_VERSION_SQL = f"""
SELECT b.row_key, a.ts, a.value
FROM (SELECT row_key FROM ({SCAN_LATEST_SQL}) WHERE family = 'cf1' AND qualifier = 'age') b
LEFT JOIN (SELECT * FROM ({_latest_sql(
    f"SELECT {_NEXT_SEQ}, row_key, family, qualifier, ts, 'del_version', NULL "
    f"FROM ({SCAN_LATEST_SQL}) WHERE family = 'cf1' AND qualifier = 'age'"
)}) WHERE family = 'cf1' AND qualifier = 'age') a ON a.row_key = b.row_key
"""

PUT_CELLS_SQL = _latest_sql(
    f"""SELECT {_NEXT_SEQ}, row_key, family, qualifier, {LOAD_TS}, 'put',
               left(head, greatest(length(head) - 1, 0)) || (coalesce(try_cast(right(head, 1) AS INT), 0) + 1) || repeat('0', nines)
        FROM (SELECT *, rtrim(digits, '9') AS head, length(digits) - length(rtrim(digits, '9')) AS nines
              FROM (SELECT *, CASE WHEN ltrim(value, '0') = '' THEN '0' ELSE ltrim(value, '0') END AS digits
                    FROM ({SCAN_LATEST_SQL})
                    WHERE family = 'cf1' AND qualifier = 'age' AND regexp_full_match(value, '[0-9]+')))"""
)
