"""Reports over the scored ``profiles`` table (``id, name, score, team``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import profiles as ops
from quarry.session import work_dir
from quarry.sources import read_table, scan_table
from quarry.sources.text import write_lines


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profiles")


def scan_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The whole scored table, every column unchanged, read by parallel file splits."""
    _profiles(spark, folder).createOrReplaceTempView("profiles")
    return scan_table(spark, "profiles")


def mask_columns(spark: SparkSession, folder: str) -> DataFrame:
    """``id, name`` with names masked to their first character and ``***``."""
    return ops.mask_columns(_profiles(spark, folder).select("id", "name"), ["name"])


def masked_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a masked copy of the table as a new Parquet table and read it back."""
    target = work_dir(spark, "profiles-masked")
    ops.mask_columns(_profiles(spark, folder), ["name"]).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("id", "name", "score", "team")


def row_label(spark: SparkSession, folder: str) -> DataFrame:
    """``id, label`` with label ``id-name`` (NULL names print as ``null``)."""
    return ops.row_labels(_profiles(spark, folder))


def max_float(spark: SparkSession, folder: str) -> DataFrame:
    """Largest float score per team, NULL team being one group."""
    return ops.max_float(_profiles(spark, folder), "team", "score")


def profile_labels_job(spark: SparkSession, profiles: DataFrame, output: str) -> DataFrame:
    """Write one ``id-name`` line per profile to ``output``; returns ``id, label``.

    ``profiles`` is typically :func:`quarry.sources.scan_table` over a JDBC URL, split
    into parallel slices of ``id``.
    """
    labels = ops.row_labels(profiles)
    write_lines(labels.select("label"), output)
    return labels


def profile_scan_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The label job over a parallel scan of the scored table; lines go to a new folder."""
    return profile_labels_job(spark, scan_profiles(spark, folder), work_dir(spark, "profile-labels"))


# DuckDB statements stating the same results, used as independent checks.
SCAN_TABLE_SQL = "SELECT id, name, score, team FROM profiles"

MASK_COLUMNS_SQL = """
SELECT id, CASE WHEN name IS NULL THEN NULL ELSE substr(name, 1, 1) || '***' END AS name FROM profiles
"""

MASKED_PROFILE_EXPORT_SQL = """
SELECT id, CASE WHEN name IS NULL THEN NULL ELSE substr(name, 1, 1) || '***' END AS name, score, team
FROM profiles
"""

ROW_LABEL_SQL = "SELECT id, CAST(id AS VARCHAR) || '-' || coalesce(name, 'null') AS label FROM profiles"

PROFILE_SCAN_LABELS_SQL = ROW_LABEL_SQL

MAX_FLOAT_SQL = "SELECT team, max(score) AS max_score FROM profiles GROUP BY team"

