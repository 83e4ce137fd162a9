"""Incremental exports of the versioned table: what changed since the last one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.cells import COLUMN, scan_latest
from quarry.sources.tables import read_if_present

BEFORE_ALL = -(1 << 63)


def exported_up_to(spark: SparkSession, root: str) -> int:
    """The highest ``seq`` that the exports below ``root`` cover."""
    positions = read_if_present(spark, f"{root}/positions")
    last = positions.agg(F.max("upto")).first()[0] if positions is not None else None
    return BEFORE_ALL if last is None else last


def export_cell_changes(spark: SparkSession, log: DataFrame, policy: DataFrame, root: str) -> DataFrame:
    """Export which columns were added, changed or removed since the last export below ``root``.

    Returns ``row_key, family, qualifier, change, old_value, new_value``, one row for each
    column whose newest visible value is absent from one state or differs. NULL qualifiers
    are equal, and a put's NULL is a value.

    Only rows with writes since then are resolved, as a write can't change any other row.
    The changes are written first and the position after them, so an export that fails in
    between is made again in full.
    """
    since = exported_up_to(spark, root)
    upto = log.agg(F.max("seq")).first()[0]
    upto = since if upto is None else max(since, upto)
    log = log.where(F.col("seq") <= upto)
    touched = log.where(F.col("seq") > since).select("row_key").distinct()
    # a qualifier gets a first character, so that NULL is one like any other
    log = log.join(touched, "row_key", "left_semi").withColumn("qualifier", F.coalesce(F.concat(F.lit("="), "qualifier"), F.lit("")))
    old = scan_latest(log.where(F.col("seq") <= since), policy).select(*COLUMN, F.struct("value").alias("old"))
    new = scan_latest(log, policy).select(*COLUMN, F.struct("value").alias("new"))
    both = old.join(new, COLUMN, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = both.select(
        "row_key", "family", F.when(F.col("qualifier") != "", F.substring("qualifier", F.lit(2), F.length("qualifier"))).alias("qualifier"),
        kind.alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"),
    )
    path = f"{root}/changes/{uuid.uuid4().hex}"
    changes.write.parquet(path)
    spark.createDataFrame([(upto, path)], "upto long, path string").write.mode("append").parquet(f"{root}/positions")
    return spark.read.parquet(path)
