"""Scored profile tables: masking, labels and a float maximum per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import mask_first, row_label


def mask_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each named column by its first code point and ``***`` (NULL stays NULL)."""
    return df.withColumns({c: mask_first(c) for c in cols})


def row_labels(df: DataFrame, first: str = "id", second: str = "name") -> DataFrame:
    """``first, label`` with ``label = first '-' second`` and NULL printed as ``null``."""
    return df.select(first, row_label(first, second).alias("label"))


def max_float(df: DataFrame, group: str, col: str, alias: str = "max_score") -> DataFrame:
    """Largest value per group as FLOAT.

    NULLs are skipped, a group of only NULLs gives NULL, NaN is larger than every
    number and ``-0.0`` equals ``0.0``. A NULL group key is a group of its own. Spark's
    ``max`` already orders floats this way and aggregates in partial and final steps.
    """
    return df.groupBy(group).agg(F.max(F.col(col).cast("float")).alias(alias))


def register_sql_functions(spark) -> None:
    """Make the profile functions callable from SQL in this session.

    ``mask_name(s)`` keeps the first character and appends ``***``; ``row_label(a, b)``
    joins two values with ``-``, printing NULL as ``null``. Both are SQL functions, so
    they run as ordinary expressions inside the plan. The float maximum is the
    built-in ``max`` over a FLOAT column.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mask_name(s STRING) RETURNS STRING "
        "RETURN CASE WHEN s IS NULL THEN NULL ELSE concat(substring(s, 1, 1), '***') END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION row_label(a STRING, b STRING) RETURNS STRING "
        "RETURN concat_ws('-', coalesce(a, 'null'), coalesce(b, 'null'))"
    )
