"""Named Parquet tables in a folder, and parallel scans of SQL tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet folder; None only if the path doesn't exist. Other failures are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_table(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """``SELECT *`` of a SQL table, read in parallel.

    Without ``url`` the table comes from the session catalog. With a JDBC ``url`` the
    read is split into ``num_partitions`` slices of ``partition_column`` between the
    bounds, so each task fetches its own range over its own connection. Bounds only
    shape the slices; rows outside them are still read by the first and last slice.
    """
    if url is None:
        return spark.table(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
