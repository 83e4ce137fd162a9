"""Line-oriented text datasets: reading, writing, compression, appending and listing.

A text dataset is a folder of line files. Readers split lines at LF, CR or CR LF and
choose each file's codec by its extension (``.gz``, ``.bz2``, ``.lz4``, ``.snappy``,
``.deflate``); bzip2 files are splittable, gzip files are not, so a large
gzip input is read by one task per file. Writers take a DataFrame of one string
column and write one line per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CODECS = ("none", "bzip2", "gzip", "lz4", "snappy", "deflate")


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """One row ``value`` per line of every file below ``path``.

    By default a line ends at LF, CR or CR LF. With ``line_sep='\n'`` only LF ends a
    line, so a carriage return before it stays part of the raw line.
    """
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def read_compressed(spark: SparkSession, path: str | list[str], line_sep: str | None = None) -> DataFrame:
    """Like :func:`read_lines`; each file is decoded by the codec its extension names."""
    return read_lines(spark, path, line_sep)


def read_lines_with_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file, value``: every line with the name of the file it came from."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file"), "value")


def read_excluding(spark: SparkSession, path: str | list[str], name_part: str, on: str = "name") -> DataFrame:
    """``file, value`` of the lines of files whose name does not contain ``name_part``.

    ``on='path'`` tests the whole file path instead of the name. The condition is on
    file metadata, so whole files are skipped.
    """
    field = {"name": "_metadata.file_name", "path": "_metadata.file_path"}[on]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col(field).alias("_where"), "value"
    )
    return lines.where(~F.col("_where").contains(name_part)).select("file", "value")


def read_key_value(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``key, value``: each line cut at its first TAB; without a TAB the value is empty."""
    line = F.col("value")
    has_tab = F.instr(line, "\t") > 0
    return spark.read.text(path).select(
        F.substring_index(line, "\t", 1).alias("key"),
        F.when(has_tab, F.expr("substring(value, instr(value, '\t') + 1)")).otherwise(F.lit("")).alias("value"),
    )


def key_value_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``value``: ``key TAB value`` text of every row."""
    return df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def tuple_lines(df: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """``value``: ``(word,count)`` text of every row."""
    return df.select(
        F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")")).alias("value")
    )


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "none") -> None:
    """Write a one-column DataFrame as text lines, optionally compressed."""
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; known: {', '.join(CODECS)}")
    if len(df.columns) != 1:
        raise ValueError("text lines need a DataFrame with exactly one string column")
    df.write.mode(mode).option("compression", codec).text(path)


def write_key_value(df: DataFrame, path: str, key: str = "key", value: str = "value", replace: bool = True) -> None:
    """Write ``key TAB value`` lines, replacing an earlier output at ``path`` if asked."""
    write_lines(key_value_lines(df, key, value), path, "overwrite" if replace else "errorifexists")


def write_tuples(df: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``(word,count)`` lines."""
    write_lines(tuple_lines(df, word, count), path)


def write_compressed(df: DataFrame, path: str, codec: str = "bzip2", mode: str = "errorifexists") -> None:
    """Write text lines compressed with ``codec`` (bzip2, gzip, lz4, snappy, ...)."""
    write_lines(df, path, mode, codec)


def recompress(spark: SparkSession, source: str, target: str, codec: str = "none") -> DataFrame:
    """Copy a text dataset to ``target`` with another codec; ``'none'`` decompresses.

    Returns the target read back.
    """
    write_lines(read_compressed(spark, source), target, "errorifexists", codec)
    return read_lines(spark, target)


def append_lines(df: DataFrame, path: str, codec: str = "none") -> None:
    """Add lines to an existing text dataset as new files, leaving existing files alone."""
    write_lines(df, path, "append", codec)


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, length, modified`` of every non-empty data file below ``path``.

    Hidden files (starting with ``_`` or ``.``) are not listed. File contents are never
    read: only the listing's metadata columns are selected.
    """
    listing = spark.read.format("binaryFile").load(path)
    return listing.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modified"),
    ).where(F.col("length") > 0)


def write_routed(df: DataFrame, route: Column | str, path: str, value: str = "value", mode: str = "errorifexists") -> None:
    """Write each row's ``value`` line into the output folder ``route=<n>`` of its route."""
    r = F.col(route) if isinstance(route, str) else route
    df.select(F.col(value).alias("value"), r.alias("route")).write.mode(mode).partitionBy("route").text(path)
