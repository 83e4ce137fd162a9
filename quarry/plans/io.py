"""Reports that write table-derived lines through the text sinks and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import date_label
from quarry.operators import text as text_ops
from quarry.operators import weather as weather_ops
from quarry.session import work_dir
from quarry.sources import read_table
from quarry.sources import text as io


def write_compressed(spark: SparkSession, folder: str, codec: str = "bzip2") -> DataFrame:
    """Post lines written with ``codec`` and read back: ``value``."""
    target = work_dir(spark, f"lines-{codec}")
    lines = read_table(spark, folder, "post_lines").orderBy("line_id").select(F.col("line").alias("value"))
    io.write_compressed(lines, target, codec)
    return io.read_compressed(spark, target)


def write_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts written as ``word TAB count`` lines, read back as ``key, value``."""
    target = work_dir(spark, "word-counts")
    counts = text_ops.word_count(read_table(spark, folder, "post_lines"))
    io.write_key_value(counts, target, "word", "count", replace=True)
    return io.read_key_value(spark, target)


def write_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space word counts rendered as the ``(word,count)`` lines that are written."""
    target = work_dir(spark, "word-tuples")
    counts = text_ops.word_count_spaces(read_table(spark, folder, "post_lines"))
    lines = io.tuple_lines(counts).cache()
    io.write_lines(lines, target)
    return lines.select(F.col("value").alias("line"))


def write_routed(spark: SparkSession, folder: str, outputs: int = 3) -> DataFrame:
    """Valid readings written as ``label TAB temp`` into ``(year + month) mod 3`` outputs.

    Returns ``route, lines``: the number of lines found in each written output.
    """
    target = work_dir(spark, "readings-routed")
    readings = weather_ops.load_readings(read_table(spark, folder, "weather_lines"))
    lines = readings.select(
        F.concat_ws("\t", date_label("ts"), F.col("temp").cast("string")).alias("value"),
        weather_ops.route_of(F.year("ts"), F.month("ts"), outputs).alias("route"),
    )
    io.write_routed(lines, "route", target)
    back = spark.read.text(target)
    return back.groupBy(F.col("route").cast("int").alias("route")).agg(F.count(F.lit(1)).alias("lines"))
