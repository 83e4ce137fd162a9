"""Distances in the link graph: breadth-first search from a set of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pagerank import parse_links
from quarry.session import work_dir


def clicks_from(lines: DataFrame, seeds: DataFrame, line_col: str = "line", url_col: str = "url") -> DataFrame:
    """``id, clicks``: the fewest links to follow from any seed to each page, NULL if none leads there.

    Pages are the first fields of link lines and all link targets. Seeds count only if they
    equal a page exactly. A round follows the links of the pages that the round before
    reached first, so every link is followed once in all, and adds what is new to a table in
    the shared checkpoint folder. The rounds end when nothing is new.
    """
    spark, path = lines.sparkSession, work_dir(lines.sparkSession, "clicks")
    parsed = parse_links(lines, line_col)
    links = parsed.select(F.col("page").alias("id"), F.explode("links").alias("to")).where("id != to").distinct().checkpoint()
    pages = parsed.select(F.col("page").alias("id")).unionAll(links.select("to")).distinct().checkpoint()

    newest = pages.join(seeds.select(F.col(url_col).alias("id")), "id", "left_semi")
    clicks = 0
    while True:
        newest.write.parquet(f"{path}/clicks={clicks}")
        newest = spark.read.schema("id string").parquet(f"{path}/clicks={clicks}")
        reached = spark.read.schema("id string, clicks int").parquet(path)
        if newest.isEmpty():
            return pages.join(reached, "id", "left")
        newest = newest.join(links, "id").select(F.col("to").alias("id")).distinct().join(reached, "id", "left_anti")
        clicks += 1
