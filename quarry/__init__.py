"""quarry: batch text, time-series, graph and versioned-table analytics on Spark.

Every operator takes and returns DataFrames and is written with built-in Spark SQL
expressions, so Catalyst plans it and the work spreads over the cluster.

Subpackages:

- ``quarry.sources``   readers and writers for line files, compressed text and tables
- ``quarry.functions`` column expressions (trimming, field splitting, formatting, masking)
- ``quarry.operators`` DataFrame operators: word counts, TF-IDF, hottest days,
  friend-of-friend, PageRank, versioned cells, profile functions
- ``quarry.plans``     table-level entry points and multi-stage jobs that read named
  tables from a folder and write their outputs
- ``quarry.streaming`` incremental versions of word count, hottest days and the
  newest-version cell view
"""

__version__ = "0.1.0"
