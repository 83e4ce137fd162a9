"""Table-level entry points and multi-stage jobs.

Each function named after a report takes ``(spark, folder)``, reads the named input
tables from ``folder`` and returns the report as a DataFrame. Jobs take explicit input
and output paths and write their results.
"""
