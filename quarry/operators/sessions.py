"""Sessions: the longest series of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = "30 minutes"


def event_spans(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``user_id, session_start, session_end, events`` per user and stretch of ``pause`` on the clock.

    Events of one stretch always belong together, so this is where most rows go away, before
    the shuffle. What is left of the busiest user is bounded by the calendar. Rows without a
    time or user are ignored.
    """
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select("user_id", F.col("ts").cast("timestamp_ntz").alias("ts"))
    spans = known.groupBy("user_id", F.window("ts", pause).alias("stretch")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")
    )
    return spans.drop("stretch")


def joined_spans(spans: DataFrame, pause: str = PAUSE) -> DataFrame:
    """The sessions that ``spans`` of a user add up to: those at most ``pause`` apart are one."""
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("session_start") > reached + F.expr(f"interval {pause}")).cast("int")
    numbered = spans.withColumn("_begins", F.coalesce(begins, F.lit(0))).withColumn("_number", F.sum("_begins").over(by_start))
    return numbered.groupBy("user_id", "_number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    ).drop("_number")


def user_sessions(events: DataFrame, pause: str = PAUSE) -> DataFrame:
    """``user_id, session_start, session_end, events`` of every session."""
    return joined_spans(event_spans(events, pause), pause)


# DuckDB statement stating the same sessions, used as an independent check.
USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
b AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, false) AS begins FROM e),
n AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS number FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM n GROUP BY user_id, number
"""
