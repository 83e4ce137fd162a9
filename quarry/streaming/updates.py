"""Streams whose later input corrects earlier results: friend suggestions and user sessions.

Each batch works out what it changes and appends that to a table of changes, with its batch
id. A batch only reads what earlier batches wrote. One that is run again after a restart thus
writes equal rows, and readers take those once. A state folder belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import friends as fof
from quarry.operators import sessions
from quarry.streaming.jobs import append_batch, file_stream, written_before

EDGES = "src string, dst string, batch long"
PAIRS = "a string, b string, mutual long, direct boolean, batch long"
SESSIONS = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long, batch long"


# ---------------------------------------------------------------- friend suggestions


def start_friend_suggestions(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint: str,
    schema: str = "line_id long, line string",
    files_per_batch: int | None = 1,
    edges_per_task: int = 4096,
) -> StreamingQuery:
    """Start maintaining friend suggestions over the friend lines arriving in ``source``.

    A new edge adds one owner to every pair it forms with the owner's other friends, and makes
    its own two people direct friends, which withdraws them as a suggestion. Lists of other
    owners are not read again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = written_before(spark, f"{state_dir}/edges", EDGES, batch_id).select("src", "dst").distinct()
        new = fof.friend_edges(batch).join(known, ["src", "dst"], "left_anti").checkpoint()
        old = known.join(new.select("src").distinct(), "src", "left_semi")
        lists = new.withColumn("new", F.lit(True)).unionAll(old.withColumn("new", F.lit(False)))
        added = fof.mutual_friend_counts(fof.pairs_with_new(lists, edges_per_task)).withColumn("direct", F.lit(False))
        direct = fof.direct_pairs(new).select("a", "b", F.lit(0).cast("long").alias("mutual"), F.lit(True).alias("direct"))
        append_batch(added.unionAll(direct).groupBy("a", "b").agg(F.sum("mutual").alias("mutual"), F.bool_or("direct").alias("direct")), f"{state_dir}/pairs", batch_id)
        append_batch(new, f"{state_dir}/edges", batch_id)

    return file_stream(spark, source, schema, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def friend_suggestions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current suggestions ``a, b, mutual``: pairs with a common friend that are not direct friends."""
    changes = written_before(spark, f"{state_dir}/pairs", PAIRS).repartition("a", "b").distinct()
    totals = changes.groupBy("a", "b").agg(F.sum("mutual").alias("mutual"), F.bool_or("direct").alias("direct"))
    return totals.where("not direct and mutual > 0").drop("direct")


# ---------------------------------------------------------------- user sessions


def start_user_sessions(
    spark: SparkSession,
    source: str,
    state_dir: str,
    checkpoint: str,
    schema: str = "event_id long, ts timestamp_ntz, user_id long",
    files_per_batch: int | None = 1,
    pause: str = sessions.PAUSE,
) -> StreamingQuery:
    """Start maintaining each user's sessions over the events arriving in ``source``.

    Events count however late they are. They may lengthen a session or join several, so there
    is no watermark: a batch joins its events with the stored sessions of the same users and
    writes those that changed. A session whose start is gone is written with 0 events.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spans = sessions.event_spans(batch, pause).checkpoint()
        before = _sessions(written_before(spark, f"{state_dir}/sessions", SESSIONS, batch_id))
        before = before.join(spans.select("user_id").distinct(), "user_id", "left_semi").checkpoint()
        after = sessions.joined_spans(before.unionByName(spans), pause).checkpoint()
        changed = after.join(before, after.columns, "left_anti")
        gone = before.join(after, ["user_id", "session_start"], "left_anti").withColumn("events", F.lit(0).cast("long"))
        append_batch(changed.unionByName(gone), f"{state_dir}/sessions", batch_id)

    return file_stream(spark, source, schema, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def _sessions(changes: DataFrame) -> DataFrame:
    newest = changes.groupBy("user_id", "session_start").agg(F.max_by(F.struct("session_end", "events"), "batch").alias("s"))
    return newest.select("user_id", "session_start", "s.session_end", "s.events").where("events > 0")


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current sessions ``user_id, session_start, session_end, events``."""
    return _sessions(written_before(spark, f"{state_dir}/sessions", SESSIONS))
