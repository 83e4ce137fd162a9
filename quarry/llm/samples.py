"""Bounded samples of labelled texts for classifiers that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_holdout(id_col: str = "doc_id") -> F.Column:
    """Whether a document belongs to the quarter that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _likely_drawn(draw: F.Column, label: F.Column, counts: dict, each: int) -> F.Column:
    """Whether a row's draw may be among the ``each`` smallest of its label; keeps about twice as many."""
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, 2.0 * each / n + 20.0 / n))])
    return (draw.bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)) < shares[label]


def labelled_sample(docs: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, str]]:
    """At most ``most`` pairs of text and label, shared evenly between the labels.

    Rows are chosen by a hash of their id, so the same table gives the same sample. Texts are
    taken whole, as a label may rest on any part of them. Rows without a text or label are
    not used.
    """
    known = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().orderBy(F.desc("count"), label_col).limit(most).collect()}
    if not counts:
        return []
    each = max(1, most // len(counts))
    draw = F.xxhash64(F.col(id_col), F.lit(7))
    chosen = known.where(_likely_drawn(draw, F.col(label_col), counts, each))
    drawn = chosen.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), draw.alias("draw"))
    taken: dict = {}
    for text, label, _ in sorted(drawn.collect(), key=lambda r: (r[2], r[0])):
        rows = taken.setdefault(label, [])
        if len(rows) < each:
            rows.append((text, label))
    return [x for label in sorted(taken) for x in taken[label]]


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[tuple[str, int]], dict[int, float]]:
    """At most ``most`` whole texts with their labels from a table of their own, and each label's share.

    Rows are chosen by a hash of their id among the labels, evenly for every label, before any
    text is read. Only the chosen ids go to the tasks that read ``docs``, so texts are never
    shuffled. Labels without a document or text are passed over; of repeated ones the smallest counts.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_label"))
    counts = dict(known.groupBy("_label").count().orderBy(F.desc("count"), "_label").limit(most).collect())
    if not counts:
        return [], {}
    each, draw = max(1, most // len(counts)), F.xxhash64("_id", F.lit(7))
    likely = known.where(_likely_drawn(draw, F.col("_label"), counts, each))
    place = F.row_number().over(Window.partitionBy("_label").orderBy(draw.bitwiseAND(F.lit((1 << 30) - 1)), "_id"))
    chosen = likely.withColumn("_place", place).where(F.col("_place") <= each)
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null").join(F.broadcast(chosen), "_id")
    rows = sorted(found.select("_label", "_place", "_text").collect())
    total = sum(counts.values())
    return [(text, label) for label, _, text in rows], {label: n / total for label, n in counts.items()}
