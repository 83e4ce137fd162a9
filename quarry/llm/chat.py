r"""Chat transcripts rebuilt from event logs and rendered for training.

A turn is written as ``### role: text</turn>`` and a line end. Backslashes and the two
control strings are escaped inside texts (``\\``, ``\h``, ``\t``), so a text can't end its
turn or start another, and reading gives back the exact text.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "###", "</turn>"
CODES = {"\\": "\\\\", OPEN: "\\h", CLOSE: "\\t", ":": "\\c"}
PLAIN = {v: k for k, v in CODES.items()}
IN_TEXT = re.compile(r"\\|###|</turn>")
IN_ROLE = re.compile(r"\\|###|</turn>|:")
ESCAPED = re.compile(r"\\[\\htc]")
TURN = re.compile(r"### (.*?): (.*?)</turn>\n", re.DOTALL)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: PLAIN[m[0]], text)


def fold(events: list[dict]) -> list[tuple[str, str]]:
    """Roles and texts of the final messages after all events, which come in order.

    ``message`` adds a whole message. ``delta`` adds to the message of its turn and starts it
    if there is none. ``edit`` replaces that message's text. ``regenerate`` takes back the
    message and all after it. Edits and regenerations of unknown turns do nothing, and a
    NULL text is empty.
    """
    turns: list[list] = []
    at: dict = {}
    for e in events:
        place, text = at.get(e["turn"]), e["text"] or ""
        if e["kind"] == "message" or e["kind"] == "delta" and place is None:
            at[e["turn"]] = len(turns)
            turns.append([e["turn"], e["role"] or "", [text]])
        elif place is None:
            continue
        elif e["kind"] == "delta":
            turns[place][2].append(text)
        elif e["kind"] == "edit":
            turns[place][2] = [text]
        elif e["kind"] == "regenerate":
            del turns[place:]
            at = {turn: i for i, (turn, _, _) in enumerate(turns)}
    return [(role, "".join(parts)) for _, role, parts in turns]


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """The transcript and the spans (code points) of the texts that a model learns from."""
    out, spans, size = [], [], 0
    for role, text in turns:
        head = f"{OPEN} {IN_ROLE.sub(lambda m: CODES[m[0]], role)}: "
        body = IN_TEXT.sub(lambda m: CODES[m[0]], text)
        if role == learned:
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        out += [head, body, CLOSE + "\n"]
        size += len(head) + len(body) + len(CLOSE) + 1
    return "".join(out), spans


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans`` (``start``, ``end``).

    ``events`` has ``conv_id``, ``seq``, ``kind``, ``turn``, ``role`` and ``text``; see ``fold``
    for the kinds. Events are applied by ``seq``; ties are ordered by the other columns, and
    repeated rows all count. A NULL ``conv_id`` is a conversation of its own. Other columns
    are ignored. A conversation becomes one row, so its events are gathered for it.
    """

    def write(logs: pa.Array) -> pa.Array:
        rows = [render(fold(log.as_py())) for log in logs]
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], span)], ["formatted", "loss_spans"])

    log = F.array_sort(F.collect_list(F.struct("seq", "turn", "kind", "role", "text")))
    result = "formatted string, loss_spans array<struct<start:int,end:int>>"
    return events.groupBy("conv_id").agg(log.alias("log")).select("conv_id", F.arrow_udf(write, result)("log").alias("out")).select("conv_id", "out.*")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (``role``, ``text``) and ``learned``, the texts under the loss mask."""

    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        turns, learned = [], []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            turns.append([{"role": unescape(m[1]), "text": unescape(m[2])} for m in TURN.finditer(text)])
            learned.append([unescape(text[s["start"] : s["end"]]) for s in own])
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, turn), pa.array(learned, pa.list_(pa.string()))], ["turns", "learned"])

    result = "turns array<struct<role:string,text:string>>, learned array<string>"
    found = formatted.withColumn("_read", F.arrow_udf(read, result)("formatted", "loss_spans"))
    return found.withColumns({"turns": F.col("_read.turns"), "learned": F.col("_read.learned")}).drop("_read")


def conversation_report(messages: DataFrame) -> DataFrame:
    """Format whole messages (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back."""
    events = messages.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")
    back = read_conversations(format_conversations(events))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
