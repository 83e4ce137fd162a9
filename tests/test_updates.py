"""Streams that correct earlier results, and incremental exports, against batch results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import friends, sessions
from quarry.plans.exports import export_cell_changes, exported_up_to
from quarry.session import work_dir
from quarry.streaming import updates

CELLS = "seq long, row_key string, family string, qualifier string, ts long, kind string, value string"


def run(start, source: str, frames) -> None:
    """Let one file per frame arrive, with a restart before each."""
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(source)
        query = start(source)
        query.processAllAvailable()
        query.stop()


def test_suggestions_are_withdrawn(spark):
    state, point, source = work_dir(spark, "state"), work_dir(spark, "point"), work_dir(spark, "source")
    start = lambda src: updates.start_friend_suggestions(spark, src, state, point, edges_per_task=2)
    lines = ["ana ben cleo dov", "eli ben cleo", "ben cleo", "eli dov ben", "ana ben", "fay ana eli", ""]
    seen = []
    for i, line in enumerate(lines):
        run(start, source, [spark.createDataFrame([(i, line)], "line_id long, line string")])
        seen.append(line)
        batch = friends.recommend_friends(friends.friend_edges(spark.createDataFrame([(x,) for x in seen], "line string")))
        assert rows_of(updates.friend_suggestions(spark, state)) == rows_of(batch)
    assert ("ben", "cleo") not in {(r.a, r.b) for r in updates.friend_suggestions(spark, state).collect()}


def test_a_repeated_batch_counts_once(spark):
    """A batch that was cut off after writing is run again under the same id."""
    state, source = work_dir(spark, "state"), work_dir(spark, "source")
    for number in range(2):
        # a new checkpoint starts at the same batch id over the same file
        run(lambda src, n=number: updates.start_friend_suggestions(spark, src, state, work_dir(spark, f"point-{n}")), source, [spark.createDataFrame([(1, "a b c")], "line_id long, line string")] if not number else [spark.createDataFrame([], "line_id long, line string")])
    assert rows_of(updates.friend_suggestions(spark, state)) == {("b", "c", 1): 1}


@pytest.mark.parametrize("size", [7, 60])
def test_late_events_correct_sessions(spark, size):
    draw, first = random.Random(size), dt.datetime(2024, 3, 30, 22)
    events = [(i, first + dt.timedelta(minutes=draw.randrange(0, 3000, 5)) if i % 11 else None, draw.choice([1, 1, 2, None])) for i in range(120)]
    events += [(200, first, 1), (200, first, 1)]  # repeated rows count each time
    state, point, source = work_dir(spark, "state"), work_dir(spark, "point"), work_dir(spark, "source")
    frame = lambda rows: spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long")
    run(lambda src: updates.start_user_sessions(spark, src, state, point), source, [frame(events[i : i + size]) for i in range(0, len(events), size)])
    expected = set()
    for user in (1, 2):
        times = sorted(t for _, t, u in events if u == user and t)
        starts = [i for i, t in enumerate(times) if not i or t - times[i - 1] > dt.timedelta(minutes=30)]
        expected |= {(user, times[a], times[b - 1], b - a) for a, b in zip(starts, [*starts[1:], len(times)], strict=True)}
    assert {tuple(r) for r in updates.current_sessions(spark, state).collect()} == expected


def test_sessions_match_sql(spark, sf01):
    found = rows_of(sessions.user_sessions(spark.read.parquet(f"{sf01}/events.parquet")))
    assert_same(found, sql_rows(duck(sf01), sessions.USER_SESSIONS_SQL))


def plain_state(rows: list[tuple], families: set[str]) -> dict:
    """The newest visible value of every column, by going through all puts and markers."""
    puts, marks = {}, []
    for seq, row, family, name, ts, kind, value in set(rows):
        if kind != "put":
            marks.append((row, family, name, ts, kind))
        elif family in families and seq > puts.get((row, family, name, ts), (-1,))[0]:
            puts[row, family, name, ts] = (seq, value)
    state = {}
    for (row, family, name, ts), (_, value) in puts.items():
        hidden = any(
            row == r and (k == "del_row" and t >= ts or family == f and (k == "del_family_version" and t == ts or name == n and (k == "del_column" and t >= ts or k == "del_version" and t == ts)))
            for r, f, n, t, k in marks
        )
        if not hidden and ts > state.get((row, family, name), (-1,))[0]:
            state[row, family, name] = (ts, value)
    return {k: v for k, (_, v) in state.items()}


def plain_changes(old: dict, new: dict) -> set[tuple]:
    kind = lambda k: "added" if k not in old else "removed" if k not in new else "changed"
    return {(*k, kind(k), old.get(k), new.get(k)) for k in old.keys() | new.keys() if k not in old or k not in new or old[k] != new[k]}


def test_exports_hold_what_changed(spark):
    draw = random.Random(5)
    kinds = ["put"] * 6 + ["del_row", "del_column", "del_version", "del_family_version"]
    log = []
    for seq in range(400):
        kind = draw.choice(kinds)
        family = None if kind == "del_row" else draw.choice(["f", "g", "dropped"])
        name = None if kind in ("del_row", "del_family_version") else draw.choice(["a", "b", "", None])
        log.append((seq, f"r{draw.randrange(12)}", family, name, draw.randrange(15), kind, draw.choice(["x", "y", None]) if kind == "put" else None))
    log += log[::50]  # replayed writes
    policy, root = spark.createDataFrame([("f", 1, False), ("g", 3, True)], "family string, max_versions int, keep_deleted boolean"), work_dir(spark, "exports")
    state: dict = {}
    for upto in (150, 300, 399):
        part = [r for r in log if r[0] <= upto]
        new = plain_state(part, {"f", "g"})
        found = export_cell_changes(spark, spark.createDataFrame(part, CELLS), policy, root).collect()
        assert {tuple(r) for r in found} == plain_changes(state, new) and len(found) == len({tuple(r) for r in found})
        assert exported_up_to(spark, root) == upto
        state = new
    again = spark.createDataFrame(log, CELLS)
    assert export_cell_changes(spark, again, policy, root).count() == 0
    assert export_cell_changes(spark, again.where(F.lit(False)), policy, root).count() == 0
