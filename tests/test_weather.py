"""Reading parsing, quarantine reasons and hottest days on small worked inputs."""

from __future__ import annotations

from quarry.operators import weather as ops

# Made-up readings: two months of one year, a tie, a second reading on a day, and no TAB in the last.
SAMPLE = [
    "2015-06-20 08:00:00\t21c", "2015-06-20 14:30:00\t29c", "2015-06-03 13:15:40\t25c",
    "2015-06-11 12:00:00\t25c", "2015-12-24 23:59:59\t-3C", "2016-06-01 00:00:00\t18c",
    "2015-06-12 10:00:00 35c",
]


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def top(spark, lines, k=2):
    readings = ops.load_readings(lines_df(spark, lines))
    return [tuple(r) for r in ops.top_days_per_month(ops.daily_max(readings), k).orderBy("year", "month", "rank").collect()]


def test_sample_top_days(spark):
    assert top(spark, SAMPLE) == [
        (2015, 6, 1, 20, 29), (2015, 6, 2, 3, 25), (2015, 12, 1, 24, -3), (2016, 6, 1, 1, 18),
    ]


def test_distinct_days_and_ties(spark):
    assert [(d, t) for _, _, _, d, t in top(spark, [
        "2000-01-01 00:00:00\t10c", "2000-01-02 00:00:00\t30c", "2000-01-02 01:00:00\t20c"])] == [(2, 30), (1, 10)]
    assert [(d, t) for _, _, _, d, t in top(spark, [
        "2000-01-01 00:00:00\t30c", "2000-01-02 00:00:00\t30c", "2000-01-03 00:00:00\t40c"])] == [(3, 40), (1, 30)]


def test_reject_reasons(spark):
    lines = [
        "2007-02-30 00:00:00\t5c", "2000-01-01 00:00:00\t3.5c", "2000-01-01 00:00:00\t-5c",
        "", "2000-1-01 00:00:00\t5c", "2000-01-01 00:00:00\tc", "2000-01-01 00:00:00\t5c\r",
        " 2000-01-01 00:00:00\t5c", "2000-01-01 00:00:60\t5c", "2000-01-01 00:00:00\t7C\textra",
    ]
    got = {r.line_id: r.reason for r in ops.rejected_lines(lines_df(spark, lines)).collect()}
    assert got == {0: "bad_time", 1: "bad_temp", 3: "no_tab", 4: "bad_time", 5: "bad_temp", 6: "bad_temp", 7: "bad_time", 8: "bad_time"}
    valid = {r.line_id: r.temp for r in ops.load_readings(lines_df(spark, lines)).collect()}
    assert valid == {2: -5, 9: 7}


def test_month_positions_match_sorting(spark):
    lines = [f"2001-03-{d:02d} 0{h}:00:00\t{t}c" for d, h, t in
             [(5, 1, 3), (5, 2, 9), (1, 1, 3), (5, 3, 9), (2, 1, -4), (1, 2, 8)]]
    got = [(r.pos, r.day, r.temp) for r in ops.month_ordered_readings(ops.load_readings(lines_df(spark, lines))).orderBy("pos").collect()]
    assert got == [(1, 1, 8), (2, 1, 3), (3, 2, -4), (4, 5, 9), (5, 5, 9), (6, 5, 3)]


def test_labels(spark):
    parts = ops.date_parts(ops.load_readings(lines_df(spark, ["2018-04-09 07:08:09\t11c"]))).first()
    assert (parts.year, parts.month, parts.day, parts.label) == (2018, 4, 9, "2018-4-9")
