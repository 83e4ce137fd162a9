"""Climate, heat waves and as-of readings against SQL, plain loops and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from quarry.operators import weather as ops
from quarry.plans import jobs
from quarry.plans import weather as plans
from quarry.session import work_dir


@pytest.mark.parametrize("name", ["monthly_climate_report", "heat_waves", "order_weather"])
def test_reports_match_sql(spark, sf01, name):
    found = rows_of(getattr(plans, name)(spark, sf01))
    assert found
    assert_same(found, sql_rows(duck(sf01), getattr(plans, f"{name.upper()}_SQL")))


def daily(spark, days: dict[str, int]):
    return spark.createDataFrame([(dt.date.fromisoformat(d), t) for d, t in days.items()], "day date, temp int")


def test_heat_waves_cross_months_and_end_at_gaps(spark):
    days = {"2020-02-28": 31, "2020-02-29": 30, "2020-03-01": 35, "2020-03-03": 30, "2020-03-04": 29, "2019-12-31": 30, "2020-01-01": 40}
    found = {(str(r.start_day), str(r.end_day), r.days, r.peak) for r in ops.heat_waves(daily(spark, days)).collect()}
    assert found == {("2019-12-31", "2020-01-01", 2, 40), ("2020-02-28", "2020-03-01", 3, 35), ("2020-03-03", "2020-03-03", 1, 30)}


def test_normals_come_from_the_reference_years(spark):
    days = {"1990-05-01": 10, "1991-05-01": 20, "2020-05-01": 30, "2020-05-02": 40, "2021-05-01": 50, "2021-06-01": 5}
    found = {(r.year, r.month): (r.days, r.mean_max, r.normal, r.anomaly) for r in ops.monthly_climate(daily(spark, days)).collect()}
    assert found == {
        (1990, 5): (1, 10.0, 30.0, -20.0), (1991, 5): (1, 20.0, 30.0, -10.0), (2020, 5): (2, 35.0, 30.0, 5.0),
        (2021, 5): (1, 50.0, 30.0, 20.0), (2021, 6): (1, 5.0, None, None),
    }


def test_bad_lines_are_quarantined(spark):
    path = work_dir(spark, "rejects")
    lines = spark.createDataFrame([(1, "2020-05-01 10:00:00\t30c"), (2, "2020-02-30 10:00:00\t30c"), (3, "x")], "line_id long, line string")
    assert jobs.monthly_climate_job(lines, path).count() == 1
    assert {(r.line_id, r.reason) for r in spark.read.parquet(path).collect()} == {(2, "bad_time"), (3, "no_tab")}


def test_last_reading_up_to_a_time(spark):
    at = dt.datetime.fromisoformat
    readings = [("2020-01-01 10:00:00", 5), ("2020-01-01 10:00:00", 7), ("2020-01-01 12:00:00", 9), ("2020-02-01 00:00:00", 1)]
    asked = {
        1: ("2020-01-01 09:59:59.999999", None, None), 2: ("2020-01-01 10:00:00", "2020-01-01 10:00:00", 7),
        3: ("2020-01-01 10:00:00.5", "2020-01-01 10:00:00", 7), 4: ("2020-01-20 00:00:00", "2020-01-01 12:00:00", 9),
        5: ("2020-02-01 00:00:00", "2020-02-01 00:00:00", 1), 6: ("2020-02-01 00:00:00", "2020-02-01 00:00:00", 1), 7: (None, None, None),
    }
    frame = spark.createDataFrame([(i, at(x[0]) if x[0] else None, 0.5) for i, x in asked.items()], "id long, day timestamp_ntz, temp double")
    found = ops.with_last_reading(frame, "day", spark.createDataFrame([(at(t), x) for t, x in readings], "ts timestamp_ntz, temp int"))
    assert {r.id: (r.reading_ts, r.temp) for r in found.collect()} == {i: (at(t) if t else None, x) for i, (_, t, x) in asked.items()}
    assert ops.with_last_reading(frame, "day", ops.load_readings(spark.createDataFrame([], "line_id long, line string"))).where("temp is null").count() == 7
