"""Reports over the ``weather_lines`` table of raw temperature reading lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import weather as ops
from quarry.plans import jobs
from quarry.session import work_dir
from quarry.sources import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_lines").select("line_id", "line")


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed readings: ``line_id, ts, temp``."""
    return ops.load_readings(_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined reading lines with a reason."""
    return ops.rejected_lines(_lines(spark, folder))


def daily_max(spark: SparkSession, folder: str) -> DataFrame:
    """Highest valid temperature of each calendar day."""
    return ops.daily_max(load_readings(spark, folder))


def top_days_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The two hottest distinct days of each month."""
    return ops.top_days_per_month(daily_max(spark, folder), k=2)


def month_ordered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid reading with its position in its month (day up, temperature down)."""
    return ops.month_ordered_readings(load_readings(spark, folder))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month, day and unpadded label of each valid reading."""
    return ops.date_parts(load_readings(spark, folder))


def monthly_climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much warmer or colder each month was than normal; bad lines go to a quarantine."""
    return jobs.monthly_climate_job(_lines(spark, folder), work_dir(spark, "climate-rejects"))


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    """All unbroken runs of days of 30 degrees and more."""
    return ops.heat_waves(daily_max(spark, folder))


def order_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the last valid reading up to its time."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_orderdate")
    return ops.with_last_reading(orders, "o_orderdate", load_readings(spark, folder)).drop("o_orderdate")


# DuckDB statements stating the same results, used as independent checks.
VALID_READINGS_SQL = r"""
WITH p AS (
  SELECT line_id, line, strpos(line, chr(9)) > 0 AS has_tab,
         split_part(line, chr(9), 1) AS f1,
         CASE WHEN strpos(line, chr(9)) > 0 THEN string_split(line, chr(9))[2] END AS f2
  FROM weather_lines
), q AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(f1, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN length(f2) > 0 THEN substr(f2, 1, length(f2) - 1) ELSE '' END AS num
  FROM p
)
SELECT line_id, line, has_tab, ts, num,
       CASE WHEN regexp_full_match(num, '-?[0-9]{1,9}') THEN CAST(num AS INTEGER) END AS temp
FROM q
"""

LOAD_READINGS_SQL = f"""
SELECT line_id, ts, temp FROM ({VALID_READINGS_SQL})
WHERE has_tab AND ts IS NOT NULL AND temp IS NOT NULL
"""

REJECTED_LINES_SQL = f"""
SELECT line_id, line,
       CASE WHEN NOT has_tab THEN 'no_tab' WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_temp' END AS reason
FROM ({VALID_READINGS_SQL})
WHERE NOT (has_tab AND ts IS NOT NULL AND temp IS NOT NULL)
"""

DAILY_MAX_SQL = f"""
SELECT CAST(ts AS DATE) AS day, max(temp) AS temp FROM ({LOAD_READINGS_SQL}) GROUP BY 1
"""

TOP_DAYS_PER_MONTH_SQL = f"""
SELECT year, month, rank, day, temp FROM (
  SELECT year(day) AS year, month(day) AS month, day(day) AS day, temp,
         row_number() OVER (PARTITION BY year(day), month(day) ORDER BY temp DESC, day) AS rank
  FROM ({DAILY_MAX_SQL})
) WHERE rank <= 2
"""

MONTH_ORDERED_READINGS_SQL = f"""
SELECT year(ts) AS year, month(ts) AS month,
       row_number() OVER (PARTITION BY year(ts), month(ts) ORDER BY day(ts), temp DESC) AS pos,
       day(ts) AS day, temp
FROM ({LOAD_READINGS_SQL})
"""

DATE_PARTS_SQL = f"""
SELECT line_id, year(ts) AS year, month(ts) AS month, day(ts) AS day,
       concat_ws('-', year(ts), month(ts), day(ts)) AS label
FROM ({LOAD_READINGS_SQL})
"""

MONTHLY_CLIMATE_REPORT_SQL = f"""
WITH d AS ({DAILY_MAX_SQL}),
m AS (SELECT year(day) AS year, month(day) AS month, count(*) AS days, avg(temp) AS mean_max FROM d GROUP BY 1, 2),
n AS (SELECT month(day) AS month, avg(temp) AS normal FROM d WHERE year(day) BETWEEN 1991 AND 2020 GROUP BY 1)
SELECT year, m.month, days, mean_max, normal, mean_max - normal AS anomaly FROM m LEFT JOIN n ON m.month = n.month
"""

HEAT_WAVES_SQL = f"""
SELECT min(day) AS start_day, max(day) AS end_day, count(*) AS days, max(temp) AS peak FROM (
  SELECT day, temp, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run FROM ({DAILY_MAX_SQL}) WHERE temp >= 30
) GROUP BY run
"""

ORDER_WEATHER_SQL = f"""
WITH r AS (SELECT ts, max(temp) AS temp FROM ({LOAD_READINGS_SQL}) GROUP BY ts)
SELECT o_orderkey, r.ts AS reading_ts, r.temp FROM orders ASOF LEFT JOIN r ON o_orderdate >= r.ts
"""
