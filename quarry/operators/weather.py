"""Temperature readings: strict parsing, quarantine, daily maxima and top days per month.

A reading line is ``yyyy-MM-dd HH:mm:ss<TAB><integer><unit>``. Parsing is strict: the
time must be zero-padded and name a real calendar time, and the temperature is an
optional ``-`` and 1 to 9 ASCII digits followed by exactly one unit character. Nothing
is trimmed. Lines that fail go to a quarantine with a reason instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import date_label

# Zero-padded time; seconds stop at 59 because make_timestamp would roll 60 over.
_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
_TEMP_SHAPE = r"\A-?[0-9]{1,9}\z"

# Largest run of month positions expanded from one row in one step.
POSITION_CHUNK = 65536


def parse_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ts`` (TIMESTAMP_NTZ), ``temp`` (INT) and ``reason`` to every line.

    ``reason`` is NULL for a valid line, else ``no_tab``, ``bad_time`` or ``bad_temp``.
    """
    line = F.col(line_col)
    first = F.substring_index(line, "\t", 1)
    second = F.get(F.split(line, "\t", -1), 1)
    number = F.substring(second, F.lit(1), F.greatest(F.length(second) - 1, F.lit(0)))
    shaped = first.rlike(_TIME_SHAPE)
    ts = F.when(
        shaped,
        F.try_make_timestamp_ntz(
            first.substr(1, 4).cast("int"),
            first.substr(6, 2).cast("int"),
            first.substr(9, 2).cast("int"),
            first.substr(12, 2).cast("int"),
            first.substr(15, 2).cast("int"),
            first.substr(18, 2).cast("int"),
        ),
    )
    temp_ok = number.rlike(_TEMP_SHAPE)
    reason = (
        F.when(F.instr(line, "\t") == 0, F.lit("no_tab"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(~temp_ok, F.lit("bad_temp"))
    )
    return lines.withColumns(
        {
            "ts": ts,
            "temp": F.when(temp_ok, number.cast("int")),
            "reason": reason,
        }
    )


def load_readings(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Valid readings: ``line_id, ts, temp``; repeated lines stay."""
    return (
        parse_readings(lines.select(id_col, line_col), line_col)
        .filter(F.col("reason").isNull())
        .select(F.col(id_col).alias("line_id"), "ts", "temp")
    )


def rejected_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Invalid readings with their reason: ``line_id, line, reason``."""
    return (
        parse_readings(lines.select(id_col, line_col), line_col)
        .filter(F.col("reason").isNotNull())
        .select(F.col(id_col).alias("line_id"), F.col(line_col).alias("line"), "reason")
    )


def daily_max(readings: DataFrame, ts: str = "ts", value: str = "temp") -> DataFrame:
    """Highest value of each calendar day: ``day DATE, temp``.

    A plain grouped maximum, so each task pre-aggregates before the shuffle.
    """
    return readings.groupBy(F.to_date(ts).alias("day")).agg(F.max(value).alias("temp"))


def top_days_per_month(daily: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` hottest distinct days of each month from daily maxima.

    Days rank by temperature descending, the earlier day first on ties. A month has at
    most 31 daily rows, and the literal rank bound lets Spark keep only the top rows
    of each month before the shuffle.
    """
    by_month = Window.partitionBy("year", "month").orderBy(F.desc("temp"), F.asc("day"))
    return (
        daily.select(
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            F.dayofmonth("day").alias("day"),
            F.col("temp"),
        )
        .withColumn("rank", F.row_number().over(by_month))
        .filter(F.col("rank") <= k)
        .select("year", "month", "rank", "day", "temp")
    )


def month_ordered_readings(readings: DataFrame, ts: str = "ts", value: str = "temp") -> DataFrame:
    """Every reading with its 1-based position inside its month.

    The order is day ascending, then temperature descending. Readings equal in day and
    temperature are interchangeable, so instead of sorting a whole month in one task
    (a single month could hold a large share of the data), this counts readings per
    ``(year, month, day, temp)`` with map-side combining, runs a cumulative sum over
    those few counts, and expands each count back into its run of positions.
    """
    counts = readings.groupBy(
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.col(value).alias("temp"),
    ).agg(F.count(F.lit(1)).alias("n"))
    in_month = (
        Window.partitionBy("year", "month")
        .orderBy(F.asc("day"), F.desc("temp"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ends = counts.withColumn("end", F.sum("n").over(in_month)).withColumn("start", F.col("end") - F.col("n") + 1)
    # Runs longer than one chunk are cut into chunks that are spread over tasks before
    # they are expanded, so no single array or task holds a huge run of positions.
    chunks = ends.select(
        "year", "month", "day", "temp", "end",
        F.explode(
            F.sequence(F.col("start"), F.col("end"), F.lit(POSITION_CHUNK).cast("long"))
        ).alias("from"),
    ).repartition("year", "month", "day", "temp", "from")
    return chunks.select(
        "year",
        "month",
        F.explode(
            F.sequence(F.col("from"), F.least(F.col("end"), F.col("from") + POSITION_CHUNK - 1)).cast("array<int>")
        ).alias("pos"),
        "day",
        "temp",
    )


def date_parts(readings: DataFrame, ts: str = "ts") -> DataFrame:
    """``line_id, year, month, day, label`` with an unpadded ``y-M-d`` label."""
    return readings.select(
        "line_id",
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        date_label(ts).alias("label"),
    )


def route_of(year: Column | str, month: Column | str, outputs: int = 3) -> Column:
    """Output number of a reading: ``(year + month) mod outputs``."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.pmod(y + m, F.lit(outputs)).cast("int")


def monthly_climate(daily: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """``year, month, days, mean_max, normal, anomaly`` from daily maxima.

    ``normal`` is the mean of all daily maxima of the same calendar month in the reference
    years, each day weighing the same; it and ``anomaly`` are NULL when those years have no
    such day. The maxima are read once: months are summed up first, and the normals come from
    these few sums.
    """
    months = daily.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("temp").alias("total")
    )
    reference, same_month = F.col("year").between(first_year, last_year), Window.partitionBy("month")
    normal = F.sum(F.when(reference, F.col("total"))).over(same_month) / F.sum(F.when(reference, F.col("days"))).over(same_month)
    mean = F.col("total") / F.col("days")
    return months.select("year", "month", "days", mean.alias("mean_max"), normal.alias("normal")).withColumn(
        "anomaly", F.col("mean_max") - F.col("normal")
    )


def heat_waves(daily: DataFrame, threshold: int = 30) -> DataFrame:
    """``start_day, end_day, days, peak``: unbroken runs of days with a maximum from ``threshold`` on.

    Numbered in order, the days of a run all lie equally far after their number. The numbering
    needs one sorted sequence, which holds one row per calendar day at most.
    """
    number = F.row_number().over(Window.orderBy("day"))
    runs = daily.where(F.col("temp") >= threshold).withColumn("_run", F.date_sub("day", number))
    return runs.groupBy("_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("temp").alias("peak"),
    ).drop("_run")


def with_last_reading(rows: DataFrame, at: str, readings: DataFrame) -> DataFrame:
    """Add ``reading_ts`` and ``temp``: the latest reading at or before the time in column ``at``.

    However old it is; of readings with the same time the highest temperature counts. Both are
    NULL if there is none or no time. Readings (``ts``, ``temp``) have whole seconds, so times
    are asked for in whole seconds and once each: a day has 86,400 of them, however many rows
    there are. Each day is searched on its own, and starts with the last reading of the days
    before it.
    """
    asked = F.expr(f"`{at}`::timestamp_ntz - make_dt_interval(0, 0, 0, extract(second from `{at}`) % 1)")
    rows = rows.withColumn("_at", asked)
    reading = F.struct("ts", "temp")
    times = (
        rows.where(F.col("_at").isNotNull()).select("_at", F.lit(None).cast("struct<ts:timestamp_ntz,temp:int>").alias("reading"), F.lit(True).alias("asked"))
        .unionAll(readings.select("ts", reading, F.lit(False)))
        .groupBy("_at").agg(F.max("reading").alias("reading"), F.bool_or("asked").alias("asked"))
        .withColumn("day", F.to_date("_at"))
    )
    # one row per calendar day at most
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = times.groupBy("day").agg(F.max("reading").alias("last")).select("day", F.last("last", True).over(earlier).alias("before"))
    same_day = Window.partitionBy("day").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = times.withColumn("reading", F.last("reading", True).over(same_day)).where("asked").join(days, "day")
    found = found.select("_at", F.coalesce("reading", "before").alias("_found"))
    return rows.drop("reading_ts", "temp").join(found, "_at", "left").select(
        *[F.col(c) for c in rows.columns if c not in ("_at", "reading_ts", "temp")],
        F.col("_found.ts").alias("reading_ts"), F.col("_found.temp").alias("temp"),
    )
