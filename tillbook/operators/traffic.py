"""Visitor-counter operators over raw readings with day-first text dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import (as_date, in_period, month_group, parse_day_first,
                                      prune_partitions, tag_months)
from tillbook.functions.sqltext import PERIOD, day_first, readings_sql


def readings(traffic: DataFrame) -> DataFrame:
    """Readings with the fixed-width padding dropped and the date parsed:
    plant, day, time, frame_id, quantity.  Readings already stored with a
    parsed date keep it."""
    date_is_parsed = dict(traffic.dtypes).get("date") == "date"
    day = F.col("date") if date_is_parsed else parse_day_first(F.col("date"))
    return traffic.select(F.rtrim("plant").alias("plant"),
                          day.alias("day"),
                          F.col("time"),
                          F.rtrim("frame_id").alias("frame_id"),
                          F.col("quantity"))


def period_readings(traffic: DataFrame, start, end) -> DataFrame:
    """Readings whose parsed day lies in the closed period (a stored table is
    pruned to the period's month partitions first)."""
    traffic = prune_partitions(traffic, start, end)
    return readings(traffic).where(in_period(F.col("day"), start, end))


def traffic_by_store(traffic: DataFrame, start, end, months: list[str] | None = None) -> DataFrame:
    """Visitors per store over the period; unknown stores included.  With
    ``months``, per month of the reading and store, for those months only."""
    return (tag_months(period_readings(traffic, start, end), "day", months)
            .groupBy(*month_group(months), "plant")
            .agg(F.sum("quantity").alias("traffic")))


def traffic_by_store_day(traffic: DataFrame, start, end) -> DataFrame:
    """Visitors per store and day over the period."""
    return (period_readings(traffic, start, end)
            .groupBy("plant", "day")
            .agg(F.sum("quantity").alias("traffic")))


def month_slice(traffic: DataFrame, month: str) -> DataFrame:
    """Readings of one calendar month ``yyyy-MM``, half-open, date parsed."""
    first = as_date(f"{month}-01")
    r = readings(traffic).withColumnRenamed("day", "date")
    return (r.where((F.col("date") >= F.lit(first))
                    & (F.col("date") < F.add_months(F.lit(first), 1)))
             .select("plant", "date", "time", "frame_id", "quantity"))


def date_parse_report(traffic: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text, the date it denotes and its readings."""
    return (traffic.where(F.col("date").isNotNull())
            .groupBy(F.col("date").alias("date_text"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .select("date_text", parse_day_first(F.col("date_text")).alias("parsed"), "readings"))


def hourly_profile(traffic: DataFrame, start, end) -> DataFrame:
    """Readings and visitors per store and hour of day; times that are not
    six digits with an hour 00-23 are left out."""
    r = period_readings(traffic, start, end)
    hour = F.substring("time", 1, 2).cast("int")
    return (r.where(F.col("time").rlike(r"^[0-9]{6}$") & (hour <= 23))
             .groupBy("plant", hour.alias("hour"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.sum("quantity").alias("visitors")))


def counter_coverage(traffic: DataFrame, start, end) -> DataFrame:
    """Per counter: plants it reported for, period days with and without a
    reading, and visitors in the period."""
    lo, hi = as_date(start), as_date(end)
    period_days = (hi - lo).days + 1
    r = readings(traffic)
    in_p = in_period(F.col("day"), lo, hi)
    return (r.groupBy("frame_id")
             .agg(F.count_distinct("plant").alias("plants"),
                  F.count_distinct(F.when(in_p, F.col("day"))).alias("days_reported"),
                  F.sum(F.when(in_p, F.col("quantity"))).alias("visitors"))
             .select("frame_id", "plants", "days_reported",
                     (F.lit(period_days) - F.col("days_reported")).cast("bigint").alias("days_missing"),
                     "visitors"))


def duplicate_readings(traffic: DataFrame) -> DataFrame:
    """Readings delivered more than once as exact copies, with the visitors
    the copies add."""
    cols = ["plant", "date", "time", "frame_id", "quantity"]
    return (traffic.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(*cols, "copies",
                    (F.col("quantity").cast("bigint") * (F.col("copies") - 1)).alias("extra_visitors")))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

_READINGS = readings_sql()

TRAFFIC_BY_STORE_SQL = f"""
WITH r AS ({_READINGS})
SELECT plant, SUM(quantity)::BIGINT AS traffic FROM r WHERE day {PERIOD} GROUP BY plant
"""

TRAFFIC_MONTH_SLICE_SQL = f"""
WITH r AS ({_READINGS})
SELECT plant, day AS date, time, frame_id, quantity FROM r
WHERE day >= DATE '2021-02-01' AND day < DATE '2021-03-01'
"""

TRAFFIC_DATE_PARSE_SQL = f"""
SELECT date AS date_text, {day_first('date')} AS parsed, COUNT(*) AS readings
FROM traffic WHERE date IS NOT NULL GROUP BY date
"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH r AS ({_READINGS})
SELECT plant, CAST(substr(time, 1, 2) AS INTEGER) AS hour, COUNT(*) AS readings,
       SUM(quantity)::BIGINT AS visitors
FROM r
WHERE day {PERIOD} AND regexp_full_match(time, '[0-9]{{6}}') AND CAST(substr(time, 1, 2) AS INTEGER) <= 23
GROUP BY 1, 2
"""

COUNTER_COVERAGE_SQL = f"""
WITH r AS ({_READINGS})
SELECT frame_id, COUNT(DISTINCT plant) AS plants,
       COUNT(DISTINCT CASE WHEN day {PERIOD} THEN day END) AS days_reported,
       59 - COUNT(DISTINCT CASE WHEN day {PERIOD} THEN day END) AS days_missing,
       SUM(CASE WHEN day {PERIOD} THEN quantity END)::BIGINT AS visitors
FROM r GROUP BY frame_id
"""

TRAFFIC_DUPLICATE_READINGS_SQL = """
SELECT plant, date, time, frame_id, quantity, COUNT(*) AS copies,
       (quantity * (COUNT(*) - 1))::BIGINT AS extra_visitors
FROM traffic GROUP BY plant, date, time, frame_id, quantity HAVING COUNT(*) >= 2
"""
