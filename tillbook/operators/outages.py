"""Silent visitor counters, and the receipts of their stores meanwhile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date, in_period
from tillbook.functions.sqltext import PERIOD, readings_sql
from tillbook.operators.traffic import readings

DAY = 86400
_CLOCK = r"^([01]\d|2[0-3])[0-5]\d[0-5]\d$"


def _seconds(day: Column, time: Column) -> Column:
    """Seconds since 1970 of a day and an ``HHMMSS`` time; NULL if either is none."""
    part = [F.substring(time, i, 2).cast("int") for i in (1, 3, 5)]
    return F.when(time.rlike(_CLOCK), F.unix_date(day).cast("long") * DAY + part[0] * 3600 + part[1] * 60 + part[2])


def _timestamp(seconds: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})")


def counter_outages(traffic: DataFrame, stores: DataFrame, heads: DataFrame, times: DataFrame, start, end,
                    hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` without a report of a known store's counter,
    with the receipts that the store closed in them.

    A counter reports at most once a second, so its reports fit in one row. Outages meet
    receipts by store and day, which splits both busy stores and long outages.
    """
    first, after = (as_date(d).toordinal() - dt.date(1970, 1, 1).toordinal() for d in (start, end))
    first, after = first * DAY, (after + 1) * DAY
    at = _seconds(F.col("day"), F.col("time"))
    known = stores.select("plant").distinct()
    points = F.array_sort(F.concat(F.array(F.lit(first).cast("long"), F.lit(after).cast("long")), F.collect_set(
        F.when((at >= first) & (at < after), at))))
    silent = (readings(traffic).where(F.col("frame_id").isNotNull()).join(known, "plant", "left_semi")
              .groupBy("plant", "frame_id").agg(points.alias("at"))
              .select("plant", "frame_id", F.inline(F.arrays_zip(
                  F.slice("at", F.lit(1), F.size("at") - 1).alias("since"),
                  F.slice("at", F.lit(2), F.size("at") - 1).alias("until"))))
              .where(F.col("until") - F.col("since") > hours * 3600))
    padded = F.when(F.length("time") == 5, F.concat(F.lit("0"), F.col("time"))).otherwise(F.col("time"))
    closed = (heads.where(in_period(F.col("calday"), start, end) & F.col("plant").isNotNull())
              .join(times.select("billnum", padded.alias("time")), "billnum")
              .select("plant", "billnum", F.unix_date("calday").alias("_day"), _seconds(F.col("calday"), F.col("time")).alias("_at"))
              .where(F.col("_at").isNotNull()).distinct())
    days = F.sequence(F.floor(F.col("since") / DAY).cast("int"), F.floor((F.col("until") - 1) / DAY).cast("int"))
    sold = (silent.withColumn("_day", F.explode(days)).join(closed, ["plant", "_day"])
            .where((F.col("_at") > F.col("since")) & (F.col("_at") < F.col("until")))
            .groupBy("plant", "frame_id", "since").agg(F.count_distinct("billnum").alias("receipts")))
    return silent.join(sold, ["plant", "frame_id", "since"], "left").select(
        "plant", "frame_id", _timestamp("since").alias("silent_from"), _timestamp("until").alias("silent_to"),
        F.floor((F.col("until") - F.col("since")) / 3600).alias("silent_hours"),
        F.coalesce("receipts", F.lit(0).cast("long")).alias("receipts"))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

_VALID = "'([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]'"
COUNTER_OUTAGES_SQL = f"""
WITH r AS (SELECT plant, frame_id, CASE WHEN day {PERIOD} AND regexp_full_match(time, {_VALID})
             THEN strptime(strftime(day, '%Y%m%d') || time, '%Y%m%d%H%M%S') END AS moment
           FROM ({readings_sql()}) WHERE frame_id IS NOT NULL AND plant IN (SELECT plant FROM stores)),
p AS (SELECT * FROM r WHERE moment IS NOT NULL UNION SELECT plant, frame_id, TIMESTAMP '2021-01-01' FROM r
      UNION SELECT plant, frame_id, TIMESTAMP '2021-03-01' FROM r),
o AS (SELECT plant, frame_id, moment AS since, lead(moment) OVER (PARTITION BY plant, frame_id ORDER BY moment) AS until FROM p),
b AS (SELECT h.plant, h.billnum, strptime(strftime(h.calday, '%Y%m%d') || lpad(t.time, 6, '0'), '%Y%m%d%H%M%S') AS moment
      FROM bills_head h JOIN bills_time t ON h.billnum = t.billnum
      WHERE length(t.time) > 4 AND regexp_full_match(lpad(t.time, 6, '0'), {_VALID}) AND h.calday {PERIOD})
SELECT o.plant, o.frame_id, since AS silent_from, until AS silent_to,
       epoch(until - since)::BIGINT // 3600 AS silent_hours, COUNT(DISTINCT b.billnum) AS receipts
FROM o LEFT JOIN b ON b.plant = o.plant AND b.moment > since AND b.moment < until
WHERE until - since > INTERVAL 24 HOUR GROUP BY ALL
"""
