"""Visitor forecast per store and day.

A seasonal-naive forecast: each day after the loaded period gets the median
of the store's daily visitor totals on the same weekday, taken over the last
days of the period on which the store counted anyone.  The median shrugs off a day inflated by a counter
glitch or deflated by a silent counter.  Daily totals are built with a
``groupBy`` and the profile with one more, so only one row per store and
weekday remains before the forecast days are generated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date
from tillbook.operators.traffic import period_readings


def weekday_forecast(traffic: DataFrame, start, end, horizon_days: int = 28,
                     history_weeks: int = 4) -> DataFrame:
    """Forecast visitors for the ``horizon_days`` after ``end``: plant, day,
    visitors_forecast, history_days (days the weekday median used)."""
    lo, hi = as_date(start), as_date(end)
    daily = (period_readings(traffic, lo, hi)
             .where(F.col("plant").isNotNull())
             .groupBy("plant", "day")
             .agg(F.sum("quantity").alias("visitors"))
             .where(F.col("visitors").isNotNull()))
    # One row per store and day, so a weekday's rows are few.
    latest = Window.partitionBy("plant", "weekday").orderBy(F.desc("day"))
    recent = (daily.withColumn("weekday", F.dayofweek("day"))
              .withColumn("_nth", F.row_number().over(latest)).where(F.col("_nth") <= history_weeks))
    profile = (recent.groupBy("plant", "weekday")
               .agg(F.percentile("visitors", 0.5).alias("visitors_forecast"),
                    F.count(F.lit(1)).alias("history_days")))
    days = F.sequence(F.lit(hi + dt.timedelta(days=1)), F.lit(hi + dt.timedelta(days=horizon_days)))
    plants = profile.select("plant").distinct()
    horizon = plants.select("plant", F.explode(days).alias("day"))
    return (horizon.withColumn("weekday", F.dayofweek("day"))
            .join(profile, ["plant", "weekday"], "left")
            .select("plant", "day", F.col("visitors_forecast").cast("double"),
                    F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days")))
