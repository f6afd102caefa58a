"""Small stored summaries that answer questions about any period.

A summary per store and day holds two HyperLogLog sketches, of its receipts and of its
products. Sketches of several days can be merged, and what occurs on more than one
day still counts once, so distinct numbers of any period need no receipt lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date, in_period
from tillbook.operators.sales import lines_with_store
from tillbook.plans import storage

#: Binary logarithm of a sketch's registers: 16 KB at most, standard error 0.8 percent.
SIZE = 14
FIELDS = "plant string, receipts binary, materials binary, calday date"


def store_days(items: DataFrame, heads: DataFrame, path: str, start, end, size: int = SIZE) -> None:
    """Summarize every store and day of the period, replacing the days' summaries."""
    lines = lines_with_store(items, heads, start, end).where(F.col("plant").isNotNull())
    days = lines.groupBy("plant", "calday").agg(F.hll_sketch_agg("billnum", size).alias("receipts"),
                                                F.hll_sketch_agg("material", size).alias("materials"))
    storage.replace_partitions(days.repartition("calday"), path, ["calday"])


def distinct_counts(spark: SparkSession, path: str, periods: list[tuple]) -> DataFrame:
    """Estimated distinct receipts and products per closed period and store, from the
    summaries alone."""
    wanted = F.array(*[F.struct(F.lit(as_date(a)).alias("period_start"), F.lit(as_date(b)).alias("period_end"))
                       for a, b in periods])
    day = F.col("calday")
    within = F.filter(wanted, lambda p: day.between(p["period_start"], p["period_end"]))
    days = spark.read.schema(FIELDS).parquet(path).where(
        in_period(day, min(as_date(a) for a, _ in periods), max(as_date(b) for _, b in periods)))
    return (days.select("plant", "receipts", "materials", F.inline(within))
            .groupBy("period_start", "period_end", "plant")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("receipts")).cast("double").alias("receipts_est"),
                 F.hll_sketch_estimate(F.hll_union_agg("materials")).cast("double").alias("materials_est")))
