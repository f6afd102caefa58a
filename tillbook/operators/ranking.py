"""Global ranks without a single-task window.

A window with an ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here the distinct values are cut into ranges at approximate
quantiles, each range ranks its own values in a partitioned window, and a
range's offset is the number of distinct values in the ranges before it.
Only the range bounds (at most ``max_ranges`` values) reach the driver, and
only one count per range is windowed globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_RANGES = 256


def dense_rank_desc(df: DataFrame, value: str, name: str,
                    max_ranges: int = MAX_RANGES) -> DataFrame:
    """``df`` with ``name``: the dense rank of ``value`` in descending order,
    NULL ranked after every other value."""
    values = df.select(value).distinct()
    spark = df.sparkSession
    ranges = max(1, min(max_ranges, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = []
    if cuts:
        row = values.agg(F.percentile_approx(value, cuts, 10000).alias("b")).first()
        bounds = sorted(set(row["b"] or []))
    v = F.col(value)
    if bounds:
        above = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b >= v))
    else:
        above = F.lit(0)
    # Range 0 holds the largest values; NULL gets a range of its own, last.
    tagged = values.withColumn("_range", F.when(v.isNull(), len(bounds) + 1).otherwise(above))
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(F.desc(value))))
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = (local.join(F.broadcast(offsets), "_range")
              .select(F.col(value).alias("_value"),
                      (F.col("_offset") + F.col("_local")).cast("int").alias(name)))
    return (df.join(ranked, v.eqNullSafe(F.col("_value")))
              .drop("_value"))
