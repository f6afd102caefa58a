"""Approximate summaries for dashboards over very large data.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), so a
store-day sketch can be stored and rolled up later; groups whose estimate is
small are recounted exactly, which keeps small counts exact at little cost.
Quantiles use Spark's rank-bounded ``percentile_approx``.  Heavy products come
from a frequent-items sketch (``approx_top_k``): every task keeps a bounded
number of products, and only the sketches reach the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.reports import receipt_values_by_store
from tillbook.operators.sales import period_lines, receipts_with_store

HLL_LG_K = 16
SMALL_GROUP = 200


def _distinct_estimate(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group, a sketch estimate of distinct ``value``; groups estimated
    at most ``SMALL_GROUP`` are recounted exactly."""
    est = (rows.groupBy(*keys)
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias("_est")))
    small = est.where(F.col("_est") <= SMALL_GROUP).select(*keys)
    exact = (rows.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(value).alias("_exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(name)))


def receipts_per_store_day(items, heads, start, end) -> DataFrame:
    """Estimated distinct receipts per head store and line day."""
    pairs = (receipts_with_store(items, heads, start, end, by=("calday",))
             .where(F.col("plant").isNotNull())
             .select("plant", "calday", "billnum"))
    return _distinct_estimate(pairs, ["plant", "calday"], "billnum", "receipts_est")


def distinct_materials_per_store(items, heads, start, end) -> DataFrame:
    """Estimated distinct products sold per head store."""
    per_bill = (period_lines(items, start, end)
                .where(F.col("billnum").isNotNull() & F.col("material").isNotNull())
                .select("billnum", "material").distinct())
    pairs = (per_bill.join(heads.select("billnum", "plant"), "billnum")
             .where(F.col("plant").isNotNull()).select("plant", "material"))
    return _distinct_estimate(pairs, ["plant"], "material", "materials_est")


def bill_value_quantiles(items, heads, start, end, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile receipt value per store, each an actual
    receipt value whose rank is within ``n/accuracy`` of the exact one."""
    values = receipt_values_by_store(items, heads, start, end)
    return (values.groupBy("plant")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"))
            .select("plant", "receipts", F.col("q")[0].cast("double").alias("p50_est"),
                    F.col("q")[1].cast("double").alias("p90_est")))


def heavy_materials(items, start, end, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Products on at least ``phi`` of the period's lines, with line counts
    off by less than ``eps`` of all lines; none below ``phi - eps`` reported."""
    lines = period_lines(items, start, end).where(F.col("material").isNotNull())
    # A sketch of n items is off by at most 3.5 / n of the lines; half of eps is
    # kept for the choice.
    tracked = math.ceil(7 / eps)
    found = lines.agg(F.count(F.lit(1)).alias("all_lines"),
                      F.expr(f"approx_top_k(material, {math.ceil(1 / (phi - eps))}, {tracked})").alias("top"))
    return (found.select("all_lines", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.lit(phi - eps / 2) * F.col("all_lines"))
            .select(F.col("top.item").alias("material"), F.col("top.count").cast("double").alias("lines_est")))
