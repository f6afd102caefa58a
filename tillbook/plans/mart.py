"""Jobs that build and store the per-store mart.

``build_store_mart`` parses the period bounds (``yyyyMMdd`` text or dates),
computes the whole mart beside the stored one, which readers leave only when the new
one is complete, so a failure never leaves a half-written or empty mart behind.  It returns
the mart's row count.  ``build_monthly_marts`` computes one mart per calendar
month; ``upsert_mart_history`` keeps marts of many periods in one table and
replaces one period's rows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date
from tillbook.operators.mart import MART_COLUMNS, build_mart, build_monthly_mart
from tillbook.plans import storage
from tillbook.schemas import MART
from tillbook.session import session_conf

HISTORY_KEY = ["period_start", "period_end"]

# Stored receipt lines, heads and coupons are all bucketed by ``billnum``.
# Letting a join on (billnum, material) use that partitioning, instead of
# demanding a partitioning on both keys, means the coupon-to-line match reads
# the line table's buckets in place: only the (far smaller) coupon side is
# shuffled, and the line table is never shuffled anywhere in the mart.
BUCKET_JOINS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass
class MartInputs:
    """The six tables the mart reads, and the receipt lines to match coupons to
    where those are not ``items``."""

    items: DataFrame
    heads: DataFrame
    traffic: DataFrame
    coupons: DataFrame
    promos: DataFrame
    stores: DataFrame
    coupon_items: DataFrame | None = None

    def mart(self, start, end, strict: bool = False) -> DataFrame:
        return build_mart(self.items, self.heads, self.traffic, self.coupons,
                          self.promos, self.stores, start, end, strict, self.coupon_items)


def sorted_mart(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("plant"))


def build_store_mart(spark: SparkSession, inputs: MartInputs, warehouse: str,
                     start="20210101", end="20210228", strict: bool = False) -> int:
    """Rebuild ``<warehouse>/mart_final`` for the closed period and return
    its row count."""
    lo, hi = as_date(start), as_date(end)
    mart = inputs.mart(lo, hi, strict).select(*MART_COLUMNS)
    target = f"{warehouse}/mart_final"
    with session_conf(spark, BUCKET_JOINS):
        storage.publish(mart.repartition(1), target)
    return storage.read_table(spark, target, MART).count()


def read_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    return sorted_mart(storage.read_table(spark, f"{warehouse}/mart_final", MART))


def monthly_marts(inputs: MartInputs, months: list[str]) -> DataFrame:
    """One mart per calendar month, each computed on its own, with ``month``
    in front; all months come from one pass over the inputs."""
    return build_monthly_mart(inputs.items, inputs.heads, inputs.traffic, inputs.coupons,
                              inputs.promos, inputs.stores, months)


def upsert_mart_history(spark: SparkSession, inputs: MartInputs, history_path: str,
                        periods: list[tuple]) -> None:
    """Merge the marts of closed periods ``(start, end)`` into the history
    table, in order: rows of the same period are replaced, rows of other
    periods kept.  The history is partitioned by period, so each replacement
    is a dynamic overwrite of that one partition.

    One job computes the marts, each period's once, so what they have in common
    is read and shuffled once: heads, and the lines of any date that coupons match."""
    periods = [(as_date(start), as_date(end)) for start, end in periods]
    marts = [inputs.mart(lo, hi).select(F.lit(lo).alias("period_start"), F.lit(hi).alias("period_end"), *MART_COLUMNS)
             for lo, hi in dict.fromkeys(periods)]
    with session_conf(spark, BUCKET_JOINS):
        staged_path = storage.stage(reduce(DataFrame.unionByName, marts), history_path + "_work", "periods")
    try:
        staged = spark.read.parquet(staged_path).select(*HISTORY_KEY, *MART_COLUMNS)
        for lo, hi in periods:
            mart = staged.where((F.col("period_start") == F.lit(lo)) & (F.col("period_end") == F.lit(hi)))
            storage.replace_partitions(mart.repartition(1), history_path, HISTORY_KEY)
    finally:
        storage.discard(spark, staged_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    df = spark.read.parquet(history_path)
    return df.select(F.col("period_start").cast("date"), F.col("period_end").cast("date"),
                     *[F.col(f.name).cast(f.dataType) for f in MART.fields])
