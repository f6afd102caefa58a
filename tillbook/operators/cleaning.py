"""Cleaning deliveries before they are counted.

A row delivered twice counts twice in every total, and a counter that fails
reports its glitch value as visitors.  ``marked`` finds both in one grouping;
the rows to use and the rows set aside are two views of its result, so no
row gets lost between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY, count_dec, ratio
from tillbook.operators.mart import MART_COLUMNS
from tillbook.operators.sales import sales_by_store
from tillbook.operators.traffic import traffic_by_store

#: What a failing counter reports.
GLITCH = 9999
REPEATED, GLITCHED = "repeated row", "counter glitch"


def marked(table: DataFrame) -> DataFrame:
    """The different rows of ``table``, with ``removed`` (how many of their
    copies are not used) and ``reason``. NULLs are equal, and case and blanks
    count."""
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    glitch = F.coalesce(F.col("quantity") == GLITCH, F.lit(False)) if "quantity" in table.columns else F.lit(False)
    removed = F.when(glitch, F.col("_copies")).otherwise(F.col("_copies") - 1)
    return rows.select(*table.columns, removed.alias("removed"),
                       F.when(glitch, GLITCHED).when(removed > 0, REPEATED).alias("reason"))


def cleaned(table: DataFrame) -> DataFrame:
    """``table`` with every row once and without counter glitches."""
    return marked(table).where(~F.col("reason").eqNullSafe(GLITCHED)).select(*table.columns)


def set_aside(table: DataFrame) -> DataFrame:
    """The rows that ``cleaned`` leaves out, each with its ``reason`` and the
    number of copies ``removed``."""
    return marked(table).where(F.col("removed") > 0)


def removal_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and reason, how many rows of it were removed."""
    return reduce(DataFrame.unionByName, [
        removed.groupBy("reason").agg(F.sum("removed").alias("rows_removed"))
        .select(F.lit(name).alias("table_name"), "reason", "rows_removed") for name, removed in tables.items()])


def beside_raw(mart: DataFrame, items: DataFrame, heads: DataFrame, traffic: DataFrame, start, end) -> DataFrame:
    """A mart of cleaned tables with the sales and visitors that the tables as
    delivered give, as ``X_raw``."""
    sales = sales_by_store(items, heads, start, end)
    raw = sales.join(traffic_by_store(traffic, start, end), "plant", "full").select(
        "plant", F.col("turnover").cast(MONEY).alias("turnover_raw"),
        F.col("sold_materials").cast("int").alias("sold_materials_raw"),
        F.col("traffic").cast("int").alias("traffic_raw"),
        ratio(count_dec(F.col("bills_num") * 100), count_dec(F.col("traffic")), 2).alias("plant_cr_raw"))
    return mart.join(raw, "plant", "left").select(
        *MART_COLUMNS, "turnover_raw", "sold_materials_raw", "traffic_raw", "plant_cr_raw")
