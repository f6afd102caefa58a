"""Sales operators: receipt lines, their heads and per-store totals.

Lines are matched to every head with their receipt number, and a line
without a head is dropped.  The totals aggregate the lines of each receipt
before joining the heads: the per-receipt aggregate is already partitioned
by ``billnum``, so the join with the heads reuses that shuffle and the large
line table is never shuffled row by row.  A doubled head still doubles its
receipt's amounts, exactly as the line-by-line join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import in_period, month_group, prune_partitions, tag_months
from tillbook.functions.money import WIDE_MONEY
from tillbook.functions.sqltext import PERIOD

LINE_COLUMNS = ["billnum", "billitem", "material", "qty", "rpa_sat", "calday"]


def period_lines(items: DataFrame, start, end) -> DataFrame:
    """Receipt lines dated in the closed period (a stored table is pruned to
    the period's month partitions first)."""
    items = prune_partitions(items, start, end)
    return items.where(in_period(F.col("calday"), start, end))


def lines_with_store(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """Every line dated in the period paired with each head of its receipt."""
    lines = period_lines(items, start, end).select(*LINE_COLUMNS)
    return lines.join(heads.select("billnum", "plant"), "billnum").select(*LINE_COLUMNS, "plant")


def receipt_totals(items: DataFrame, start, end, by: tuple[str, ...] = ()) -> DataFrame:
    """Per receipt (and optionally per line day), the exact sum of line
    totals, the unit sum and the number of lines, over lines in the period.

    With more keys than the receipt, delivered lines are shuffled by receipt
    first, so the join with the heads needs no second shuffle of the totals. A
    stored table has that layout already."""
    lines = period_lines(items, start, end).where(F.col("billnum").isNotNull())
    if by and "month" not in items.columns:
        lines = lines.select("billnum", "rpa_sat", "qty", *by).repartition("billnum")
    return (lines.groupBy("billnum", *by)
            .agg(F.sum("rpa_sat").alias("turnover"),
                 F.sum("qty").alias("sold_materials"),
                 F.count(F.lit(1)).alias("lines")))


def receipts_with_store(items: DataFrame, heads: DataFrame, start, end,
                        by: tuple[str, ...] = ()) -> DataFrame:
    """Receipt totals paired with every head of the receipt."""
    totals = receipt_totals(items, start, end, by)
    return totals.join(heads.select("billnum", "plant"), "billnum")


def sales_by_store(items: DataFrame, heads: DataFrame, start, end,
                   months: list[str] | None = None) -> DataFrame:
    """Turnover, units and distinct receipts per head store (NULL store is a
    group of its own; stores unknown to the store table are kept).  With
    ``months``, per line month and head store, for those months only."""
    by = month_group(months)
    lines = tag_months(items, "calday", months)
    return (receipts_with_store(lines, heads, start, end, by)
            .groupBy(*by, "plant")
            .agg(F.sum("turnover").cast(WIDE_MONEY).alias("turnover"),
                 F.sum("sold_materials").alias("sold_materials"),
                 F.count_distinct("billnum").alias("bills_num")))


def store_daily_sales(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """Turnover, units and distinct receipts per head store and line day."""
    return (receipts_with_store(items, heads, start, end, by=("calday",))
            .where(F.col("plant").isNotNull())
            .groupBy("plant", "calday")
            .agg(F.sum("turnover").cast(WIDE_MONEY).alias("turnover"),
                 F.sum("sold_materials").alias("sold_materials"),
                 F.count_distinct("billnum").alias("bills_num")))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

SALES_BY_STORE_SQL = f"""
SELECT h.plant, SUM(l.rpa_sat)::DECIMAL(27,2) AS turnover, SUM(l.qty)::BIGINT AS sold_materials,
       COUNT(DISTINCT l.billnum) AS bills_num
FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
WHERE l.calday {PERIOD}
GROUP BY h.plant
"""

RECEIPT_LINES_WITH_STORE_SQL = f"""
SELECT l.billnum, l.billitem, l.material, l.qty, l.rpa_sat, l.calday, h.plant
FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
WHERE l.calday {PERIOD}
"""

STORE_DAILY_SALES_SQL = f"""
SELECT h.plant, l.calday, SUM(l.rpa_sat)::DECIMAL(27,2) AS turnover,
       SUM(l.qty)::BIGINT AS sold_materials, COUNT(DISTINCT l.billnum) AS bills_num
FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
WHERE l.calday {PERIOD} AND h.plant IS NOT NULL
GROUP BY h.plant, l.calday
"""
