"""Turnover at every level of detail, and where delivered turnover goes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_period
from tillbook.functions.money import WIDE_MONEY
from tillbook.functions.sqltext import PERIOD
from tillbook.operators.sales import period_lines
from tillbook.session import spread

LEVELS = ("plant", "week", "material")
# Every choice of LEVELS by the sort order of a receipt's rows that keeps its values together.
SORTED_LEVELS = {
    ("plant", "week", "material"): ("total", "plant", "plant+week", "plant+week+material"),
    ("week", "material", "plant"): ("week", "week+material"),
    ("material", "plant", "week"): ("material", "plant+material"),
}


def _mark_first_rows(rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``first:<level>`` per level: is this the receipt's first
    row with its values?"""
    for order, levels in SORTED_LEVELS.items():
        before = F.lag(F.struct(*LEVELS)).over(Window.partitionBy("billnum").orderBy(*order))
        rows = rows.withColumn("before", before).withColumns({f"first:{level}": reduce(
            Column.__or__, [~F.col(n).eqNullSafe(F.col(f"before.{n}")) for n in LEVELS if n in level],
            F.col("before").isNull()) for level in levels}).drop("before")
    return rows


def sales_at_every_level(items: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """Turnover, units and distinct receipts by every choice among store, week and
    product, from single combinations up to the total.

    Columns that a level does not use are NULL, and so is a missing store or product
    where it does; ``level`` tells the two apart. All rows of a receipt lie in one
    partition, where its first row in each combination is marked by sorting. Receipts
    are then counted by their marks, so no task holds a table of receipts and levels.
    """
    lines = (period_lines(items, start, end).where(F.col("billnum").isNotNull())
             .select("billnum", "material", F.date_trunc("week", "calday").cast("date").alias("week"),
                     "rpa_sat", "qty"))
    rows = _mark_first_rows(spread(lines, "billnum").join(heads.select("billnum", "plant"), "billnum"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"first:{level}").alias("first"))
                       for names in SORTED_LEVELS.values() for level in names])
    return (rows.select("rpa_sat", "qty", *LEVELS, F.inline(levels))
            .select("level", "first", "rpa_sat", "qty",
                    *[F.when(F.contains("level", F.lit(n)), F.col(n)).alias(n) for n in LEVELS])
            .groupBy("level", *LEVELS)
            .agg(F.sum("rpa_sat").cast(WIDE_MONEY).alias("turnover"),
                 F.sum("qty").alias("sold_materials"), F.count_if("first").alias("bills_num")))


def turnover_reconciliation(items: DataFrame, heads: DataFrame, stores: DataFrame, start, end) -> DataFrame:
    """From all delivered turnover to the mart's total, step by step.

    Lines are summed per receipt, and heads are counted per receipt by what becomes of
    them, so the two meet once with one row per receipt each.
    """
    inside = F.coalesce(in_period(F.col("calday"), start, end), F.lit(False))
    receipts = items.groupBy("billnum").agg(
        F.count(F.lit(1)).alias("all_lines"), F.sum("rpa_sat").alias("all_turnover"),
        F.count_if(inside).alias("lines"), F.sum(F.when(inside, F.col("rpa_sat"))).alias("turnover"))
    known = stores.where(F.col("plant").isNotNull()).groupBy("plant").agg(F.count(F.lit(1)).alias("stores"))
    fates = (heads.join(known, "plant", "left").groupBy("billnum").agg(
        F.count(F.lit(1)).alias("heads"), F.count_if(F.col("plant").isNull()).alias("no_store"),
        F.count_if(F.col("plant").isNotNull() & F.col("stores").isNull()).alias("unknown"),
        F.coalesce(F.sum(F.col("stores") - 1), F.lit(0)).alias("repeated")))
    # How often each line of a receipt counts at every step.
    heads_found = F.coalesce("heads", F.lit(0))
    steps = [("no head", F.when(heads_found == 0, -1).otherwise(0)),
             ("repeated heads", F.greatest(heads_found - 1, F.lit(0))),
             ("no store", -F.coalesce("no_store", F.lit(0))), ("unknown store", -F.coalesce("unknown", F.lit(0))),
             ("repeated stores", F.coalesce("repeated", F.lit(0)))]

    def money(total: Column) -> Column:
        return F.coalesce(total, F.lit(0)).cast(WIDE_MONEY)

    sums = receipts.join(fates, "billnum", "left").agg(
        F.sum("all_lines").alias("n1"), money(F.sum("all_turnover")).alias("t1"),
        F.sum(F.col("lines") - F.col("all_lines")).alias("n2"),
        (money(F.sum("turnover")) - money(F.sum("all_turnover"))).alias("t2"),
        *[part for i, (_, times) in enumerate(steps, 3) for part in (
            F.sum(F.col("lines") * times).alias(f"n{i}"),
            money(F.sum(F.col("turnover") * times.cast("decimal(10,0)"))).alias(f"t{i}"))])
    rows = [(i, name, F.coalesce(f"n{i}", F.lit(0)), money(F.col(f"t{i}")))
            for i, name in enumerate(["delivered", "outside period", *[n for n, _ in steps]], 1)]
    rows.append((8, "mart", sum(r[2] for r in rows), sum(r[3] for r in rows)))
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(name).alias("item"), n.cast("long").alias("lines"),
                 t.cast(WIDE_MONEY).alias("turnover")) for i, name, n, t in rows])))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

SALES_AT_EVERY_LEVEL_SQL = f"""
WITH p AS (SELECT h.plant, date_trunc('week', l.calday)::DATE AS week, l.material, l.rpa_sat, l.qty, l.billnum
           FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum WHERE l.calday {PERIOD})
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(plant) = 0 THEN 'plant' END,
         CASE WHEN grouping(week) = 0 THEN 'week' END, CASE WHEN grouping(material) = 0 THEN 'material' END), ''),
         'total') AS level,
       plant, week, material, SUM(rpa_sat)::DECIMAL(27,2) AS turnover, SUM(qty)::BIGINT AS sold_materials,
       COUNT(DISTINCT billnum) AS bills_num
FROM p GROUP BY CUBE (plant, week, material) HAVING COUNT(*) > 0
"""

TURNOVER_RECONCILIATION_SQL = f"""
WITH l AS (SELECT *, row_number() OVER () AS line, coalesce(calday {PERIOD}, false) AS inside FROM bills_item),
p AS (SELECT l.line, l.rpa_sat, h.plant, row_number() OVER (PARTITION BY l.line) AS nth
      FROM l JOIN bills_head h ON l.billnum = h.billnum WHERE l.inside),
k AS (SELECT plant, COUNT(*) AS n FROM stores WHERE plant IS NOT NULL GROUP BY 1),
s AS (
  SELECT 1 AS step, 'delivered' AS item, 1 AS times, rpa_sat FROM l
  UNION ALL SELECT 2, 'outside period', -1, rpa_sat FROM l WHERE NOT inside
  UNION ALL SELECT 3, 'no head', -1, rpa_sat FROM l WHERE inside AND line NOT IN (SELECT line FROM p)
  UNION ALL SELECT 4, 'repeated heads', 1, rpa_sat FROM p WHERE nth > 1
  UNION ALL SELECT 5, 'no store', -1, rpa_sat FROM p WHERE plant IS NULL
  UNION ALL SELECT 6, 'unknown store', -1, rpa_sat FROM p WHERE plant IS NOT NULL AND plant NOT IN (SELECT plant FROM k)
  UNION ALL SELECT 7, 'repeated stores', n - 1, rpa_sat FROM p JOIN k USING (plant) WHERE n > 1),
every(step, item) AS (VALUES (1, 'delivered'), (2, 'outside period'), (3, 'no head'), (4, 'repeated heads'),
                             (5, 'no store'), (6, 'unknown store'), (7, 'repeated stores'))
SELECT every.step, every.item, coalesce(SUM(times), 0)::BIGINT AS lines,
       coalesce(SUM(times * rpa_sat), 0)::DECIMAL(27,2) AS turnover
FROM every LEFT JOIN s ON every.step = s.step GROUP BY 1, 2
UNION ALL SELECT 8, 'mart', coalesce(SUM(times), 0)::BIGINT, coalesce(SUM(times * rpa_sat), 0)::DECIMAL(27,2) FROM s
"""
