"""The per-store mart for a closed period.

Each fact is reduced to one row per store before the stores are joined:
sales by the head's store and the line's date, visitors by the reading's
store and parsed date, coupons by the coupon's store and date.  Every row of
the store table yields one mart row (a repeated store repeats), and missing
values stay NULL.  The store-keyed aggregates are already hash-partitioned
by ``plant``; with adaptive execution on, Spark broadcasts whichever side
its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import MONTH_TAG, month_range
from tillbook.functions.money import MONEY, count_dec, ratio, round_money
from tillbook.functions.sqltext import (PERIOD, cents, discount_cents, div_half_up, readings_sql,
                                        surviving_coupons_sql)
from tillbook.operators.coupons import coupons_by_store
from tillbook.operators.sales import sales_by_store
from tillbook.operators.traffic import traffic_by_store

MART_COLUMNS = ["plant", "plant_txt", "turnover", "coupon_discount", "turnover_after_discount",
                "sold_materials", "bills_num", "traffic", "promo_materials",
                "promo_materials_percent", "materials_avg", "plant_cr", "bill_avg",
                "revenue_per_client_avg"]


def _divide(strict: bool):
    if strict:
        return lambda a, b, n: F.round(a / b, n).cast(MONEY)
    return ratio


def store_metrics(stores: DataFrame, sales: DataFrame, visitors: DataFrame,
                  coupon_totals: DataFrame, strict: bool = False,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Join the store-keyed aggregates to the stores and compute the ratios.

    ``strict`` divides with ``/`` so a zero divisor under a non-NULL
    numerator raises, as the stored table's host would; the default gives
    NULL instead.  ``by`` names extra key columns (such as the month) that
    ``stores`` and every aggregate carry; they lead the output.
    """
    div = _divide(strict)
    keys = [*by, "plant"]
    j = (stores.select(*by, "plant", F.col("txt").alias("plant_txt"))
         .join(sales, keys, "left")
         .join(visitors, keys, "left")
         .join(coupon_totals, keys, "left"))
    turnover = F.col("turnover")
    sold = F.col("sold_materials")
    bills = F.col("bills_num")
    visits = F.col("traffic")
    promo = F.col("promo_materials")
    discount = F.col("coupon_discount_exact").cast("decimal(36,18)")
    revenue = F.when(visits == 0, F.lit(0).cast(MONEY)).otherwise(div(turnover, count_dec(visits), 1))
    return j.select(
        *by, "plant", "plant_txt",
        turnover.cast(MONEY).alias("turnover"),
        round_money(discount, promo).alias("coupon_discount"),
        round_money(turnover.cast("decimal(35,18)") - discount, promo).alias("turnover_after_discount"),
        sold.cast("int").alias("sold_materials"),
        bills.cast("int").alias("bills_num"),
        visits.cast("int").alias("traffic"),
        promo.cast("int").alias("promo_materials"),
        div(count_dec(promo * 100), count_dec(sold), 1).alias("promo_materials_percent"),
        div(count_dec(sold), count_dec(bills), 2).alias("materials_avg"),
        div(count_dec(bills * 100), count_dec(visits), 2).alias("plant_cr"),
        div(turnover, count_dec(bills), 1).alias("bill_avg"),
        revenue.alias("revenue_per_client_avg"),
    )


def build_mart(items: DataFrame, heads: DataFrame, traffic: DataFrame, coupons: DataFrame,
               promos: DataFrame, stores: DataFrame, start, end, strict: bool = False,
               coupon_items: DataFrame | None = None) -> DataFrame:
    """The 14-column mart for the closed period ``[start, end]``.

    Coupons are matched to ``coupon_items`` if given, else to ``items``."""
    sales = sales_by_store(items, heads, start, end)
    visitors = traffic_by_store(traffic, start, end)
    matched = items if coupon_items is None else coupon_items
    coupon_totals = coupons_by_store(coupons, promos, matched, start, end).select(
        "plant", "promo_materials", "coupon_discount_exact")
    return store_metrics(stores, sales, visitors, coupon_totals, strict)


def build_monthly_mart(items: DataFrame, heads: DataFrame, traffic: DataFrame,
                       coupons: DataFrame, promos: DataFrame, stores: DataFrame,
                       months: list[str]) -> DataFrame:
    """The mart of each calendar month in ``months`` (``yyyy-MM``), each month
    computed on its own, with ``month`` in front, in one pass over the
    inputs: every aggregate is keyed by month and store, coupons keep one
    row per number within each month, and each store row is repeated once
    per month (an explode of the month list, not a join)."""
    months = sorted(set(months))
    lo, hi = month_range(months[0])[0], month_range(months[-1])[1]
    sales = sales_by_store(items, heads, lo, hi, months)
    visitors = traffic_by_store(traffic, lo, hi, months)
    coupon_totals = coupons_by_store(coupons, promos, items, lo, hi, months).select(
        MONTH_TAG, "plant", "promo_materials", "coupon_discount_exact")
    month_stores = stores.select(F.explode(F.array(*[F.lit(m) for m in months])).alias(MONTH_TAG),
                                 "plant", "txt")
    out = store_metrics(month_stores, sales, visitors, coupon_totals, by=(MONTH_TAG,))
    return out.withColumnRenamed(MONTH_TAG, "month")


# Reference SQL (DuckDB, tables as views under their names) for 2021-01-01..2021-02-28.

STORE_MART_SQL = f"""
WITH sales AS (
  SELECT h.plant, SUM(l.rpa_sat) AS turnover, SUM(l.qty) AS sold, COUNT(DISTINCT l.billnum) AS bills
  FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
  WHERE l.calday {PERIOD} GROUP BY h.plant),
visits AS (
  SELECT plant, SUM(quantity) AS traffic FROM ({readings_sql()}) WHERE day {PERIOD} GROUP BY plant),
cpn AS (
  SELECT plant, COUNT(material) AS promo_materials, SUM(disc18) AS disc18
  FROM ({surviving_coupons_sql()}) GROUP BY plant)
SELECT s.plant, s.txt AS plant_txt,
  sa.turnover::DECIMAL(17,2) AS turnover,
  {discount_cents('c.disc18')}::DECIMAL(17,2) AS coupon_discount,
  {discount_cents(cents('sa.turnover') + ' * 10000000000000000 - c.disc18')}::DECIMAL(17,2)
    AS turnover_after_discount,
  sa.sold::INTEGER AS sold_materials, sa.bills::INTEGER AS bills_num, v.traffic::INTEGER AS traffic,
  c.promo_materials::INTEGER AS promo_materials,
  {div_half_up('c.promo_materials * 100', 'sa.sold', 1)}::DECIMAL(17,2) AS promo_materials_percent,
  {div_half_up('sa.sold', 'sa.bills', 2)}::DECIMAL(17,2) AS materials_avg,
  {div_half_up('sa.bills * 100', 'v.traffic', 2)}::DECIMAL(17,2) AS plant_cr,
  {div_half_up(cents('sa.turnover'), 'sa.bills * 100', 1)}::DECIMAL(17,2) AS bill_avg,
  CASE WHEN v.traffic = 0 THEN 0::DECIMAL(17,2)
       ELSE {div_half_up(cents('sa.turnover'), 'v.traffic * 100', 1)}::DECIMAL(17,2) END
    AS revenue_per_client_avg
FROM stores s
LEFT JOIN sales sa ON s.plant = sa.plant
LEFT JOIN visits v ON s.plant = v.plant
LEFT JOIN cpn c ON s.plant = c.plant
ORDER BY s.plant NULLS LAST
"""
