"""Reports that put a period beside the same dates a year earlier."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date, in_period
from tillbook.functions.money import WIDE_MONEY, ratio
from tillbook.plans.mart import MartInputs
from tillbook.schemas import MART

METRICS = [f.name for f in MART.fields if f.name not in ("plant", "plant_txt")]


def year_before(day: dt.date) -> dt.date:
    """The same date a year earlier; 29 February becomes the 28th."""
    if (day.month, day.day) == (2, 29):
        day = day.replace(day=28)
    return day.replace(year=day.year - 1)


def _both_years(inputs: MartInputs, start, end) -> DataFrame:
    """Per known store, the mart of the period and, as ``X_before``, that of the
    earlier one."""
    lo, hi = as_date(start), as_date(end)
    # One row per store code, so repeated store rows do not multiply.
    plants = inputs.stores.where(F.col("plant").isNotNull()).groupBy("plant").agg(F.min("txt").alias("txt"))
    single = replace(inputs, stores=plants)
    later = single.mart(lo, hi).select("plant", *METRICS)
    earlier = single.mart(year_before(lo), year_before(hi)).select(
        "plant", *[F.col(m).alias(f"{m}_before") for m in METRICS])
    return later.join(earlier, "plant")


def mart_year_over_year(inputs: MartInputs, start, end) -> DataFrame:
    """Every row of the store table with each mart metric of the period, of the
    year before, and the change; what is missing in either year has no change."""
    changes = [c for m in METRICS for c in (
        F.col(m), F.col(f"{m}_before"), (F.col(m) - F.col(f"{m}_before")).alias(f"{m}_change"))]
    stores = inputs.stores.select("plant", F.col("txt").alias("plant_txt"))
    return stores.join(_both_years(inputs, start, end), "plant", "left").select("plant", "plant_txt", *changes)


def turnover_drivers(inputs: MartInputs, start, end) -> DataFrame:
    """Each store's change in turnover, split into what more or fewer visitors,
    a different share of them that buys, and a different receipt value gave."""
    def figures(name: str, kind: str):
        return F.col(f"{name}_before").cast(kind), F.col(name).cast(kind)

    (r0, r1), (n0, n1), (t0, t1) = (figures("turnover", "decimal(17,2)"), figures("bills_num", "decimal(10,0)"),
                                    figures("traffic", "decimal(10,0)"))
    known = (r0 + r1 + n0 + n1 + t0 + t1).isNotNull() & (t0 != 0)
    effects = {"visitors_effect": (r0 * (t1 - t0), t0),
               "conversion_effect": (r0 * (n1 * t0 - t1 * n0), n0 * t0),
               "receipt_value_effect": (r1 * n0 - r0 * n1, n0)}
    return _both_years(inputs, start, end).select(
        "plant", "turnover_before", "turnover", (r1 - r0).alias("turnover_change"),
        *[F.when(known, ratio(top, bottom, 2, WIDE_MONEY)).alias(name) for name, (top, bottom) in effects.items()])


def assortment_changes(items: DataFrame, start, end) -> DataFrame:
    """Products sold in the period or a year earlier: new, dropped or kept, with
    the turnover and units of both."""
    lo, hi = as_date(start), as_date(end)
    now, before = in_period(F.col("calday"), lo, hi), in_period(F.col("calday"), year_before(lo), year_before(hi))
    sold = F.col("qty") > 0

    def total(when, column):
        return F.sum(F.when(when, F.col(column)))

    return (items.where(F.col("material").isNotNull() & (now | before)).groupBy("material")
            .agg(F.coalesce(F.bool_or(now & sold), F.lit(False)).alias("_now"),
                 F.coalesce(F.bool_or(before & sold), F.lit(False)).alias("_before"),
                 total(now, "rpa_sat").cast(WIDE_MONEY).alias("turnover"), total(now, "qty").alias("sold_materials"),
                 total(before, "rpa_sat").cast(WIDE_MONEY).alias("turnover_before"),
                 total(before, "qty").alias("sold_materials_before"))
            .where(F.col("_now") | F.col("_before"))
            .select("material", F.when(~F.col("_before"), "new").when(~F.col("_now"), "dropped")
                    .otherwise("kept").alias("status"),
                    "turnover", "sold_materials", "turnover_before", "sold_materials_before"))


# Reference SQL (DuckDB, source tables as views under their names).
ASSORTMENT_CHANGES_SQL = """
WITH i AS (SELECT *, calday BETWEEN DATE '2021-01-01' AND DATE '2021-02-28' AS late,
                  calday BETWEEN DATE '2020-01-01' AND DATE '2020-02-28' AS early
           FROM (SELECT * FROM bills_item UNION ALL SELECT * FROM bills_item_archive)
           WHERE material IS NOT NULL),
g AS (SELECT material, COUNT(*) FILTER (late AND qty > 0) AS a, COUNT(*) FILTER (early AND qty > 0) AS b,
             SUM(rpa_sat) FILTER (late) AS turnover, SUM(qty) FILTER (late) AS sold,
             SUM(rpa_sat) FILTER (early) AS turnover_before, SUM(qty) FILTER (early) AS sold_before
      FROM i GROUP BY 1)
SELECT material, CASE WHEN b = 0 THEN 'new' WHEN a = 0 THEN 'dropped' ELSE 'kept' END AS status,
       turnover::DECIMAL(27,2) AS turnover, sold::BIGINT AS sold_materials,
       turnover_before::DECIMAL(27,2) AS turnover_before, sold_before::BIGINT AS sold_materials_before
FROM g WHERE a + b > 0
"""
