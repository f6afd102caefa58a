"""Selling prices over time: what returns were sold for, and what prices do to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_period
from tillbook.functions.money import MONEY, count_dec, ratio
from tillbook.functions.sqltext import PERIOD, cents, div_half_up


def _is_sale() -> Column:
    return (F.col("qty") > 0) & F.col("rpa_sat").isNotNull() & F.col("material").isNotNull()


def _unit_price(value: Column, units: Column) -> Column:
    """Value per unit, rounded half away from zero to cents."""
    return ratio(value, count_dec(units), 2, MONEY)


def returns_with_sale_price(items: DataFrame, archive: DataFrame, start, end) -> DataFrame:
    """Every return of the period beside the product's price on its latest selling
    day before the return.

    The latest day is found once per product and day, so a product with very many
    returns adds no more to it than others.
    """
    columns = ["material", "calday", "qty", "rpa_sat"]
    sale = _is_sale()
    days = (items.select(columns).unionByName(archive.select(columns))
            .where(F.col("material").isNotNull() & F.col("calday").isNotNull())
            .groupBy("material", "calday")
            .agg(F.sum(F.when(sale, F.col("rpa_sat"))).alias("_value"), F.sum(F.when(sale, F.col("qty"))).alias("_units")))
    earlier = Window.partitionBy("material").orderBy("calday").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("_units").isNotNull(), F.struct(F.col("calday").alias("sale_date"),
                                                          _unit_price(F.col("_value"), F.col("_units")).alias("price")))
    latest = days.select(F.col("material").alias("_material"), F.col("calday").alias("_day"),
                         F.last(priced, ignorenulls=True).over(earlier).alias("_sale"))
    returned = items.where(in_period(F.col("calday"), start, end) & (F.col("qty") < 0))
    refund = _unit_price(F.col("rpa_sat"), F.col("qty"))
    return (returned.join(latest, (F.col("material") == F.col("_material")) & (F.col("calday") == F.col("_day")), "left")
            .select("billnum", "billitem", "material", "calday", "qty", refund.alias("refund_unit_price"),
                    "_sale.sale_date", F.col("_sale.price").alias("sale_unit_price"),
                    (refund - F.col("_sale.price")).cast(MONEY).alias("excess")))


def price_elasticity(items: DataFrame, start, end) -> DataFrame:
    """How strongly the share of each product in a day's units follows its price.

    A price holds until the product's next selling day, and days without a sale
    count with a share of zero. So every selling day stands for the days up to the
    next one, and no row is made for the days between.
    """
    sales = items.where(in_period(F.col("calday"), start, end) & _is_sale())
    daily = sales.groupBy("material", "calday").agg(F.sum("rpa_sat").alias("value"), F.sum("qty").alias("units"))
    # One row per day of the period.
    days = daily.groupBy("calday").agg(F.sum("units").alias("all_units"))
    days = days.select("calday", "all_units", F.row_number().over(Window.orderBy("calday")).alias("day"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("last"))
    own = Window.partitionBy("material")
    by_day = own.orderBy("day")
    first = F.row_number().over(by_day) == 1
    rows = (daily.join(days, "calday")
            .select("material", "day", _unit_price(F.col("value"), F.col("units")).cast("double").alias("price"),
                    (F.col("units") / F.col("all_units")).alias("share"),
                    (F.coalesce(F.lead("day").over(by_day), F.col("last") + 1) - F.col("day")).alias("held"),
                    first.alias("first"))
            # The first selling day itself does not count, only its price afterwards.
            .select("material", "price", F.when(~F.col("first"), F.col("share")).alias("share"),
                    (F.col("held") - F.col("first").cast("int")).alias("days")).where("days > 0"))
    n = F.sum("days").over(own)
    centred = rows.select("*", (F.sum(F.col("price") * F.col("days")).over(own) / n).alias("mean_price"),
                          (F.sum("share").over(own) / n).alias("mean_share"))
    idle = F.col("days") - F.col("share").isNotNull().cast("int")
    price, share = F.col("price") - F.col("mean_price"), F.col("share") - F.col("mean_share")
    sums = centred.groupBy("material").agg(
        F.sum("days").alias("days"), F.first("mean_price").alias("mean_price"), F.first("mean_share").alias("mean_share"),
        (F.min("price") < F.max("price")).alias("varies"),
        ((F.sum(idle) == 0) & (F.min("share") == F.max("share"))).alias("level"),
        F.sum(F.col("days") * price * price).alias("pp"),
        F.sum(F.coalesce(share * share, F.lit(0.0)) + idle * F.col("mean_share") * F.col("mean_share")).alias("ss"),
        F.sum(price * (F.coalesce(share, F.lit(0.0)) - idle * F.col("mean_share"))).alias("ps"))
    return sums.where("varies").select(
        "material", "days",
        F.when(F.col("level"), 0.0).otherwise(F.col("ps") / F.col("pp") * F.col("mean_price") / F.col("mean_share"))
        .alias("elasticity"),
        F.when(~F.col("level"), F.col("ps") * F.col("ps") / (F.col("pp") * F.col("ss"))).alias("r2"))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

RETURNS_WITH_SALE_PRICE_SQL = f"""
WITH d AS (SELECT material, calday, {div_half_up(cents('SUM(rpa_sat)'), 'SUM(qty) * 100', 2)}::DECIMAL(17,2) AS price
           FROM (SELECT * FROM bills_item UNION ALL SELECT * FROM bills_item_archive)
           WHERE qty > 0 AND rpa_sat IS NOT NULL AND material IS NOT NULL AND calday IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, {div_half_up(cents('rpa_sat'), 'qty * 100', 2)}::DECIMAL(17,2) AS refund
      FROM bills_item WHERE calday {PERIOD} AND qty < 0)
SELECT r.billnum, r.billitem, r.material, r.calday, r.qty, r.refund AS refund_unit_price, d.calday AS sale_date,
       d.price AS sale_unit_price, (r.refund - d.price)::DECIMAL(17,2) AS excess
FROM r LEFT JOIN d ON d.material = r.material
  AND d.calday = (SELECT MAX(e.calday) FROM d e WHERE e.material = r.material AND e.calday < r.calday)
"""

MATERIAL_PRICE_ELASTICITY_SQL = f"""
WITH s AS (SELECT material, calday, SUM(qty) AS units,
                  {div_half_up(cents('SUM(rpa_sat)'), 'SUM(qty) * 100', 2)}::DOUBLE AS price
           FROM bills_item WHERE calday {PERIOD} AND qty > 0 AND rpa_sat IS NOT NULL AND material IS NOT NULL
           GROUP BY 1, 2),
t AS (SELECT calday, SUM(units) AS units FROM s GROUP BY 1),
f AS (SELECT material, MIN(calday) AS first FROM s GROUP BY 1),
g AS (SELECT f.material, t.calday, coalesce(s.units, 0) / t.units AS share,
             last_value(s.price IGNORE NULLS) OVER (PARTITION BY f.material ORDER BY t.calday) AS price,
             t.calday > f.first AS counts
      FROM f JOIN t ON t.calday >= f.first LEFT JOIN s ON s.material = f.material AND s.calday = t.calday)
SELECT material, COUNT(*) AS days, regr_slope(share, price) * AVG(price) / AVG(share) AS elasticity,
       CASE WHEN MIN(share) < MAX(share) THEN regr_r2(share, price) END AS r2
FROM g WHERE counts GROUP BY 1 HAVING COUNT(DISTINCT price) > 1
"""
