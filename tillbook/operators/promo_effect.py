"""What a promotion sold more: stores that used it beside similar stores that did not.

Three spans of equal length follow one another.  Stores are compared by their
turnover in the first, use a promotion by redeeming its coupons in the second, and
are judged by the third.  A store's match is found among the stores in order of
turnover: the next one beyond the unbroken run of stores that use the promotion
too.  So the work grows with the redeeming stores, not with pairs of stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import as_date, in_period
from tillbook.functions.money import MONEY, count_dec, ratio


def spans(start, end) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
    """The two spans before the period ``[start, end]``, each as long as it."""
    lo, hi = as_date(start), as_date(end)
    length = hi - lo + dt.timedelta(days=1)
    day = dt.timedelta(days=1)
    return (lo - 2 * length, lo - length - day), (lo - length, lo - day)


def _next_free(uses: DataFrame, place: str, first: str) -> DataFrame:
    """``promo_id, plant`` and the place of the first store from ``first`` on that
    does not use the promotion; ``place`` counts the stores in some order."""
    by_promo = Window.partitionBy("promo_id")
    run = uses.withColumn("_run", F.col(place) - F.row_number().over(by_promo.orderBy(place)))
    ends = run.select(F.col("promo_id").alias("_promo"), F.col(place).alias("_place"),
                      F.max(place).over(Window.partitionBy("promo_id", "_run")).alias("_end"))
    return (uses.join(ends, (F.col("promo_id") == F.col("_promo")) & (F.col(first) == F.col("_place")), "left")
            .select("promo_id", "plant", "turnover", F.coalesce(F.col("_end") + 1, first).alias("_free")))


def matches(uses: DataFrame, turnover: DataFrame) -> DataFrame:
    """``promo_id, plant, match``: for each store that uses a promotion, the one not
    using it whose turnover is nearest, of equals the smaller ``plant``.

    ``uses`` has ``promo_id, plant``, ``turnover`` one row per store. Promotions
    that all stores use have no matches."""
    found = None
    for order in (F.asc("turnover"), F.desc("turnover")):
        # One row per store, in one order of all stores.
        placed = turnover.select("plant", "turnover", F.row_number().over(Window.orderBy(order, "plant")).alias("_at"),
                                 F.rank().over(Window.orderBy(order)).alias("_first"))
        other = placed.select(F.col("_at").alias("_free"), F.col("plant").alias("match"),
                              F.col("turnover").alias("_near"))
        near = _next_free(uses.join(placed, "plant"), "_at", "_first").join(other, "_free")
        found = near if found is None else found.unionByName(near)
    best = F.min(F.struct(F.abs(F.col("turnover") - F.col("_near")), "match"))
    return found.groupBy("promo_id", "plant").agg(best["match"].alias("match"))


def promo_store_effect(items: DataFrame, heads: DataFrame, coupons: DataFrame, promos: DataFrame,
                       stores: DataFrame, start, end) -> DataFrame:
    """Per promotion and product, how its units changed in the stores that used it
    and in their matches, and the difference per store."""
    base, trial = spans(start, end)
    before, after = in_period(F.col("calday"), *base), in_period(F.col("calday"), start, end)

    def total(when: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    receipts = (items.where(F.col("billnum").isNotNull() & (before | after)).groupBy("billnum", "material")
                .agg(total(before, "rpa_sat").alias("turnover"), (total(after, "qty") - total(before, "qty")).alias("change")))
    sold = (receipts.join(heads.select("billnum", "plant"), "billnum").groupBy("plant", "material")
            .agg(F.sum("turnover").alias("turnover"), F.sum("change").alias("change")))
    plants = stores.where(F.col("plant").isNotNull()).select("plant").distinct()
    turnover = (plants.join(sold.groupBy("plant").agg(F.sum("turnover").alias("turnover")), "plant", "left")
                .select("plant", F.coalesce("turnover", F.lit(0)).alias("turnover")))
    uses = (coupons.where(in_period(F.col("calday"), *trial)).select(F.col("coupon_promo").alias("promo_id"), "plant")
            .distinct().join(plants, "plant", "left_semi"))

    # Each store counts for itself and, negatively, as often as it is a match.
    pairs = matches(uses, turnover)
    sides = pairs.select("promo_id", F.explode(F.array(
        F.struct(F.col("plant"), F.lit(1).alias("own"), F.lit(0).alias("matched")),
        F.struct(F.col("match").alias("plant"), F.lit(0).alias("own"), F.lit(1).alias("matched")))).alias("side"))
    sides = sides.groupBy("promo_id", "side.plant").agg(F.sum("side.own").alias("own"), F.sum("side.matched").alias("matched"))
    products = promos.where(F.col("material").isNotNull()).select("promo_id", "material").distinct()
    changes = (sides.join(products, "promo_id").join(sold.select("plant", "material", "change"), ["plant", "material"], "left")
               .groupBy("promo_id", "material")
               .agg(F.sum("own").alias("stores_using"),
                    F.coalesce(F.sum(F.col("own") * F.col("change")), F.lit(0)).alias("units_change"),
                    F.coalesce(F.sum(F.col("matched") * F.col("change")), F.lit(0)).alias("matched_change")))
    return changes.withColumn("effect", ratio(count_dec(F.col("units_change") - F.col("matched_change")),
                                              count_dec(F.col("stores_using")), 2, MONEY))


#: The default period, with every store compared with every other.
PROMO_STORE_EFFECT_SQL = """
WITH plants AS (SELECT DISTINCT plant FROM stores WHERE plant IS NOT NULL),
sold AS (
    SELECT h.plant, i.material, i.qty, i.rpa_sat, i.calday < DATE '2021-02-01' AS early
    FROM bills_item i JOIN bills_head h USING (billnum)
    WHERE i.calday BETWEEN DATE '2021-01-18' AND DATE '2021-01-31'
       OR i.calday BETWEEN DATE '2021-02-15' AND DATE '2021-02-28'),
base AS (
    SELECT p.plant, coalesce(sum(s.rpa_sat) FILTER (s.early), 0) AS turnover
    FROM plants p LEFT JOIN sold s USING (plant) GROUP BY p.plant),
change AS (
    SELECT plant, material, sum(CASE WHEN early THEN -qty ELSE qty END) AS units FROM sold GROUP BY ALL),
uses AS (
    SELECT DISTINCT coupon_promo AS promo_id, plant FROM coupons JOIN plants USING (plant)
    WHERE calday BETWEEN DATE '2021-02-01' AND DATE '2021-02-14' AND coupon_promo IS NOT NULL),
matched AS (
    SELECT u.promo_id, u.plant, o.plant AS match
    FROM uses u JOIN base b USING (plant) CROSS JOIN base o
    WHERE NOT EXISTS (SELECT 1 FROM uses x WHERE x.promo_id = u.promo_id AND x.plant = o.plant)
    QUALIFY row_number() OVER (PARTITION BY u.promo_id, u.plant ORDER BY abs(b.turnover - o.turnover), o.plant) = 1),
totals AS (
    SELECT p.promo_id, p.material, count(*) AS stores_using,
           coalesce(sum(a.units), 0)::BIGINT AS units_change, coalesce(sum(c.units), 0)::BIGINT AS matched_change
    FROM (SELECT DISTINCT promo_id, material FROM promos WHERE material IS NOT NULL) p
    JOIN matched m USING (promo_id)
    LEFT JOIN change a ON a.plant = m.plant AND a.material = p.material
    LEFT JOIN change c ON c.plant = m.match AND c.material = p.material
    GROUP BY p.promo_id, p.material)
SELECT *, round((units_change - matched_change)::DECIMAL(17, 4) / stores_using, 2)::DECIMAL(17, 2) AS effect
FROM totals
"""
