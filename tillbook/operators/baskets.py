"""Market-basket analysis: product pairs and frequent product sets.

A basket is the set of distinct products on one receipt's lines in the
period.  Counting follows the Apriori property: a set can only reach a
support threshold if every subset does, so each level only pairs up
products (or pairs) that already passed, and candidate sets are formed
inside each receipt by a join on the receipt number and counted with a
partially pre-aggregated ``groupBy``.  The baskets are written once to the
shared checkpoint folder, as every level reads them again.  A receipt with
very many products makes one join key heavy: pairs are formed by portions of
a receipt, and adaptive execution splits the skewed partitions of larger sets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.sqltext import PERIOD
from tillbook.operators.sales import period_lines
from tillbook.session import cut_lineage, spread


# Products of a receipt that meet its later products in one join key.
PORTION = 100


def baskets(items: DataFrame, start, end) -> DataFrame:
    """Distinct (billnum, material) of the period's lines."""
    lines = (period_lines(items, start, end)
             .where(F.col("billnum").isNotNull() & F.col("material").isNotNull())
             .select("billnum", "material"))
    return spread(lines, "billnum", "material").distinct()


def _item_support(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("material").agg(F.count(F.lit(1)).alias("support"))


def _pairs(basket_items: DataFrame, frequent: DataFrame) -> DataFrame:
    """Support of every pair of frequent products sharing a receipt.

    A receipt's products are cut into portions in their order; each portion meets the
    products of its own and of all later portions, so every pair is formed once."""
    kept = spread(basket_items.join(frequent.select("material"), "material", "left_semi"), "billnum")
    place = F.row_number().over(Window.partitionBy("billnum").orderBy("material"))
    placed = kept.withColumn("portion", F.floor((place - 1) / PORTION).cast("int"))
    a = placed.select("billnum", "portion", F.col("material").alias("material_a"))
    b = placed.select("billnum", F.explode(F.sequence(F.lit(0), "portion")).alias("portion"),
                      F.col("material").alias("material_b"))
    key = ["billnum", "portion"]
    return (spread(a, *key).join(spread(b, *key), key).where(F.col("material_a") < F.col("material_b"))
            .groupBy("material_a", "material_b").agg(F.count(F.lit(1)).alias("support")))


def pair_cooccurrence(items: DataFrame, start, end, min_support: int = 5) -> DataFrame:
    """Product pairs on at least ``min_support`` receipts, with confidence
    ``support / n_a`` and lift ``support * N / (n_a * n_b)``."""
    basket_items = cut_lineage(baskets(items, start, end))
    singles = _item_support(basket_items)
    n_baskets = basket_items.agg(F.count_distinct("billnum").alias("N")).first()["N"]
    frequent = singles.where(F.col("support") >= min_support)
    pairs = _pairs(basket_items, frequent).where(F.col("support") >= min_support)
    na = singles.select(F.col("material").alias("material_a"), F.col("support").alias("n_a"))
    nb = singles.select(F.col("material").alias("material_b"), F.col("support").alias("n_b"))
    j = pairs.join(na, "material_a").join(nb, "material_b").withColumn("N", F.lit(n_baskets))
    return j.select("material_a", "material_b", "support",
                    (F.col("support") / F.col("n_a")).alias("confidence"),
                    (F.col("support") * F.col("N") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def frequent_itemsets(items: DataFrame, start, end, min_share: float = 0.002,
                      max_size: int = 3) -> DataFrame:
    """All product sets of 1 to ``max_size`` items contained in at least
    ``min_share`` of the period's baskets."""
    basket_items = cut_lineage(baskets(items, start, end))
    n = basket_items.agg(F.count_distinct("billnum").alias("N")).first()["N"]
    threshold = max(1, math.ceil(min_share * n - 1e-9))
    singles = _item_support(basket_items).where(F.col("support") >= threshold)
    kept = cut_lineage(basket_items.join(singles.select("material"), "material", "left_semi"))
    found = singles.select(F.array("material").alias("items"), "support")
    held = kept.select("billnum", F.array("material").alias("items"))
    levels = [found]
    for size in range(2, max_size + 1):
        # A larger set needs a basket that holds a frequent one and a later product.
        grown = (held.join(kept, "billnum").where(F.col("material") > F.element_at("items", -1))
                 .select("billnum", "items", "material"))
        if size > 2:
            # Its last items must be frequent together, too.
            grown = grown.withColumn("_last", F.concat(F.slice("items", 2, size - 2), F.array("material")))
            grown = grown.join(found.select(F.col("items").alias("_last")), "_last", "left_semi")
        grown = grown.select("billnum", F.concat("items", F.array("material")).alias("items"))
        found = cut_lineage(grown.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
                            .where(F.col("support") >= threshold))
        if found.isEmpty():
            break
        levels.append(found)
        held = grown.join(found.select("items"), "items", "left_semi")
    return reduce(DataFrame.unionByName, levels).select(
        F.col("items").cast("array<bigint>"), F.size("items").cast("int").alias("item_count"),
        F.col("support").cast("bigint"))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

_BASKETS = f"""SELECT DISTINCT billnum, material FROM bills_item
               WHERE calday {PERIOD} AND billnum IS NOT NULL AND material IS NOT NULL"""

MATERIAL_PAIR_COOCCURRENCE_SQL = f"""
WITH b AS ({_BASKETS}),
n AS (SELECT COUNT(DISTINCT billnum) AS n FROM b),
s AS (SELECT material, COUNT(*) AS c FROM b GROUP BY 1),
p AS (SELECT x.material AS material_a, y.material AS material_b, COUNT(*) AS support
      FROM b x JOIN b y ON x.billnum = y.billnum AND x.material < y.material GROUP BY 1, 2
      HAVING COUNT(*) >= 5)
SELECT p.material_a, p.material_b, p.support, p.support / sa.c AS confidence,
       p.support * n.n / (sa.c * sb.c) AS lift
FROM p JOIN s sa ON p.material_a = sa.material JOIN s sb ON p.material_b = sb.material, n
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH b AS ({_BASKETS}),
t AS (SELECT greatest(1, ceil(0.002 * COUNT(DISTINCT billnum) - 1e-9)) AS k FROM b),
s1 AS (SELECT material AS m1, COUNT(*) AS support FROM b GROUP BY 1 HAVING COUNT(*) >= (SELECT k FROM t)),
bf AS (SELECT * FROM b WHERE material IN (SELECT m1 FROM s1)),
s2 AS (SELECT x.material AS m1, y.material AS m2, COUNT(*) AS support
       FROM bf x JOIN bf y ON x.billnum = y.billnum AND x.material < y.material
       GROUP BY 1, 2 HAVING COUNT(*) >= (SELECT k FROM t)),
s3 AS (SELECT x.material AS m1, y.material AS m2, z.material AS m3, COUNT(*) AS support
       FROM bf x JOIN bf y ON x.billnum = y.billnum AND x.material < y.material
                 JOIN bf z ON x.billnum = z.billnum AND y.material < z.material
       WHERE (x.material, y.material) IN (SELECT (m1, m2) FROM s2)
       GROUP BY 1, 2, 3 HAVING COUNT(*) >= (SELECT k FROM t))
SELECT [m1]::BIGINT[] AS items, 1 AS item_count, support FROM s1
UNION ALL SELECT [m1, m2]::BIGINT[], 2, support FROM s2
UNION ALL SELECT [m1, m2, m3]::BIGINT[], 3, support FROM s3
"""
