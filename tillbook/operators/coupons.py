"""Coupon operators: matching redemptions to promotions and receipt lines,
discounts, and keeping one matched row per coupon number.

A coupon dated in the period joins its promotion by id (the promotion's own
product is ignored) and every receipt line, of any date, with the same
receipt number and product.  Several matching lines or promotion rows fan a
coupon out; one row per coupon number survives, chosen by a fixed order so
the result never depends on input order.  The survivor is picked with a
grouped ``min`` over an ordering struct rather than a window, so the choice
is pre-aggregated in every map task and a hot coupon number (all NULL
numbers form one group) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import in_period, month_group, prune_partitions, tag_months
from tillbook.functions.money import count_dec, coupon_discount, ratio, round_money
from tillbook.functions.sqltext import PERIOD, discount_cents, div_half_up, surviving_coupons_sql

# Survivor order: coupon calday, billnum, billitem, material, coupon plant,
# discount, all ascending with NULLs last; promo_type breaks the last ties.
SURVIVOR_ORDER = ["calday", "billnum", "billitem", "material", "plant", "discount", "promo_type"]


def period_coupons(coupons: DataFrame, start, end) -> DataFrame:
    coupons = prune_partitions(coupons, start, end)
    return coupons.where(in_period(F.col("calday"), start, end)).drop("month")


def matched_rows(coupons: DataFrame, promos: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Coupons of the period joined to promotions and to receipt lines of any
    date, with the discount of each joined row."""
    c = period_coupons(coupons, start, end)
    p = promos.select("promo_id", "promo_type", "promo_size")
    lines = items.select("billnum", "material", "billitem", "qty", "rpa_sat")
    joined = (c.join(p, c["coupon_promo"] == p["promo_id"])
               .join(lines, ["billnum", "material"]))
    return joined.withColumn(
        "discount", coupon_discount(F.col("promo_type"), F.col("promo_size"),
                                    F.col("rpa_sat"), F.col("qty")))


def _nulls_last_key(cols: list[str]) -> Column:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def first_per_group(rows: DataFrame, keys: list[str], order: list[str],
                    payload: list[str]) -> DataFrame:
    """One row per ``keys`` value (NULL is a value like any other): the
    first by ``order``, ascending with NULLs last, carrying ``payload``."""
    extra = [c for c in payload if c not in order]
    ranked = _nulls_last_key(order)
    best = F.min(F.struct(ranked.alias("k"), F.struct(*[F.col(c) for c in extra]).alias("p")))
    picked = rows.groupBy(*keys).agg(best.alias("_best"))
    cols = [F.col(f"_best.k.{c}").alias(c) if c in order else F.col(f"_best.p.{c}").alias(c)
            for c in payload]
    return picked.select(*[F.col(k) for k in keys], *cols)


def surviving_coupons(coupons: DataFrame, promos: DataFrame, items: DataFrame, start, end,
                      months: list[str] | None = None) -> DataFrame:
    """One matched row per coupon number with its discount: coupon_num,
    plant, calday, billnum, billitem, material, promo_id, promo_type,
    discount (exact decimal).  With ``months``, one per coupon number and
    month of the coupon's date, for those months only."""
    rows = tag_months(matched_rows(coupons, promos, items, start, end), "calday", months)
    payload = ["plant", "calday", "billnum", "billitem", "material", "promo_id",
               "promo_type", "discount"]
    return first_per_group(rows, [*month_group(months), "coupon_num"], SURVIVOR_ORDER, payload)


def coupon_discounts(coupons, promos, items, start, end) -> DataFrame:
    s = surviving_coupons(coupons, promos, items, start, end)
    return s.select("coupon_num", "plant", "calday", "billnum", "billitem", "material",
                    "promo_type", F.col("discount").cast("double").alias("discount"))


def coupons_by_store(coupons, promos, items, start, end, months: list[str] | None = None) -> DataFrame:
    """Surviving coupons and their exact discount total per coupon store
    (with ``months``, per coupon month and store)."""
    s = surviving_coupons(coupons, promos, items, start, end, months)
    by = month_group(months)
    return (s.groupBy(*by, "plant")
             .agg(F.count("material").alias("promo_materials"),
                  F.sum("discount").alias("coupon_discount_exact"))
             .select(*by, "plant", "promo_materials", "coupon_discount_exact",
                     round_money(F.col("coupon_discount_exact"), F.col("promo_materials")).alias("coupon_discount")))


def line_matches(coupons: DataFrame, promos: DataFrame, items: DataFrame, start, end) -> DataFrame:
    """Per coupon row of the period: how many promotion rows and receipt lines
    it matches, and the joined rows it contributes before deduplication.

    Matches are counted per distinct key and joined back, so a coupon never
    fans out here.
    """
    c = period_coupons(coupons, start, end)
    promo_counts = (promos.where(F.col("promo_id").isNotNull())
                    .groupBy("promo_id").agg(F.count(F.lit(1)).alias("promo_rows")))
    line_counts = (items.where(F.col("billnum").isNotNull() & F.col("material").isNotNull())
                   .groupBy("billnum", "material").agg(F.count(F.lit(1)).alias("line_rows")))
    out = (c.join(promo_counts, c["coupon_promo"] == promo_counts["promo_id"], "left")
            .join(line_counts, ["billnum", "material"], "left"))
    pr = F.coalesce(F.col("promo_rows"), F.lit(0)).cast("bigint")
    lr = F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint")
    return out.select("coupon_num", "plant", "calday", "coupon_promo", "material", "billnum",
                      pr.alias("promo_rows"), lr.alias("line_rows"),
                      (pr * lr).alias("joined_rows"))


def match_audit(coupons, promos, items, start, end) -> DataFrame:
    """Coupons of the period by outcome: no_promotion, no_line, single or
    fan_out, with rows and distinct numbers."""
    m = line_matches(coupons, promos, items, start, end)
    outcome = (F.when(F.col("promo_rows") == 0, "no_promotion")
                .when(F.col("line_rows") == 0, "no_line")
                .when(F.col("joined_rows") == 1, "single")
                .otherwise("fan_out"))
    return (m.groupBy(outcome.alias("outcome"))
             .agg(F.count(F.lit(1)).alias("coupons"),
                  F.count_distinct("coupon_num").alias("distinct_numbers")))


def overdiscounts(coupons, promos, items, start, end) -> DataFrame:
    """Surviving coupons that took off more than the highest unit price their
    product has on their receipt.

    A coupon is matched to every line of its product on its receipt, so the matched
    rows hold all prices that count, and no other line needs one."""
    # The whole of one unit's price is a discount of 100 percent.
    price = coupon_discount(F.lit("002"), F.lit(100).cast("bigint"), F.col("rpa_sat"), F.col("qty"))
    price = F.when(F.col("qty") > 0, price)
    rows = (matched_rows(coupons, promos, items, start, end)
            .withColumn("unit_price", F.max(price).over(Window.partitionBy("billnum", "material"))))
    s = first_per_group(rows, ["coupon_num"], SURVIVOR_ORDER,
                        ["plant", "billnum", "material", "discount", "unit_price"])
    return (s.where(F.col("discount") > F.col("unit_price"))
            .select("coupon_num", "plant", "billnum", "material", round_money(F.col("discount")).alias("discount"),
                    round_money(F.col("unit_price")).alias("unit_price"),
                    round_money(F.col("discount") - F.col("unit_price")).alias("excess")))


def promo_performance(coupons, promos, items, start, end) -> DataFrame:
    s = surviving_coupons(coupons, promos, items, start, end)
    return (s.groupBy("promo_id")
             .agg(F.count(F.lit(1)).alias("coupons"),
                  F.count_distinct("plant").alias("stores"),
                  round_money(F.sum("discount"), F.count("discount")).alias("coupon_discount")))


def promo_type_summary(coupons, promos, items, promo_types, start, end) -> DataFrame:
    s = surviving_coupons(coupons, promos, items, start, end)
    texts = (promo_types.where(F.col("promo_type").isNotNull())
             .groupBy("promo_type").agg(F.min("text").alias("type_text")))
    agg = (s.groupBy("promo_type")
             .agg(F.count(F.lit(1)).alias("coupons"),
                  round_money(F.sum("discount"), F.count("discount")).alias("coupon_discount")))
    return (agg.join(texts, "promo_type", "left")
               .select("promo_type", "type_text", "coupons", "coupon_discount"))


def redemption_lag(coupons: DataFrame, heads: DataFrame, start, end) -> DataFrame:
    """Per coupon store, how many days after its receipt each coupon of the
    period was redeemed: coupons, those whose receipt has no dated head,
    same-day, late and early redemptions, the mean lag in days (2 places)
    and the longest lag.  A receipt's date is its earliest head date.

    Coupons are first counted per store, receipt and day, so the join to the
    one-row-per-receipt head dates moves groups, not coupon rows, and a
    receipt with a great many coupons is a single joined row."""
    groups = (period_coupons(coupons, start, end)
              .where(F.col("plant").isNotNull())
              .groupBy("plant", "billnum", "calday")
              .agg(F.count(F.lit(1)).alias("n")))
    receipt_day = (heads.where(F.col("billnum").isNotNull() & F.col("calday").isNotNull())
                   .groupBy("billnum").agg(F.min("calday").alias("receipt_day")))
    lag = F.datediff("calday", "receipt_day")
    lagged = (groups.join(receipt_day, "billnum", "left")
              .select("plant", "n", lag.alias("lag")))
    n, d = F.col("n"), F.col("lag")
    per = (lagged.groupBy("plant")
           .agg(F.sum(n).cast("bigint").alias("coupons"),
                F.coalesce(F.sum(F.when(d.isNull(), n)), F.lit(0)).cast("bigint").alias("without_receipt"),
                F.coalesce(F.sum(F.when(d == 0, n)), F.lit(0)).cast("bigint").alias("same_day"),
                F.coalesce(F.sum(F.when(d > 0, n)), F.lit(0)).cast("bigint").alias("late"),
                F.coalesce(F.sum(F.when(d < 0, n)), F.lit(0)).cast("bigint").alias("early"),
                F.sum(n * d).alias("lag_sum"),
                F.sum(F.when(d.isNotNull(), n)).alias("dated"),
                F.max(d).alias("max_lag_days")))
    return per.select("plant", "coupons", "without_receipt", "same_day", "late", "early",
                      ratio(count_dec(F.col("lag_sum")), count_dec(F.col("dated")), 2)
                      .alias("avg_lag_days"),
                      F.col("max_lag_days").cast("int"))


def duplicate_numbers(coupons: DataFrame) -> DataFrame:
    """Coupon numbers on two or more rows (NULL numbers reported as one)."""
    cols = ["plant", "calday", "coupon_num", "coupon_promo", "material", "billnum"]
    per_content = coupons.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (per_content.groupBy("coupon_num")
            .agg(F.sum("n").alias("n_rows"),
                 F.count_distinct("billnum").alias("receipts"),
                 F.count_distinct("plant").alias("plants"),
                 (F.count(F.lit(1)) == 1).alias("identical"))
            .where(F.col("n_rows") >= 2)
            .select("coupon_num", F.col("n_rows").cast("bigint"), "receipts", "plants", "identical"))


def duplicate_promotions(promos: DataFrame) -> DataFrame:
    """Promotion ids on two or more rows and whether their terms differ."""
    terms = (promos.where(F.col("promo_id").isNotNull())
             .groupBy("promo_id", "promo_type", "material", "promo_size")
             .agg(F.count(F.lit(1)).alias("n")))
    return (terms.groupBy("promo_id")
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("terms"))
            .where(F.col("n_rows") >= 2)
            .select("promo_id", "n_rows", "terms", (F.col("terms") > 1).alias("conflicting")))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

_SURVIVORS = surviving_coupons_sql()

COUPON_DISCOUNTS_SQL = f"""
WITH s AS ({_SURVIVORS})
SELECT coupon_num, plant, calday, billnum, billitem, material, promo_type,
       disc18::DOUBLE / 1e18 AS discount
FROM s
"""

COUPONS_BY_STORE_SQL = f"""
WITH s AS ({_SURVIVORS})
SELECT plant, COUNT(material) AS promo_materials,
       {discount_cents('SUM(disc18)')}::DECIMAL(17,2) AS coupon_discount
FROM s GROUP BY plant
"""

COUPON_LINE_MATCHES_SQL = f"""
WITH pc AS (SELECT promo_id, COUNT(*) AS n FROM promos WHERE promo_id IS NOT NULL GROUP BY 1),
     lc AS (SELECT billnum, material, COUNT(*) AS n FROM bills_item
            WHERE billnum IS NOT NULL AND material IS NOT NULL GROUP BY 1, 2)
SELECT c.coupon_num, c.plant, c.calday, c.coupon_promo, c.material, c.billnum,
       COALESCE(pc.n, 0) AS promo_rows, COALESCE(lc.n, 0) AS line_rows,
       COALESCE(pc.n, 0) * COALESCE(lc.n, 0) AS joined_rows
FROM coupons c
LEFT JOIN pc ON c.coupon_promo = pc.promo_id
LEFT JOIN lc ON c.billnum = lc.billnum AND c.material = lc.material
WHERE c.calday {PERIOD}
"""

COUPON_MATCH_AUDIT_SQL = f"""
WITH m AS ({COUPON_LINE_MATCHES_SQL})
SELECT CASE WHEN promo_rows = 0 THEN 'no_promotion' WHEN line_rows = 0 THEN 'no_line'
            WHEN joined_rows = 1 THEN 'single' ELSE 'fan_out' END AS outcome,
       COUNT(*) AS coupons, COUNT(DISTINCT coupon_num) AS distinct_numbers
FROM m GROUP BY 1
"""

PROMO_PERFORMANCE_SQL = f"""
WITH s AS ({_SURVIVORS})
SELECT promo_id, COUNT(*) AS coupons, COUNT(DISTINCT plant) AS stores,
       {discount_cents('SUM(disc18)')}::DECIMAL(17,2) AS coupon_discount
FROM s GROUP BY promo_id
"""

PROMO_TYPE_SUMMARY_SQL = f"""
WITH s AS ({_SURVIVORS}),
     t AS (SELECT promo_type, MIN(text) AS type_text FROM promo_types
           WHERE promo_type IS NOT NULL GROUP BY 1)
SELECT s.promo_type, t.type_text, COUNT(*) AS coupons,
       {discount_cents('SUM(disc18)')}::DECIMAL(17,2) AS coupon_discount
FROM s LEFT JOIN t ON s.promo_type = t.promo_type
GROUP BY s.promo_type, t.type_text
"""

DUPLICATE_COUPON_NUMBERS_SQL = """
SELECT coupon_num, COUNT(*) AS n_rows, COUNT(DISTINCT billnum) AS receipts,
       COUNT(DISTINCT plant) AS plants,
       COUNT(DISTINCT (plant, calday, coupon_num, coupon_promo, material, billnum)) = 1 AS identical
FROM coupons GROUP BY coupon_num HAVING COUNT(*) >= 2
"""

DUPLICATE_PROMOTIONS_SQL = """
SELECT promo_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (promo_type, material, promo_size)) AS terms,
       COUNT(DISTINCT (promo_type, material, promo_size)) > 1 AS conflicting
FROM promos WHERE promo_id IS NOT NULL GROUP BY promo_id HAVING COUNT(*) >= 2
"""

COUPON_REDEMPTION_LAG_SQL = f"""
WITH d AS (SELECT billnum, MIN(calday) AS receipt_day FROM bills_head
           WHERE billnum IS NOT NULL AND calday IS NOT NULL GROUP BY billnum),
c AS (SELECT c.plant, (c.calday - d.receipt_day)::INTEGER AS lag
      FROM coupons c LEFT JOIN d ON c.billnum = d.billnum
      WHERE c.calday {PERIOD} AND c.plant IS NOT NULL)
SELECT plant, COUNT(*)::BIGINT AS coupons,
       COUNT(*) FILTER (WHERE lag IS NULL)::BIGINT AS without_receipt,
       COUNT(*) FILTER (WHERE lag = 0)::BIGINT AS same_day,
       COUNT(*) FILTER (WHERE lag > 0)::BIGINT AS late,
       COUNT(*) FILTER (WHERE lag < 0)::BIGINT AS early,
       {div_half_up('SUM(lag)', 'COUNT(lag)', 2)}::DECIMAL(17,2) AS avg_lag_days,
       MAX(lag)::INTEGER AS max_lag_days
FROM c GROUP BY plant
"""

COUPON_OVERDISCOUNTS_SQL = f"""
WITH s AS ({surviving_coupons_sql()}),
u AS (SELECT billnum, material, MAX((rpa_sat * 100)::HUGEINT * 10000000000000000 // qty) AS price18
      FROM bills_item WHERE qty > 0 GROUP BY 1, 2)
SELECT coupon_num, plant, billnum, material, {discount_cents('disc18')}::DECIMAL(17,2) AS discount,
       {discount_cents('price18')}::DECIMAL(17,2) AS unit_price,
       {discount_cents('(disc18 - price18)')}::DECIMAL(17,2) AS excess
FROM s JOIN u USING (billnum, material) WHERE disc18 > price18
"""
