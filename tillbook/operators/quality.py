"""Data-quality audits of the delivered tables.

Each audit surfaces a kind of dirt the mart silently absorbs: repeated
heads, lines without heads, heads without lines, exact repeated lines,
lines dated away from their head, receipts split across months, store codes
missing from the store table, inconsistent amounts, values the stored types
would refuse, and stores with gaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import in_period, month_key, parse_day_first
from tillbook.functions.money import WIDE_MONEY
from tillbook.functions.sqltext import PERIOD, day_first, readings_sql
from tillbook.operators.traffic import readings
from tillbook.session import spread

ITEM_COLUMNS = ["billnum", "billitem", "material", "qty", "netval", "tax", "rpa_sat", "calday"]


def duplicate_heads(heads: DataFrame) -> DataFrame:
    """Receipt numbers with two or more heads and how far the copies differ
    (a NULL plant or day counts as a value)."""
    h = heads.where(F.col("billnum").isNotNull())
    per_plant = h.groupBy("billnum", "plant").agg(F.count(F.lit(1)).alias("n"))
    per_day = h.groupBy("billnum", "calday").agg(F.lit(1).alias("d"))
    plants = per_plant.groupBy("billnum").agg(F.sum("n").cast("bigint").alias("heads"),
                                              F.count(F.lit(1)).alias("plants"))
    days = per_day.groupBy("billnum").agg(F.count(F.lit(1)).alias("days"))
    return (plants.where(F.col("heads") >= 2).join(days, "billnum")
            .select("billnum", "heads", "plants", "days",
                    ((F.col("plants") > 1) | (F.col("days") > 1)).alias("conflicting")))


def orphan_lines(items: DataFrame, heads: DataFrame) -> DataFrame:
    """Receipt numbers with lines but no head."""
    known = heads.where(F.col("billnum").isNotNull()).select("billnum")
    return (items.where(F.col("billnum").isNotNull())
            .join(known, "billnum", "left_anti")
            .groupBy("billnum")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("rpa_sat").cast(WIDE_MONEY).alias("turnover"),
                 F.min("calday").alias("first_day"),
                 F.max("calday").alias("last_day")))


def heads_without_lines(heads: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct heads whose receipt number has no line at all."""
    with_lines = items.where(F.col("billnum").isNotNull()).select("billnum")
    return (heads.where(F.col("billnum").isNotNull())
            .join(with_lines, "billnum", "left_anti")
            .select("billnum", "plant", "calday")
            .distinct())


def repeated_lines(items: DataFrame) -> DataFrame:
    """Line contents delivered two or more times, with their copy count.

    Most lines occur once, so counting them before they are dealt out would only
    fill a task's memory with everything it reads."""
    return (spread(items.select(*ITEM_COLUMNS), *ITEM_COLUMNS).groupBy(*ITEM_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_lines(items: DataFrame, heads: DataFrame) -> DataFrame:
    """Line and head pairs of one receipt dated on different days."""
    i = items.where(F.col("billnum").isNotNull() & F.col("calday").isNotNull()).select(
        "billnum", "billitem", "material", F.col("calday").alias("line_day"))
    h = heads.where(F.col("billnum").isNotNull() & F.col("calday").isNotNull()).select(
        "billnum", F.col("calday").alias("head_day"))
    return (i.join(h, "billnum")
             .where(F.col("line_day") != F.col("head_day"))
             .select("billnum", "billitem", "material", "line_day", "head_day",
                     F.datediff("line_day", "head_day").alias("days_late"),
                     (month_key(F.col("line_day")) != month_key(F.col("head_day"))).alias("month_change")))


def receipts_spanning_months(items: DataFrame) -> DataFrame:
    """Receipts whose lines lie in two or more calendar months."""
    return (items.where(F.col("billnum").isNotNull() & F.col("calday").isNotNull())
            .groupBy("billnum")
            .agg(F.min("calday").alias("first_day"), F.max("calday").alias("last_day"),
                 F.count_distinct(month_key(F.col("calday"))).alias("months"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.col("months") >= 2))


def unknown_store_activity(heads: DataFrame, traffic: DataFrame, coupons: DataFrame,
                           stores: DataFrame) -> DataFrame:
    """Store codes used by heads, readings or coupons but missing from the
    store table, with the activity each table records for them."""
    known = stores.where(F.col("plant").isNotNull()).select("plant").distinct()
    receipts = (heads.where(F.col("plant").isNotNull()).groupBy("plant")
                .agg(F.count_distinct("billnum").alias("receipts")))
    reads = (readings(traffic).where(F.col("plant").isNotNull()).groupBy("plant")
             .agg(F.count(F.lit(1)).alias("readings"), F.sum("quantity").alias("visitors")))
    coups = (coupons.where(F.col("plant").isNotNull()).groupBy("plant")
             .agg(F.count(F.lit(1)).alias("coupons")))
    activity = (receipts.join(reads, "plant", "full").join(coups, "plant", "full")
                .join(known, "plant", "left_anti"))
    zero = F.lit(0).cast("bigint")
    return activity.select("plant",
                           F.coalesce("receipts", zero).alias("receipts"),
                           F.coalesce("readings", zero).alias("readings"),
                           F.col("visitors").cast("bigint").alias("visitors"),
                           F.coalesce("coupons", zero).alias("coupons"))


def amount_issues(items: DataFrame) -> DataFrame:
    """Lines with a missing amount, or whose total is not net plus tax."""
    missing = F.col("netval").isNull() | F.col("tax").isNull() | F.col("rpa_sat").isNull()
    mismatch = F.col("rpa_sat") != (F.col("netval") + F.col("tax"))
    issue = F.when(missing, "missing").when(mismatch, "mismatch")
    return (items.select("billnum", "billitem", "material", "netval", "tax", "rpa_sat",
                         issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def _length_check(df: DataFrame, table: str, column: str, limit: int,
                  value=None) -> DataFrame:
    v = F.col(column) if value is None else value
    return df.agg(F.count(v).alias("checked"),
                  F.count_if(F.length(v) > limit).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "checked", "violations")


def schema_conformance(heads, traffic, coupons, promos, promo_types, stores) -> DataFrame:
    """Per checked column, non-NULL values and those the stored types refuse:
    text longer than its declared length, or a date text that does not
    parse day-first."""
    parts = [
        _length_check(stores, "stores", "plant", 4),
        _length_check(heads, "bills_head", "plant", 4),
        _length_check(coupons, "coupons", "plant", 4),
        _length_check(coupons, "coupons", "coupon_num", 20),
        _length_check(promos, "promos", "promo_name", 20),
        _length_check(promos, "promos", "promo_type", 4),
        _length_check(promo_types, "promo_types", "promo_type", 4),
    ]
    t = traffic.agg(
        F.count("plant").alias("plant_checked"),
        F.count_if(F.length(F.rtrim("plant")) > 4).alias("plant_violations"),
        F.count("frame_id").alias("frame_checked"),
        F.count_if(F.length(F.rtrim("frame_id")) > 10).alias("frame_violations"),
        F.count("time").alias("time_checked"),
        F.count_if(F.length("time") > 6).alias("time_violations"),
        F.count("date").alias("date_checked"),
        F.count_if(F.col("date").isNotNull() & parse_day_first(F.col("date")).isNull())
         .alias("date_violations"))
    traffic_rows = t.selectExpr(
        "stack(4, 'plant', plant_checked, plant_violations, "
        "'frame_id', frame_checked, frame_violations, "
        "'time', time_checked, time_violations, "
        "'date', date_checked, date_violations) as (column_name, checked, violations)"
    ).select(F.lit("traffic").alias("table_name"), "column_name", "checked", "violations")
    out = reduce(DataFrame.unionByName, parts + [traffic_rows])
    return out.select("table_name", "column_name", F.col("checked").cast("bigint"),
                      F.col("violations").cast("bigint"))


def stores_without_activity(stores, items, heads, traffic, coupons, start, end) -> DataFrame:
    """Known stores lacking sales, readings or coupons in the period."""
    known = stores.where(F.col("plant").isNotNull()).select("plant").distinct()
    sold = (items.where(in_period(F.col("calday"), start, end)).select("billnum").distinct()
            .join(heads.select("billnum", "plant"), "billnum").select("plant").distinct()
            .withColumn("has_sales", F.lit(True)))
    visited = (readings(traffic).where(in_period(F.col("day"), start, end))
               .select("plant").distinct().withColumn("has_traffic", F.lit(True)))
    redeemed = (coupons.where(in_period(F.col("calday"), start, end)).select("plant").distinct()
                .withColumn("has_coupons", F.lit(True)))
    flags = (known.join(sold, "plant", "left").join(visited, "plant", "left")
             .join(redeemed, "plant", "left"))
    cols = [F.coalesce(c, F.lit(False)).alias(c) for c in ("has_sales", "has_traffic", "has_coupons")]
    out = flags.select("plant", *cols)
    return out.where(~(F.col("has_sales") & F.col("has_traffic") & F.col("has_coupons")))


# Reference SQL (DuckDB, tables as views under their names) for the default period.

DUPLICATE_RECEIPT_HEADS_SQL = """
SELECT billnum, COUNT(*) AS heads,
       COUNT(DISTINCT COALESCE(plant, chr(0) || 'null')) AS plants,
       COUNT(DISTINCT COALESCE(calday, DATE '0001-01-01')) AS days,
       COUNT(DISTINCT COALESCE(plant, chr(0) || 'null')) > 1
         OR COUNT(DISTINCT COALESCE(calday, DATE '0001-01-01')) > 1 AS conflicting
FROM bills_head WHERE billnum IS NOT NULL GROUP BY billnum HAVING COUNT(*) >= 2
"""

ORPHAN_RECEIPT_LINES_SQL = """
SELECT billnum, COUNT(*) AS lines, SUM(rpa_sat)::DECIMAL(27,2) AS turnover,
       MIN(calday) AS first_day, MAX(calday) AS last_day
FROM bills_item
WHERE billnum IS NOT NULL AND billnum NOT IN (SELECT billnum FROM bills_head WHERE billnum IS NOT NULL)
GROUP BY billnum
"""

RECEIPTS_WITHOUT_LINES_SQL = """
SELECT DISTINCT billnum, plant, calday FROM bills_head
WHERE billnum IS NOT NULL AND billnum NOT IN (SELECT billnum FROM bills_item WHERE billnum IS NOT NULL)
"""

REPEATED_RECEIPT_LINES_SQL = """
SELECT billnum, billitem, material, qty, netval, tax, rpa_sat, calday, COUNT(*) AS copies
FROM bills_item GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_RECEIPT_LINES_SQL = """
SELECT i.billnum, i.billitem, i.material, i.calday AS line_day, h.calday AS head_day,
       (i.calday - h.calday)::INTEGER AS days_late,
       strftime(i.calday, '%Y-%m') <> strftime(h.calday, '%Y-%m') AS month_change
FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
WHERE i.calday IS NOT NULL AND h.calday IS NOT NULL AND i.calday <> h.calday
"""

RECEIPTS_SPANNING_MONTHS_SQL = """
SELECT billnum, MIN(calday) AS first_day, MAX(calday) AS last_day,
       COUNT(DISTINCT strftime(calday, '%Y-%m')) AS months, COUNT(*) AS lines
FROM bills_item WHERE billnum IS NOT NULL AND calday IS NOT NULL
GROUP BY billnum HAVING COUNT(DISTINCT strftime(calday, '%Y-%m')) >= 2
"""

UNKNOWN_STORE_ACTIVITY_SQL = """
WITH codes AS (
  SELECT plant FROM bills_head WHERE plant IS NOT NULL
  UNION SELECT rtrim(plant) FROM traffic WHERE plant IS NOT NULL
  UNION SELECT plant FROM coupons WHERE plant IS NOT NULL),
unknown AS (SELECT plant FROM codes WHERE plant NOT IN (SELECT plant FROM stores WHERE plant IS NOT NULL))
SELECT u.plant,
  (SELECT COUNT(DISTINCT billnum) FROM bills_head h WHERE h.plant = u.plant) AS receipts,
  (SELECT COUNT(*) FROM traffic t WHERE rtrim(t.plant) = u.plant) AS readings,
  (SELECT SUM(quantity)::BIGINT FROM traffic t WHERE rtrim(t.plant) = u.plant) AS visitors,
  (SELECT COUNT(*) FROM coupons c WHERE c.plant = u.plant) AS coupons
FROM unknown u
"""

LINE_AMOUNT_CONSISTENCY_SQL = """
SELECT billnum, billitem, material, netval, tax, rpa_sat,
       CASE WHEN netval IS NULL OR tax IS NULL OR rpa_sat IS NULL THEN 'missing' ELSE 'mismatch' END AS issue
FROM bills_item
WHERE netval IS NULL OR tax IS NULL OR rpa_sat IS NULL OR rpa_sat <> netval + tax
"""

SCHEMA_CONFORMANCE_REPORT_SQL = f"""
SELECT 'stores' AS table_name, 'plant' AS column_name, COUNT(plant) AS checked,
       COUNT(*) FILTER (WHERE length(plant) > 4) AS violations FROM stores
UNION ALL SELECT 'bills_head', 'plant', COUNT(plant), COUNT(*) FILTER (WHERE length(plant) > 4) FROM bills_head
UNION ALL SELECT 'coupons', 'plant', COUNT(plant), COUNT(*) FILTER (WHERE length(plant) > 4) FROM coupons
UNION ALL SELECT 'coupons', 'coupon_num', COUNT(coupon_num), COUNT(*) FILTER (WHERE length(coupon_num) > 20) FROM coupons
UNION ALL SELECT 'promos', 'promo_name', COUNT(promo_name), COUNT(*) FILTER (WHERE length(promo_name) > 20) FROM promos
UNION ALL SELECT 'promos', 'promo_type', COUNT(promo_type), COUNT(*) FILTER (WHERE length(promo_type) > 4) FROM promos
UNION ALL SELECT 'promo_types', 'promo_type', COUNT(promo_type), COUNT(*) FILTER (WHERE length(promo_type) > 4) FROM promo_types
UNION ALL SELECT 'traffic', 'plant', COUNT(plant), COUNT(*) FILTER (WHERE length(rtrim(plant)) > 4) FROM traffic
UNION ALL SELECT 'traffic', 'frame_id', COUNT(frame_id), COUNT(*) FILTER (WHERE length(rtrim(frame_id)) > 10) FROM traffic
UNION ALL SELECT 'traffic', 'time', COUNT(time), COUNT(*) FILTER (WHERE length(time) > 6) FROM traffic
UNION ALL SELECT 'traffic', 'date', COUNT(date),
          COUNT(*) FILTER (WHERE date IS NOT NULL AND {day_first('date')} IS NULL) FROM traffic
"""

STORES_WITHOUT_ACTIVITY_SQL = f"""
WITH known AS (SELECT DISTINCT plant FROM stores WHERE plant IS NOT NULL),
sold AS (SELECT DISTINCT h.plant FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
         WHERE i.calday {PERIOD}),
visited AS (SELECT DISTINCT plant FROM ({readings_sql()}) WHERE day {PERIOD}),
redeemed AS (SELECT DISTINCT plant FROM coupons WHERE calday {PERIOD}),
flags AS (
  SELECT k.plant, k.plant IN (SELECT plant FROM sold WHERE plant IS NOT NULL) AS has_sales,
         k.plant IN (SELECT plant FROM visited WHERE plant IS NOT NULL) AS has_traffic,
         k.plant IN (SELECT plant FROM redeemed WHERE plant IS NOT NULL) AS has_coupons
  FROM known k)
SELECT * FROM flags WHERE NOT (has_sales AND has_traffic AND has_coupons)
"""
