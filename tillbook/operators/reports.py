"""Sales reports: rankings, trends, baskets, receipt values and conversion.

Every report aggregates before it ranks or windows, so windows only ever
see one row per store and day, week or product, never the raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import MONTH_TAG, month_range
from tillbook.functions.money import MONEY, WIDE_MONEY, count_dec, percent_change, ratio
from tillbook.functions.sqltext import PERIOD, cents, div_half_up, readings_sql
from tillbook.operators.coupons import period_coupons
from tillbook.operators.ranking import dense_rank_desc
from tillbook.operators.sales import period_lines, receipt_totals, receipts_with_store, sales_by_store
from tillbook.operators.traffic import period_readings, traffic_by_store
from tillbook.session import cut_lineage


def top_materials_per_store(items, heads, start, end, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest turnover in each store."""
    per_bill = (period_lines(items, start, end)
                .where(F.col("billnum").isNotNull() & F.col("material").isNotNull())
                .groupBy("billnum", "material")
                .agg(F.sum("rpa_sat").alias("turnover"), F.sum("qty").alias("sold_materials")))
    per_store = (per_bill.join(heads.select("billnum", "plant"), "billnum")
                 .where(F.col("plant").isNotNull())
                 .groupBy("plant", "material")
                 .agg(F.sum("turnover").cast(WIDE_MONEY).alias("turnover"),
                      F.sum("sold_materials").alias("sold_materials")))
    w = Window.partitionBy("plant").orderBy(F.desc_nulls_last("turnover"), F.asc("material"))
    return (per_store.withColumn("rank_no", F.row_number().over(w))
            .where(F.col("rank_no") <= k)
            .select("plant", F.col("rank_no").cast("int"), "material", "turnover", "sold_materials"))


def material_sales_ranking(items, start, end) -> DataFrame:
    """All products by turnover, with units, receipts and turnover share.

    The per-product totals are written once to the shared checkpoint folder;
    the grand total and the rank are computed from them, the rank without
    gathering all products in one task (``dense_rank_desc``)."""
    lines = period_lines(items, start, end)
    per_material = cut_lineage(
        lines.where(F.col("material").isNotNull())
        .groupBy("material")
        .agg(F.sum("rpa_sat").cast(WIDE_MONEY).alias("turnover"),
             F.sum("qty").alias("sold_materials"),
             F.count_distinct("billnum").alias("bills_num")))
    total = per_material.agg(F.sum("turnover").alias("t")).first()["t"]
    total_col = F.lit(total).cast("double")
    share = F.when(total_col != 0, F.col("turnover").cast("double") / total_col)
    ranked = dense_rank_desc(per_material, "turnover", "turnover_rank")
    return ranked.select("material", "turnover", "sold_materials", "bills_num",
                         share.alias("share"), "turnover_rank")


def basket_size_distribution(items, start, end) -> DataFrame:
    """Receipts per number of lines, with their mean value."""
    receipts = receipt_totals(items, start, end)
    return (receipts.groupBy(F.col("lines").cast("bigint").alias("lines"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 ratio(F.sum("turnover"), count_dec(F.count("turnover")), 2).alias("avg_value")))


def receipt_values_by_store(items, heads, start, end) -> DataFrame:
    """Each receipt's value over its lines in the period, once per distinct
    non-NULL store among its heads; NULL values left out."""
    stores_of_receipt = (heads.where(F.col("billnum").isNotNull() & F.col("plant").isNotNull())
                         .select("billnum", "plant").distinct())
    values = receipt_totals(items, start, end).where(F.col("turnover").isNotNull())
    return values.join(stores_of_receipt, "billnum").select("plant", "billnum",
                                                            F.col("turnover").alias("value"))


def exact_quantiles(values: DataFrame, key: str, value: str, quantiles: dict[str, float],
                    width: int = 100) -> DataFrame:
    """Nearest-rank quantiles (the value at rank ``ceil(q*n)``) per group, with
    ``n`` and ``largest``, exactly and without sorting a whole group in one task.

    Equal values are counted first. The different values are then ranked in
    stretches of ``width``, and the counts of the lower stretches are added.
    Amounts in cents have at most ``100 * width`` values in a stretch.
    """
    counts = (values.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_stretch", F.floor(F.col("_value") / width)))
    lower = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (counts.groupBy(key, "_stretch").agg(F.sum("_n").alias("_n"))
                 .select(key, "_stretch", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"),
                         F.sum("_n").over(Window.partitionBy(key)).alias("n")))
    upto = F.col("_lower") + F.sum("_n").over(Window.partitionBy(key, "_stretch").orderBy("_value"))
    return (counts.join(stretches, [key, "_stretch"]).withColumn("_rank", upto)
            .groupBy(key, "n")
            .agg(F.max("_value").alias("largest"),
                 *[F.min(F.when(F.col("_rank") >= F.ceil(F.col("n") * F.lit(q)), F.col("_value"))).alias(name)
                   for name, q in quantiles.items()]))


def bill_value_quantiles(items, heads, start, end) -> DataFrame:
    """Exact median, 90th percentile (nearest rank) and maximum receipt
    value per store."""
    values = receipt_values_by_store(items, heads, start, end)
    q = exact_quantiles(values, "plant", "value", {"p50": 0.5, "p90": 0.9})
    return q.select("plant", F.col("n").alias("receipts"),
                    F.col("p50").cast(WIDE_MONEY), F.col("p90").cast(WIDE_MONEY),
                    F.col("largest").cast(WIDE_MONEY).alias("max_value"))


def _daily_store_turnover(items, heads, start, end) -> DataFrame:
    return (receipts_with_store(items, heads, start, end, by=("calday",))
            .where(F.col("plant").isNotNull())
            .groupBy("plant", "calday")
            .agg(F.sum("turnover").cast(WIDE_MONEY).alias("turnover")))


def store_weekly_trend(items, heads, start, end) -> DataFrame:
    """Weekly (Monday-based) turnover per store and change against the
    store's previous calendar week."""
    week = F.date_sub(F.next_day(F.col("calday"), "Mon"), 7)
    weekly = (receipts_with_store(items, heads, start, end, by=("calday",))
              .where(F.col("plant").isNotNull())
              .groupBy("plant", week.alias("week"))
              .agg(F.sum("turnover").cast(WIDE_MONEY).alias("turnover")))
    prev = weekly.select("plant", F.date_add("week", 7).alias("week"),
                         F.col("turnover").alias("prev_turnover"))
    change = percent_change(F.col("turnover"), F.col("prev_turnover"))
    return (weekly.join(prev, ["plant", "week"], "left")
            .select("plant", "week", "turnover", "prev_turnover", change.alias("change_pct")))


def previous_month(month: str) -> str:
    """The ``yyyy-MM`` month before ``month``."""
    day = month_range(month)[0] - dt.timedelta(days=1)
    return f"{day.year:04d}-{day.month:02d}"


def store_month_over_month(items, heads, traffic, stores, months: list[str]) -> DataFrame:
    """Per known store and month of ``months`` (``yyyy-MM``): turnover,
    receipts, visitors, conversion (receipts per 100 visitors) and receipt
    value, beside the same figures of the month before, with the change in
    percent (1 place) and the conversion change in points.

    Sales and visitors are aggregated once, keyed by month and store, over
    the requested months and the month before each; the comparison is a
    window over each store's few month rows, so every table is read once."""
    months = sorted(set(months))
    needed = sorted(set(months) | {previous_month(m) for m in months})
    lo, hi = month_range(needed[0])[0], month_range(needed[-1])[1]
    keys = [MONTH_TAG, "plant"]
    sales = sales_by_store(items, heads, lo, hi, needed).select(*keys, "turnover", "bills_num")
    visitors = traffic_by_store(traffic, lo, hi, needed)
    grid = _known_plants(stores).select(
        F.explode(F.array(*[F.lit(m) for m in needed])).alias(MONTH_TAG), "plant")
    per = grid.join(sales, keys, "left").join(visitors, keys, "left")
    # One row per store and needed month, and the month before each
    # requested month is needed, so the previous row is the previous month.
    w = Window.partitionBy("plant").orderBy(MONTH_TAG)
    j = (per.select(*keys, "turnover", "bills_num", "traffic",
                    *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("turnover", "bills_num", "traffic")])
         .where(F.col(MONTH_TAG).isin(months)))

    def conversion(bills, visits):
        return ratio(count_dec(bills * 100), count_dec(visits), 2)

    t, pt = F.col("turnover"), F.col("prev_turnover")
    b, pb = F.col("bills_num"), F.col("prev_bills_num")
    v, pv = F.col("traffic"), F.col("prev_traffic")
    return j.select(
        F.col(MONTH_TAG).alias("month"), "plant",
        t.alias("turnover"), pt.alias("prev_turnover"), percent_change(t, pt).alias("turnover_change_pct"),
        b.alias("bills_num"), pb.alias("prev_bills_num"),
        percent_change(count_dec(b), count_dec(pb)).alias("bills_change_pct"),
        v.alias("traffic"), pv.alias("prev_traffic"),
        percent_change(count_dec(v), count_dec(pv)).alias("traffic_change_pct"),
        conversion(b, v).alias("plant_cr"), conversion(pb, pv).alias("prev_plant_cr"),
        (conversion(b, v) - conversion(pb, pv)).cast(MONEY).alias("plant_cr_change"),
        ratio(t, count_dec(b), 1).alias("bill_avg"), ratio(pt, count_dec(pb), 1).alias("prev_bill_avg"))


def month_to_date_turnover(items, heads, start, end) -> DataFrame:
    """Daily turnover per store and its running total within the month."""
    daily = _daily_store_turnover(items, heads, start, end)
    w = (Window.partitionBy("plant", F.trunc("calday", "month")).orderBy("calday")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("plant", "calday", "turnover",
                        F.sum("turnover").over(w).cast(WIDE_MONEY).alias("mtd_turnover"))


def material_unit_price_changes(items) -> DataFrame:
    """Average unit price of each product per day and its change from the
    product's previous selling day."""
    daily = (items.where(F.col("material").isNotNull() & F.col("calday").isNotNull()
                         & F.col("rpa_sat").isNotNull() & (F.col("qty") > 0))
             .groupBy("material", "calday")
             .agg(F.sum("rpa_sat").alias("amount"), F.sum("qty").alias("units")))
    price = ratio(F.col("amount"), count_dec(F.col("units")), 2)
    w = Window.partitionBy("material").orderBy("calday")
    priced = daily.select("material", "calday", price.alias("unit_price"))
    prev = F.lag("unit_price").over(w)
    return priced.select("material", "calday", "unit_price", prev.alias("prev_unit_price"),
                         (F.col("unit_price") - prev).cast(MONEY).alias("price_change"))


def returns_by_store(items, heads, start, end) -> DataFrame:
    """Returned lines, units and value per store, from negative quantities."""
    returns = period_lines(items, start, end).where(F.col("qty") < 0)
    per_bill = (returns.where(F.col("billnum").isNotNull()).groupBy("billnum")
                .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"),
                     F.sum("rpa_sat").alias("value")))
    return (per_bill.join(heads.select("billnum", "plant"), "billnum")
            .where(F.col("plant").isNotNull())
            .groupBy("plant")
            .agg(F.sum("lines").cast("bigint").alias("return_lines"),
                 (-F.sum("qty")).cast("bigint").alias("returned_units"),
                 (-F.sum("value")).cast(WIDE_MONEY).alias("returned_value"),
                 F.count_distinct("billnum").alias("receipts")))


def material_return_rate(items, start, end) -> DataFrame:
    """Per product over the period: units sold on positive lines, units and
    value taken back on negative lines, and returned units as a share of
    sold units (NULL when none were sold)."""
    q = F.col("qty")
    per = (period_lines(items, start, end)
           .where(F.col("material").isNotNull())
           .groupBy("material")
           .agg(F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
                F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_units"),
                F.coalesce(-F.sum(F.when(q < 0, F.col("rpa_sat"))), F.lit(0))
                .cast(WIDE_MONEY).alias("returned_value")))
    rate = F.when(F.col("sold_units") > 0,
                  F.col("returned_units").cast("double") / F.col("sold_units").cast("double"))
    return per.select("material", "sold_units", "returned_units", "returned_value",
                      rate.alias("return_rate"))


def basket_value_by_weekday(items, heads, start, end) -> DataFrame:
    """Per head store and weekday of the line date (1 Monday to 7 Sunday):
    receipts, lines and turnover, and the mean value and number of lines
    per receipt, rounded half away from zero to cents."""
    weekday = (F.dayofweek("calday") + 5) % 7 + 1
    per = (receipts_with_store(items, heads, start, end, by=("calday",))
           .where(F.col("plant").isNotNull())
           .groupBy("plant", weekday.alias("weekday"))
           .agg(F.count_distinct("billnum").alias("receipts"),
                F.sum("lines").cast("bigint").alias("lines"),
                F.sum("turnover").cast(WIDE_MONEY).alias("turnover")))
    receipts = count_dec(F.col("receipts"))
    return per.select("plant", F.col("weekday").cast("int"), "receipts", "lines", "turnover",
                      ratio(F.col("turnover"), receipts, 2).alias("avg_value"),
                      ratio(count_dec(F.col("lines")), receipts, 2).alias("avg_lines"))


def coupon_receipt_uplift(items, heads, coupons, start, end) -> DataFrame:
    """Per store, receipts that carried a coupon of the period against those
    that did not: how many of each, their mean value (2 places) and how much
    higher the mean with a coupon is, in percent (1 place).

    A receipt's value is the sum of its lines in the period (receipts whose
    value is NULL are left out); it counts once for each distinct store among
    its heads.  The coupon side is reduced to distinct receipt numbers before
    it is joined, so a receipt with many coupons is one row."""
    values = (receipt_totals(items, start, end).where(F.col("turnover").isNotNull())
              .select("billnum", F.col("turnover").alias("value")))
    stores_of = (heads.where(F.col("billnum").isNotNull() & F.col("plant").isNotNull())
                 .select("billnum", "plant").distinct())
    couponed = (period_coupons(coupons, start, end).where(F.col("billnum").isNotNull())
                .select("billnum").distinct().withColumn("with_coupon", F.lit(True)))
    flag = F.coalesce(F.col("with_coupon"), F.lit(False))
    v = F.col("value")
    per = (values.join(stores_of, "billnum").join(couponed, "billnum", "left")
           .groupBy("plant")
           .agg(F.count_if(flag).alias("nw"), F.count_if(~flag).alias("nwo"),
                F.sum(F.when(flag, v)).alias("sw"), F.sum(F.when(~flag, v)).alias("swo")))
    nw, nwo = count_dec(F.col("nw")), count_dec(F.col("nwo"))
    sw, swo = F.col("sw"), F.col("swo")
    uplift = percent_change(sw * nwo, swo * nw)
    return per.select("plant", F.col("nw").alias("receipts_with_coupon"),
                      F.col("nwo").alias("receipts_without_coupon"),
                      ratio(sw, nw, 2).alias("avg_value_with_coupon"),
                      ratio(swo, nwo, 2).alias("avg_value_without_coupon"),
                      uplift.alias("uplift_pct"))


def _hour(time, pattern: str):
    """Hour of a time of day written as digits; NULL where it is none."""
    hour = F.substring(F.lpad(time, 6, "0"), 1, 2).cast("int")
    return F.when(time.rlike(pattern), F.when(F.substring(F.lpad(time, 6, "0"), 1, 2) < "24", hour))


def store_hour_conversion(stores, items, heads, times, traffic, start, end) -> DataFrame:
    """Receipts per hundred visitors of known stores by hour of day.

    A receipt counts at its earliest till time; one without a time is left
    out.  Hours with receipts or readings have a row."""
    hours = (times.select("billnum", _hour(F.col("time"), "^[0-9]{5,6}$").alias("hour"))
             .where(F.col("hour").isNotNull()).groupBy("billnum").agg(F.min("hour").alias("hour")))
    receipts = receipt_totals(items, start, end).select("billnum").join(hours, "billnum")
    bills = (receipts.join(heads.select("billnum", "plant").distinct(), "billnum")
             .groupBy("plant", "hour").agg(F.count(F.lit(1)).alias("bills_num")))
    visits = (period_readings(traffic, start, end)
              .withColumn("hour", _hour(F.col("time"), "^[0-9]{6}$")).where(F.col("hour").isNotNull())
              .groupBy("plant", "hour").agg(F.sum("quantity").alias("traffic")))
    both = bills.join(visits, ["plant", "hour"], "full").join(_known_plants(stores), "plant")
    count = F.coalesce("bills_num", F.lit(0)).cast("bigint")
    return both.select("plant", "hour", count.alias("bills_num"), "traffic",
                       ratio(count_dec(count * 100), count_dec(F.col("traffic")), 2).alias("plant_cr"))


def _known_plants(stores) -> DataFrame:
    return stores.where(F.col("plant").isNotNull()).select("plant").distinct()


def store_conversion_ranking(stores, items, heads, traffic, start, end) -> DataFrame:
    """Known stores ranked by receipts per hundred visitors."""
    bills = (receipt_totals(items, start, end).select("billnum")
             .join(heads.select("billnum", "plant"), "billnum")
             .groupBy("plant").agg(F.count_distinct("billnum").alias("bills_num")))
    visits = (period_readings(traffic, start, end).groupBy("plant")
              .agg(F.sum("quantity").alias("traffic")))
    j = (_known_plants(stores).join(bills, "plant", "left").join(visits, "plant", "left")
         .select("plant", F.coalesce("bills_num", F.lit(0)).cast("bigint").alias("bills_num"),
                 F.col("traffic").cast("bigint").alias("traffic")))
    cr = ratio(count_dec(F.col("bills_num") * 100), count_dec(F.col("traffic")), 2)
    ranked = j.withColumn("plant_cr", cr)
    w = Window.orderBy(F.desc_nulls_last("plant_cr"), F.asc("plant"))
    return ranked.withColumn("cr_rank", F.row_number().over(w).cast("int"))


def store_daily_conversion(stores, items, heads, traffic, start, end) -> DataFrame:
    """Per known store and day: receipts, visitors and receipts per hundred
    visitors."""
    known = _known_plants(stores)
    bills = (receipt_totals(items, start, end, by=("calday",)).select("billnum", "calday")
             .join(heads.select("billnum", "plant"), "billnum")
             .join(known, "plant", "left_semi")
             .groupBy("plant", F.col("calday").alias("day"))
             .agg(F.count_distinct("billnum").alias("bills_num")))
    visits = (period_readings(traffic, start, end).join(known, "plant", "left_semi")
              .groupBy("plant", "day").agg(F.sum("quantity").alias("traffic"),
                                           F.count(F.lit(1)).alias("readings")))
    j = bills.join(visits, ["plant", "day"], "full")
    cr = ratio(count_dec(F.col("bills_num") * 100), count_dec(F.col("traffic")), 2)
    return j.select("plant", "day",
                    F.coalesce("bills_num", F.lit(0)).cast("bigint").alias("bills_num"),
                    F.col("traffic").cast("bigint").alias("traffic")).withColumn("plant_cr", cr)



# Reference SQL (DuckDB, tables as views under their names) for the default period.

_PAIRS = f"""SELECT l.*, h.plant FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
             WHERE l.calday {PERIOD}"""

TOP_MATERIALS_PER_STORE_SQL = f"""
WITH per AS (SELECT plant, material, SUM(rpa_sat)::DECIMAL(27,2) AS turnover,
                    SUM(qty)::BIGINT AS sold_materials
             FROM ({_PAIRS}) WHERE plant IS NOT NULL AND material IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY plant ORDER BY turnover DESC NULLS LAST, material)
             AS rank_no FROM per)
SELECT plant, rank_no::INTEGER AS rank_no, material, turnover, sold_materials FROM r WHERE rank_no <= 10
"""

MATERIAL_SALES_RANKING_SQL = f"""
WITH per AS (SELECT material, SUM(rpa_sat)::DECIMAL(27,2) AS turnover, SUM(qty)::BIGINT AS sold_materials,
                    COUNT(DISTINCT billnum) AS bills_num
             FROM bills_item WHERE calday {PERIOD} AND material IS NOT NULL GROUP BY 1)
SELECT material, turnover, sold_materials, bills_num,
       CASE WHEN SUM(turnover) OVER () <> 0 THEN turnover::DOUBLE / (SUM(turnover) OVER ())::DOUBLE END AS share,
       dense_rank() OVER (ORDER BY turnover DESC NULLS LAST)::INTEGER AS turnover_rank
FROM per
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT billnum, COUNT(*) AS lines, SUM(rpa_sat) AS value FROM bills_item
           WHERE calday {PERIOD} AND billnum IS NOT NULL GROUP BY 1)
SELECT lines, COUNT(*) AS receipts,
       {div_half_up(cents('SUM(value)'), 'COUNT(value) * 100', 2)}::DECIMAL(17,2) AS avg_value
FROM r GROUP BY lines
"""

BILL_VALUE_QUANTILES_SQL = f"""
WITH v AS (SELECT billnum, SUM(rpa_sat) AS value FROM bills_item
           WHERE calday {PERIOD} AND billnum IS NOT NULL GROUP BY 1 HAVING SUM(rpa_sat) IS NOT NULL),
s AS (SELECT DISTINCT billnum, plant FROM bills_head WHERE billnum IS NOT NULL AND plant IS NOT NULL),
r AS (SELECT s.plant, v.value, row_number() OVER (PARTITION BY s.plant ORDER BY v.value) AS rk,
             COUNT(*) OVER (PARTITION BY s.plant) AS n
      FROM v JOIN s ON v.billnum = s.billnum)
SELECT plant, MAX(n) AS receipts,
       MAX(CASE WHEN rk = ceil(0.5 * n) THEN value END)::DECIMAL(27,2) AS p50,
       MAX(CASE WHEN rk = ceil(0.9 * n) THEN value END)::DECIMAL(27,2) AS p90,
       MAX(value)::DECIMAL(27,2) AS max_value
FROM r GROUP BY plant
"""

STORE_WEEKLY_TREND_SQL = f"""
WITH w AS (SELECT plant, date_trunc('week', calday)::DATE AS week, SUM(rpa_sat)::DECIMAL(27,2) AS turnover
           FROM ({_PAIRS}) WHERE plant IS NOT NULL GROUP BY 1, 2)
SELECT a.plant, a.week, a.turnover, b.turnover AS prev_turnover,
       {div_half_up(cents('a.turnover - b.turnover') + ' * 100', cents('b.turnover'), 1)}::DECIMAL(17,2)
         AS change_pct
FROM w a LEFT JOIN w b ON a.plant = b.plant AND b.week = a.week - INTERVAL 7 DAY
"""

MONTH_TO_DATE_TURNOVER_SQL = f"""
WITH d AS (SELECT plant, calday, SUM(rpa_sat)::DECIMAL(27,2) AS turnover
           FROM ({_PAIRS}) WHERE plant IS NOT NULL GROUP BY 1, 2)
SELECT plant, calday, turnover,
       SUM(turnover) OVER (PARTITION BY plant, date_trunc('month', calday) ORDER BY calday
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(27,2) AS mtd_turnover
FROM d
"""

MATERIAL_UNIT_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT material, calday,
                  {div_half_up(cents('SUM(rpa_sat)'), 'SUM(qty) * 100', 2)}::DECIMAL(17,2) AS unit_price
           FROM bills_item
           WHERE material IS NOT NULL AND calday IS NOT NULL AND rpa_sat IS NOT NULL AND qty > 0
           GROUP BY 1, 2)
SELECT material, calday, unit_price,
       lag(unit_price) OVER (PARTITION BY material ORDER BY calday) AS prev_unit_price,
       (unit_price - lag(unit_price) OVER (PARTITION BY material ORDER BY calday))::DECIMAL(17,2)
         AS price_change
FROM d
"""

RETURNS_BY_STORE_SQL = f"""
SELECT plant, COUNT(*) AS return_lines, (-SUM(qty))::BIGINT AS returned_units,
       (-SUM(rpa_sat))::DECIMAL(27,2) AS returned_value, COUNT(DISTINCT billnum) AS receipts
FROM ({_PAIRS}) WHERE qty < 0 AND plant IS NOT NULL GROUP BY plant
"""

MATERIAL_RETURN_RATE_SQL = f"""
WITH a AS (
  SELECT material, SUM(CASE WHEN qty > 0 THEN qty END) AS sold,
         SUM(CASE WHEN qty < 0 THEN qty END) AS back,
         SUM(CASE WHEN qty < 0 THEN rpa_sat END) AS back_value
  FROM bills_item WHERE calday {PERIOD} AND material IS NOT NULL GROUP BY material)
SELECT material, COALESCE(sold, 0)::BIGINT AS sold_units, COALESCE(-back, 0)::BIGINT AS returned_units,
       COALESCE(-back_value, 0)::DECIMAL(27,2) AS returned_value,
       CASE WHEN COALESCE(sold, 0) > 0 THEN COALESCE(-back, 0)::DOUBLE / sold::DOUBLE END AS return_rate
FROM a
"""

BASKET_VALUE_BY_WEEKDAY_SQL = f"""
WITH a AS (
  SELECT plant, isodow(calday) AS weekday, COUNT(DISTINCT billnum) AS receipts, COUNT(*) AS lines,
         SUM(rpa_sat) AS turnover
  FROM ({_PAIRS}) WHERE plant IS NOT NULL GROUP BY 1, 2)
SELECT plant, weekday::INTEGER AS weekday, receipts, lines::BIGINT AS lines,
       turnover::DECIMAL(27,2) AS turnover,
       {div_half_up(cents('turnover'), 'receipts * 100', 2)}::DECIMAL(17,2) AS avg_value,
       {div_half_up('lines', 'receipts', 2)}::DECIMAL(17,2) AS avg_lines
FROM a
"""

STORE_CONVERSION_RANKING_SQL = f"""
WITH k AS (SELECT DISTINCT plant FROM stores WHERE plant IS NOT NULL),
b AS (SELECT plant, COUNT(DISTINCT billnum) AS bills_num FROM ({_PAIRS}) GROUP BY 1),
t AS (SELECT plant, SUM(quantity)::BIGINT AS traffic FROM ({readings_sql()}) WHERE day {PERIOD} GROUP BY 1),
j AS (SELECT k.plant, COALESCE(b.bills_num, 0) AS bills_num, t.traffic,
             {div_half_up('COALESCE(b.bills_num, 0) * 100', 't.traffic', 2)}::DECIMAL(17,2) AS plant_cr
      FROM k LEFT JOIN b ON k.plant = b.plant LEFT JOIN t ON k.plant = t.plant)
SELECT *, row_number() OVER (ORDER BY plant_cr DESC NULLS LAST, plant)::INTEGER AS cr_rank FROM j
"""

STORE_DAILY_CONVERSION_SQL = f"""
WITH k AS (SELECT DISTINCT plant FROM stores WHERE plant IS NOT NULL),
b AS (SELECT plant, calday AS day, COUNT(DISTINCT billnum) AS bills_num FROM ({_PAIRS})
      WHERE plant IN (SELECT plant FROM k) GROUP BY 1, 2),
t AS (SELECT plant, day, SUM(quantity)::BIGINT AS traffic FROM ({readings_sql()})
      WHERE day {PERIOD} AND plant IN (SELECT plant FROM k) GROUP BY 1, 2)
SELECT COALESCE(b.plant, t.plant) AS plant, COALESCE(b.day, t.day) AS day,
       COALESCE(b.bills_num, 0) AS bills_num, t.traffic,
       {div_half_up('COALESCE(b.bills_num, 0) * 100', 't.traffic', 2)}::DECIMAL(17,2) AS plant_cr
FROM b FULL JOIN t ON b.plant = t.plant AND b.day = t.day
"""

_MONTH_RANGE = "BETWEEN DATE '2020-12-01' AND DATE '2021-02-28'"

STORE_MONTH_OVER_MONTH_SQL = f"""
WITH k AS (SELECT DISTINCT plant FROM stores WHERE plant IS NOT NULL),
m AS (SELECT * FROM (VALUES ('2020-12'), ('2021-01'), ('2021-02')) t(month)),
s AS (SELECT h.plant, strftime(l.calday, '%Y-%m') AS month, SUM(l.rpa_sat) AS turnover,
             COUNT(DISTINCT l.billnum) AS bills
      FROM bills_item l JOIN bills_head h ON l.billnum = h.billnum
      WHERE l.calday {_MONTH_RANGE} GROUP BY 1, 2),
v AS (SELECT plant, strftime(day, '%Y-%m') AS month, SUM(quantity) AS traffic
      FROM ({readings_sql()}) WHERE day {_MONTH_RANGE} GROUP BY 1, 2),
a AS (SELECT k.plant, m.month, s.turnover, s.bills, v.traffic FROM k CROSS JOIN m
      LEFT JOIN s ON s.plant = k.plant AND s.month = m.month
      LEFT JOIN v ON v.plant = k.plant AND v.month = m.month),
r AS (
  SELECT c.month, c.plant, c.turnover::DECIMAL(27,2) AS turnover, p.turnover::DECIMAL(27,2) AS prev_turnover,
    {div_half_up(cents('c.turnover - p.turnover') + ' * 100', cents('p.turnover'), 1)}::DECIMAL(17,2)
      AS turnover_change_pct,
    c.bills AS bills_num, p.bills AS prev_bills_num,
    {div_half_up('(c.bills - p.bills) * 100', 'p.bills', 1)}::DECIMAL(17,2) AS bills_change_pct,
    c.traffic::BIGINT AS traffic, p.traffic::BIGINT AS prev_traffic,
    {div_half_up('(c.traffic - p.traffic) * 100', 'p.traffic', 1)}::DECIMAL(17,2) AS traffic_change_pct,
    {div_half_up('c.bills * 100', 'c.traffic', 2)}::DECIMAL(17,2) AS plant_cr,
    {div_half_up('p.bills * 100', 'p.traffic', 2)}::DECIMAL(17,2) AS prev_plant_cr,
    {div_half_up(cents('c.turnover'), 'c.bills * 100', 1)}::DECIMAL(17,2) AS bill_avg,
    {div_half_up(cents('p.turnover'), 'p.bills * 100', 1)}::DECIMAL(17,2) AS prev_bill_avg
  FROM a c LEFT JOIN a p ON p.plant = c.plant
   AND p.month = strftime(strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
  WHERE c.month IN ('2021-01', '2021-02'))
SELECT month, plant, turnover, prev_turnover, turnover_change_pct, bills_num, prev_bills_num,
       bills_change_pct, traffic, prev_traffic, traffic_change_pct, plant_cr, prev_plant_cr,
       (plant_cr - prev_plant_cr)::DECIMAL(17,2) AS plant_cr_change, bill_avg, prev_bill_avg
FROM r
"""

COUPON_RECEIPT_UPLIFT_SQL = f"""
WITH t AS (SELECT billnum, SUM(rpa_sat) AS value FROM bills_item
           WHERE calday {PERIOD} AND billnum IS NOT NULL GROUP BY billnum),
h AS (SELECT DISTINCT billnum, plant FROM bills_head WHERE billnum IS NOT NULL AND plant IS NOT NULL),
c AS (SELECT DISTINCT billnum FROM coupons WHERE calday {PERIOD} AND billnum IS NOT NULL),
r AS (SELECT h.plant, t.value, c.billnum IS NOT NULL AS with_coupon
      FROM t JOIN h ON t.billnum = h.billnum LEFT JOIN c ON t.billnum = c.billnum
      WHERE t.value IS NOT NULL),
a AS (SELECT plant, COUNT(*) FILTER (WHERE with_coupon) AS nw, COUNT(*) FILTER (WHERE NOT with_coupon) AS nwo,
             SUM(value) FILTER (WHERE with_coupon) AS sw, SUM(value) FILTER (WHERE NOT with_coupon) AS swo
      FROM r GROUP BY plant)
SELECT plant, nw AS receipts_with_coupon, nwo AS receipts_without_coupon,
       {div_half_up(cents('sw'), 'nw * 100', 2)}::DECIMAL(17,2) AS avg_value_with_coupon,
       {div_half_up(cents('swo'), 'nwo * 100', 2)}::DECIMAL(17,2) AS avg_value_without_coupon,
       {div_half_up(cents('sw') + ' * nwo * 100 - ' + cents('swo') + ' * nw * 100',
                    cents('swo') + ' * nw', 1)}::DECIMAL(17,2) AS uplift_pct
FROM a
"""

STORE_HOUR_CONVERSION_SQL = f"""
WITH h AS (SELECT billnum, MIN(lpad(time, 6, '0')[1:2]::INT) AS hour FROM bills_time
           WHERE regexp_full_match(time, '[0-9]{{5,6}}') AND lpad(time, 6, '0')[1:2] < '24' GROUP BY 1),
b AS (SELECT plant, hour, COUNT(DISTINCT billnum) AS bills
      FROM bills_item i JOIN bills_head USING (billnum) JOIN h USING (billnum)
      WHERE i.calday {PERIOD} GROUP BY 1, 2),
v AS (SELECT plant, time[1:2]::INT AS hour, SUM(quantity) AS visits FROM ({readings_sql()})
      WHERE day {PERIOD} AND regexp_full_match(time, '[0-9]{{6}}') AND time[1:2] < '24' GROUP BY 1, 2)
SELECT plant, hour, COALESCE(bills, 0) AS bills_num, visits::BIGINT AS traffic,
       {div_half_up('COALESCE(bills, 0) * 100', 'visits', 2)}::DECIMAL(17,2) AS plant_cr
FROM b FULL JOIN v USING (plant, hour) WHERE plant IN (SELECT plant FROM stores)
"""
