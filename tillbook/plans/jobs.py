"""Runnable jobs: each takes a Spark session and the folder holding the
delivered tables (``<name>.parquet`` per table) and returns a DataFrame.

Period parameters are closed ``[start, end]`` ranges of dates (``date``,
``yyyy-MM-dd`` or ``yyyyMMdd``); load windows are half-open.  Jobs that store
tables write them under a fresh folder below the session's shared
checkpoint folder unless a ``warehouse`` is given.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import (DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, DEFAULT_WINDOW_END,
                      DEFAULT_WINDOW_START)
from tillbook.functions import csvline
from tillbook.functions.dates import month_key
from tillbook.operators import (approx, baskets, breaks, cleaning, coupons, demand, outages, prices, promo_effect, quality,
                                reports, sales, totals, traffic)
from tillbook.operators.forecast import weekday_forecast
from tillbook.plans import backfill, history, loads, mart, refresh, storage, summaries, yearly
from tillbook.schemas import PROMOS
from tillbook.session import new_run_folder
from tillbook.sources.remote import ParquetSource
from tillbook.sources.tables import Tables

S, E = DEFAULT_PERIOD_START, DEFAULT_PERIOD_END


def _inputs(spark, folder) -> mart.MartInputs:
    t = Tables(spark, folder)
    return mart.MartInputs(t.bills_item, t.bills_head, t.traffic, t.coupons, t.promos, t.stores)


# ------------------------------------------------------------------ the mart

def store_mart(spark: SparkSession, folder: str, start="20210101", end="20210228",
               warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored per-store mart for the period and return its rows
    sorted by store."""
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    mart.build_store_mart(spark, _inputs(spark, folder), warehouse, start, end)
    return mart.read_mart(spark, warehouse)


def store_mart_monthly(spark, folder, months=("2021-01", "2021-02")) -> DataFrame:
    return mart.monthly_marts(_inputs(spark, folder), list(months))


def store_mart_history_upsert(spark, folder, periods=(("2021-01-01", "2021-01-31"),
                                                      ("2021-02-01", "2021-02-28"),
                                                      ("2021-01-01", "2021-02-28"),
                                                      ("2021-01-01", "2021-01-31")),
                              history: str | None = None) -> DataFrame:
    """Merge the mart of each period into a history table, in order."""
    history = history or new_run_folder(spark, "mart_history")
    mart.upsert_mart_history(spark, _inputs(spark, folder), history, list(periods))
    return mart.read_history(spark, history)


CLEANED = ("bills_item", "bills_head", "traffic", "coupons", "promos", "stores")


def removed_delivery_rows(spark, folder, warehouse: str | None = None) -> DataFrame:
    """Set aside repeated rows and counter glitches of the mart's tables under
    ``<warehouse>/removed``, and count them per table and reason."""
    warehouse = warehouse or new_run_folder(spark, "cleaning")
    t = Tables(spark, folder)
    removed = {}
    for name in CLEANED:
        path = f"{warehouse}/removed/{name}"
        storage.write_table(cleaning.set_aside(getattr(t, name)), path)
        removed[name] = spark.read.parquet(path)
    return cleaning.removal_counts(removed)


def cleaned_store_mart(spark, folder, start=S, end=E) -> DataFrame:
    """The store mart from tables without repeated rows and counter glitches,
    beside the figures that the tables as delivered give."""
    t = Tables(spark, folder)
    # One matched row is kept per coupon, so a repeated line changes nothing there: the lines
    # need no grouping by all their columns before coupons are matched to them.
    clean = mart.MartInputs(*[cleaning.cleaned(getattr(t, name)) for name in CLEANED], coupon_items=t.bills_item)
    return cleaning.beside_raw(clean.mart(start, end), t.bills_item, t.bills_head, t.traffic, start, end)


# ------------------------------------------------- against the year before

def _with_archive(t: Tables, name: str) -> DataFrame:
    """A fact table together with its rows of the year before."""
    return getattr(t, name).unionByName(getattr(t, f"{name}_archive"))


def _all_years(spark, folder) -> mart.MartInputs:
    t = Tables(spark, folder)
    facts = [_with_archive(t, name) for name in ("bills_item", "bills_head", "traffic", "coupons")]
    return mart.MartInputs(*facts, t.promos, t.stores)


def store_mart_year_over_year(spark, folder, start=S, end=E) -> DataFrame:
    return yearly.mart_year_over_year(_all_years(spark, folder), start, end)


def backfill_warehouse(spark, folder, first="2020-01", last="2021-03", warehouse=None) -> DataFrame:
    """Load all months of the range, then build the mart of each from what is
    stored; returns the stored marts."""
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    backfill.backfill(spark, _all_years(spark, folder), warehouse, first, last)
    return backfill.stored_marts(spark, warehouse)


def turnover_change_drivers(spark, folder, start=S, end=E) -> DataFrame:
    return yearly.turnover_drivers(_all_years(spark, folder), start, end)


def assortment_changes(spark, folder, start=S, end=E) -> DataFrame:
    return yearly.assortment_changes(_with_archive(Tables(spark, folder), "bills_item"), start, end)


def store_hour_conversion(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_hour_conversion(t.stores, t.bills_item, t.bills_head, t.bills_time, t.traffic, start, end)


# ------------------------------------------------------------ mart branches

def sales_by_store(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return sales.sales_by_store(t.bills_item, t.bills_head, start, end)


def receipt_lines_with_store(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return sales.lines_with_store(t.bills_item, t.bills_head, start, end)


def store_daily_sales(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return sales.store_daily_sales(t.bills_item, t.bills_head, start, end)


def traffic_by_store(spark, folder, start=S, end=E) -> DataFrame:
    return traffic.traffic_by_store(Tables(spark, folder).traffic, start, end)


def coupon_discounts(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.coupon_discounts(t.coupons, t.promos, t.bills_item, start, end)


def coupons_by_store(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.coupons_by_store(t.coupons, t.promos, t.bills_item, start, end).select(
        "plant", "promo_materials", "coupon_discount")


def coupon_line_matches(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.line_matches(t.coupons, t.promos, t.bills_item, start, end)


def coupon_match_audit(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.match_audit(t.coupons, t.promos, t.bills_item, start, end)


def coupon_redemption_lag(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.redemption_lag(t.coupons, t.bills_head, start, end)


def coupon_overdiscounts(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.overdiscounts(t.coupons, t.promos, t.bills_item, start, end)


def promo_performance(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.promo_performance(t.coupons, t.promos, t.bills_item, start, end)


def promo_type_summary(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return coupons.promo_type_summary(t.coupons, t.promos, t.bills_item, t.promo_types, start, end)


# ---------------------------------------------------------------- loads

def _load_months(spark, folder, table, start, end, warehouse) -> DataFrame:
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    source = ParquetSource(folder).read(spark, table)
    loads.load_months(spark, source, table, warehouse, start, end)
    return loads.stored(spark, warehouse, table)


def load_bills_item_months(spark, folder, start=DEFAULT_WINDOW_START, end=DEFAULT_WINDOW_END,
                           warehouse=None) -> DataFrame:
    return _load_months(spark, folder, "bills_item", start, end, warehouse)


def load_bills_head_months(spark, folder, start=DEFAULT_WINDOW_START, end=DEFAULT_WINDOW_END,
                           warehouse=None) -> DataFrame:
    return _load_months(spark, folder, "bills_head", start, end, warehouse)


def load_traffic_months(spark, folder, start=DEFAULT_WINDOW_START, end=DEFAULT_WINDOW_END,
                        warehouse=None) -> DataFrame:
    return _load_months(spark, folder, "traffic", start, end, warehouse)


def _load_full(spark, folder, file_name, warehouse, reject_limit=10) -> DataFrame:
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    feed = Tables(spark, folder).feed_lines
    result = loads.load_full(spark, feed, file_name, warehouse, reject_limit)
    return loads.stored(spark, result.path.rsplit("/", 1)[0], result.table)


def load_stores_full(spark, folder, warehouse=None) -> DataFrame:
    return _load_full(spark, folder, "stores.csv", warehouse)


def load_promos_full(spark, folder, warehouse=None) -> DataFrame:
    return _load_full(spark, folder, "promos.csv", warehouse)


def load_promo_types_full(spark, folder, warehouse=None) -> DataFrame:
    return _load_full(spark, folder, "promo_types.csv", warehouse)


def load_coupons_full(spark, folder, warehouse=None) -> DataFrame:
    return _load_full(spark, folder, "coupons.csv", warehouse)


def refresh_warehouse(spark, folder, window_start=DEFAULT_WINDOW_START,
                      window_end=DEFAULT_WINDOW_END, period_start=S, period_end=E,
                      warehouse=None) -> DataFrame:
    """The whole refresh into a warehouse whose full-load tables start as
    the delivered tables; returns the stored mart."""
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    source = ParquetSource(folder)
    refresh.seed_warehouse(spark, source, warehouse, ["stores", "promo_types", "promos", "coupons"])
    refresh.refresh_warehouse(spark, source, source.read(spark, "feed_lines"), warehouse,
                              window_start, window_end, period_start, period_end)
    return refresh.stored_mart(spark, warehouse)


def refresh_warehouse_resume(spark, folder, stops=("load_traffic", "load_promos"),
                             warehouse=None) -> DataFrame:
    """The refresh stopped after each step in ``stops`` and resumed each
    time; the final mart equals that of one uninterrupted run."""
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    source = ParquetSource(folder)
    refresh.seed_warehouse(spark, source, warehouse, ["stores", "promo_types", "promos", "coupons"])
    feed = source.read(spark, "feed_lines")
    for stop in list(stops) + [None]:
        try:
            refresh.refresh_warehouse(spark, source, feed, warehouse, stop_after=stop)
        except refresh.RefreshInterrupted:
            continue
    return refresh.stored_mart(spark, warehouse)


# ------------------------------------------------------------ load reports

def rows_loaded_by_month(spark, folder, start="2021-01-31", end="2021-03-30") -> DataFrame:
    src = ParquetSource(folder)
    parts = [loads.rows_by_month(src.read(spark, t), t, start, end)
             for t in ("bills_item", "bills_head", "traffic")]
    return reduce(DataFrame.unionByName, parts)


def monthly_partition_layout(spark, folder, warehouse=None) -> DataFrame:
    """Write each fact source month-partitioned with a catch-all partition
    and count the rows each partition holds."""
    warehouse = warehouse or new_run_folder(spark, "warehouse")
    src = ParquetSource(folder)
    parts = []
    for t in ("bills_item", "bills_head", "traffic"):
        target = f"{warehouse}/{t}"
        loads.write_partitioned(src.read(spark, t), t, target)
        stored = storage.read_table(spark, target, loads.TABLES[t].schema, partitioned=True)
        parts.append(stored.groupBy(F.col("month").alias("month_key"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(t).alias("table_name"), "month_key", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def load_window_slice(spark, folder, start="2021-01-15", end="2021-02-10") -> DataFrame:
    from tillbook.functions.dates import window_months
    items = Tables(spark, folder).bills_item
    return loads.window_slice(items, "calday", window_months(start, end))


def table_row_counts(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    names = ["bills_item", "bills_head", "traffic", "coupons", "promos", "promo_types",
             "stores", "feed_lines"]
    parts = [getattr(t, n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    return reduce(DataFrame.unionByName, parts)


def _parsed_feeds(spark, folder) -> DataFrame:
    feed = Tables(spark, folder).feed_lines
    parts = [loads.parse_feed(feed, f).select("file_name", "line_no", "line", "reason")
             for f in csvline.FEED_FIELDS]
    return reduce(DataFrame.unionByName, parts)


def csv_reject_report(spark, folder) -> DataFrame:
    parsed = _parsed_feeds(spark, folder)
    # A file that holds a header alone has a row too.
    files = Tables(spark, folder).feed_lines.where(F.col("file_name").isin(*csvline.FEED_FIELDS))
    return (files.select("file_name").distinct().join(parsed, "file_name", "left").groupBy("file_name")
            .agg(F.count("line_no").alias("data_lines"),
                 F.count_if(F.col("line_no").isNotNull() & F.col("reason").isNull()).alias("good_lines"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"))
            .withColumn("passes", F.col("rejected_lines") < 10))


def delivery_changes(spark, folder) -> DataFrame:
    """What the delivered files would change in the loaded tables."""
    t = Tables(spark, folder)
    keys = {"stores": "plant", "promo_types": "promo_type", "promos": "promo_id", "coupons": "coupon_num"}
    parts = [loads.delivery_changes(
        getattr(t, table), loads.parse_feed(t.feed_lines, f"{table}.csv").where(F.col("reason").isNull()), table, key)
        for table, key in keys.items()]
    return reduce(DataFrame.unionByName, parts)


def csv_rejected_lines(spark, folder, quarantine: str | None = None) -> DataFrame:
    """Write every malformed delivered line to a quarantine table and return it."""
    quarantine = quarantine or new_run_folder(spark, "quarantine")
    bad = _parsed_feeds(spark, folder).where(F.col("reason").isNotNull())
    storage.write_table(bad, quarantine)
    return spark.read.parquet(quarantine).select("file_name", "line_no", "line", "reason")


def coupon_date_bounds_check(spark, folder) -> DataFrame:
    feed = Tables(spark, folder).feed_lines
    good = loads.parse_feed(feed, "coupons.csv").where(F.col("reason").isNull())
    m = month_key(F.col("calday"))
    return (good.groupBy(m.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("in_bounds", F.coalesce(F.col("month").isin("2021-01", "2021-02"),
                                                F.lit(False))))


def schema_conformance_report(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return quality.schema_conformance(t.bills_head, t.traffic, t.coupons, t.promos,
                                      t.promo_types, t.stores)


def traffic_date_parse(spark, folder) -> DataFrame:
    return traffic.date_parse_report(Tables(spark, folder).traffic)


def traffic_month_slice(spark, folder, month="2021-02") -> DataFrame:
    return traffic.month_slice(Tables(spark, folder).traffic, month)


# ---------------------------------------------------------------- audits

def duplicate_receipt_heads(spark, folder) -> DataFrame:
    return quality.duplicate_heads(Tables(spark, folder).bills_head)


def orphan_receipt_lines(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return quality.orphan_lines(t.bills_item, t.bills_head)


def receipts_without_lines(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return quality.heads_without_lines(t.bills_head, t.bills_item)


def repeated_receipt_lines(spark, folder) -> DataFrame:
    return quality.repeated_lines(Tables(spark, folder).bills_item)


def late_receipt_lines(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return quality.late_lines(t.bills_item, t.bills_head)


def receipts_spanning_months(spark, folder) -> DataFrame:
    return quality.receipts_spanning_months(Tables(spark, folder).bills_item)


def unknown_store_activity(spark, folder) -> DataFrame:
    t = Tables(spark, folder)
    return quality.unknown_store_activity(t.bills_head, t.traffic, t.coupons, t.stores)


def line_amount_consistency(spark, folder) -> DataFrame:
    return quality.amount_issues(Tables(spark, folder).bills_item)


def duplicate_coupon_numbers(spark, folder) -> DataFrame:
    return coupons.duplicate_numbers(Tables(spark, folder).coupons)


def duplicate_promotions(spark, folder) -> DataFrame:
    return coupons.duplicate_promotions(Tables(spark, folder).promos)


def traffic_duplicate_readings(spark, folder) -> DataFrame:
    return traffic.duplicate_readings(Tables(spark, folder).traffic)


def counter_coverage(spark, folder, start=S, end=E) -> DataFrame:
    return traffic.counter_coverage(Tables(spark, folder).traffic, start, end)


def stores_without_activity(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return quality.stores_without_activity(t.stores, t.bills_item, t.bills_head, t.traffic,
                                           t.coupons, start, end)


# ---------------------------------------------------------------- reports

def hourly_traffic_profile(spark, folder, start=S, end=E) -> DataFrame:
    return traffic.hourly_profile(Tables(spark, folder).traffic, start, end)


def top_materials_per_store(spark, folder, start=S, end=E, k=10) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_materials_per_store(t.bills_item, t.bills_head, start, end, k)


def material_sales_ranking(spark, folder, start=S, end=E) -> DataFrame:
    return reports.material_sales_ranking(Tables(spark, folder).bills_item, start, end)


def basket_size_distribution(spark, folder, start=S, end=E) -> DataFrame:
    return reports.basket_size_distribution(Tables(spark, folder).bills_item, start, end)


def bill_value_quantiles(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.bill_value_quantiles(t.bills_item, t.bills_head, start, end)


def store_weekly_trend(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_weekly_trend(t.bills_item, t.bills_head, start, end)


def month_to_date_turnover(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.month_to_date_turnover(t.bills_item, t.bills_head, start, end)


def material_unit_price_changes(spark, folder) -> DataFrame:
    return reports.material_unit_price_changes(Tables(spark, folder).bills_item)


def store_month_over_month(spark, folder, months=("2021-01", "2021-02")) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_month_over_month(t.bills_item, t.bills_head, t.traffic, t.stores,
                                          list(months))


def coupon_receipt_uplift(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.coupon_receipt_uplift(t.bills_item, t.bills_head, t.coupons, start, end)


def material_return_rate(spark, folder, start=S, end=E) -> DataFrame:
    return reports.material_return_rate(Tables(spark, folder).bills_item, start, end)


def basket_value_by_weekday(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.basket_value_by_weekday(t.bills_item, t.bills_head, start, end)


def returns_by_store(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.returns_by_store(t.bills_item, t.bills_head, start, end)


def store_conversion_ranking(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_conversion_ranking(t.stores, t.bills_item, t.bills_head, t.traffic,
                                            start, end)


def store_daily_conversion(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return reports.store_daily_conversion(t.stores, t.bills_item, t.bills_head, t.traffic,
                                          start, end)


def material_pair_cooccurrence(spark, folder, start=S, end=E, min_support=5) -> DataFrame:
    return baskets.pair_cooccurrence(Tables(spark, folder).bills_item, start, end, min_support)


def frequent_itemsets(spark, folder, start=S, end=E, min_share=0.002, max_size=3) -> DataFrame:
    return baskets.frequent_itemsets(Tables(spark, folder).bills_item, start, end,
                                     min_share, max_size)


def approx_receipts_per_store_day(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return approx.receipts_per_store_day(t.bills_item, t.bills_head, start, end)


def approx_bill_value_quantiles(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return approx.bill_value_quantiles(t.bills_item, t.bills_head, start, end)


def approx_distinct_materials_per_store(spark, folder, start=S, end=E) -> DataFrame:
    t = Tables(spark, folder)
    return approx.distinct_materials_per_store(t.bills_item, t.bills_head, start, end)


def approx_heavy_materials(spark, folder, start=S, end=E, phi=0.01, eps=0.001) -> DataFrame:
    return approx.heavy_materials(Tables(spark, folder).bills_item, start, end, phi, eps)


def visitor_forecast(spark, folder, start=S, end=E, horizon_days=28, history_weeks=4) -> DataFrame:
    return weekday_forecast(Tables(spark, folder).traffic, start, end, horizon_days, history_weeks)


def material_demand_forecast(spark, folder, start="2020-01-01", end=E) -> DataFrame:
    """Units of each product that each store should sell in the four weeks
    after the period."""
    t = Tables(spark, folder)
    return demand.demand_forecast(_with_archive(t, "bills_item"), _with_archive(t, "bills_head"), start, end)


def material_demand_errors(spark, folder, start="2020-01-01", end=E) -> DataFrame:
    """The demand forecast's error on the period's last four weeks, beside that
    of each pair's plain mean."""
    t = Tables(spark, folder)
    return demand.forecast_errors(_with_archive(t, "bills_item"), _with_archive(t, "bills_head"), start, end)


def sales_at_every_level(spark, folder, start=S, end=E) -> DataFrame:
    """Turnover, units and receipts by every choice among store, week and product."""
    t = Tables(spark, folder)
    return totals.sales_at_every_level(t.bills_item, t.bills_head, start, end)


def turnover_reconciliation(spark, folder, start=S, end=E) -> DataFrame:
    """What lies between all delivered turnover and the mart's total."""
    t = Tables(spark, folder)
    return totals.turnover_reconciliation(t.bills_item, t.bills_head, t.stores, start, end)


def returns_with_sale_price(spark, folder, start=S, end=E) -> DataFrame:
    """Returns beside the price at which the product last sold before."""
    t = Tables(spark, folder)
    return prices.returns_with_sale_price(t.bills_item, t.bills_item_archive, start, end)


def promo_store_effect(spark, folder, start="2021-02-15", end="2021-02-28") -> DataFrame:
    """What promotions sold more in the stores that used them than in similar ones."""
    t = Tables(spark, folder)
    return promo_effect.promo_store_effect(t.bills_item, t.bills_head, t.coupons, t.promos, t.stores, start, end)


def material_price_elasticity(spark, folder, start=S, end=E) -> DataFrame:
    """How strongly each product's sales follow its price."""
    return prices.price_elasticity(Tables(spark, folder).bills_item, start, end)


def counter_outages(spark, folder, start=S, end=E, hours=24) -> DataFrame:
    """When counters fell silent, and how many receipts their stores closed meanwhile."""
    t = Tables(spark, folder)
    return outages.counter_outages(t.traffic, t.stores, t.bills_head, t.bills_time, start, end, hours)


def store_turnover_breaks(spark, folder, start="2020-01-01", end=E) -> DataFrame:
    """Days on which a store's turnover moved to a new level."""
    t = Tables(spark, folder)
    return breaks.turnover_breaks(_with_archive(t, "bills_item"), _with_archive(t, "bills_head"), t.stores, start, end)


def distinct_counts_any_period(spark, folder, periods=(("2021-01-01", "2021-01-31"), ("2021-02-01", "2021-02-28"),
                                                       ("2021-01-01", "2021-02-28"), ("2020-01-01", "2021-02-28")),
                               path: str | None = None) -> DataFrame:
    """Summarize all days that the periods touch, and answer the periods from that."""
    path = path or new_run_folder(spark, "store-days")
    t = Tables(spark, folder)
    summaries.store_days(_with_archive(t, "bills_item"), _with_archive(t, "bills_head"), path,
                         min(a for a, _ in periods), max(b for _, b in periods))
    return summaries.distinct_counts(spark, path, list(periods))


def promo_terms_history(spark, folder, loads_in_order=("promos", "promos.csv", "promos"), reject_limit=10,
                        path: str | None = None) -> DataFrame:
    """Every version of the promotions over several loads of the table or of its
    delivered file. A refused file changes nothing and is reported as a warning."""
    path = path or new_run_folder(spark, "promo-terms")
    t = Tables(spark, folder)
    for number, name in enumerate(loads_in_order, 1):
        rows = t.promos
        if name in csvline.FEED_FIELDS:
            parsed = loads.parse_feed(t.feed_lines, name)
            refused = parsed.where(F.col("reason").isNotNull()).count()
            if refused >= reject_limit:
                warnings.warn(f"load {number}: {name} refused for {refused} malformed lines", stacklevel=2)
                continue
            rows = parsed.where(F.col("reason").isNull())
        history.add_load(spark, path, rows, number, PROMOS)
    return history.read_history(spark, path, PROMOS)
