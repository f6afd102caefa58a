"""Every job with reference SQL returns, at sf0.01 and on the small tables
with NULLs, repeated rows and repeated keys, exactly the rows the SQL
states over the same tables (DuckDB, tables as views)."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from tillbook.operators import (
    baskets,
    coupons,
    mart,
    outages,
    prices,
    promo_effect,
    quality,
    reports,
    sales,
    totals,
    traffic,
)
from tillbook.plans import jobs, loads
from tillbook.streaming import coupons as stream_coupons
from tillbook.streaming import receipts as stream_receipts
from tillbook.streaming import traffic as stream_traffic

TABLES = ["bills_item", "bills_head", "traffic", "coupons", "promos", "promo_types", "stores",
          "feed_lines", "bills_time", "bills_item_archive", "bills_head_archive"]

CASES = [
    ("store_mart", mart.STORE_MART_SQL),
    ("sales_by_store", sales.SALES_BY_STORE_SQL),
    ("receipt_lines_with_store", sales.RECEIPT_LINES_WITH_STORE_SQL),
    ("store_daily_sales", sales.STORE_DAILY_SALES_SQL),
    ("traffic_by_store", traffic.TRAFFIC_BY_STORE_SQL),
    ("traffic_month_slice", traffic.TRAFFIC_MONTH_SLICE_SQL),
    ("traffic_date_parse", traffic.TRAFFIC_DATE_PARSE_SQL),
    ("hourly_traffic_profile", traffic.HOURLY_TRAFFIC_PROFILE_SQL),
    ("counter_coverage", traffic.COUNTER_COVERAGE_SQL),
    ("traffic_duplicate_readings", traffic.TRAFFIC_DUPLICATE_READINGS_SQL),
    ("coupon_discounts", coupons.COUPON_DISCOUNTS_SQL),
    ("coupons_by_store", coupons.COUPONS_BY_STORE_SQL),
    ("coupon_line_matches", coupons.COUPON_LINE_MATCHES_SQL),
    ("coupon_match_audit", coupons.COUPON_MATCH_AUDIT_SQL),
    ("coupon_redemption_lag", coupons.COUPON_REDEMPTION_LAG_SQL),
    ("coupon_receipt_uplift", reports.COUPON_RECEIPT_UPLIFT_SQL),
    ("promo_performance", coupons.PROMO_PERFORMANCE_SQL),
    ("promo_type_summary", coupons.PROMO_TYPE_SUMMARY_SQL),
    ("duplicate_coupon_numbers", coupons.DUPLICATE_COUPON_NUMBERS_SQL),
    ("duplicate_promotions", coupons.DUPLICATE_PROMOTIONS_SQL),
    ("duplicate_receipt_heads", quality.DUPLICATE_RECEIPT_HEADS_SQL),
    ("orphan_receipt_lines", quality.ORPHAN_RECEIPT_LINES_SQL),
    ("receipts_without_lines", quality.RECEIPTS_WITHOUT_LINES_SQL),
    ("repeated_receipt_lines", quality.REPEATED_RECEIPT_LINES_SQL),
    ("late_receipt_lines", quality.LATE_RECEIPT_LINES_SQL),
    ("receipts_spanning_months", quality.RECEIPTS_SPANNING_MONTHS_SQL),
    ("unknown_store_activity", quality.UNKNOWN_STORE_ACTIVITY_SQL),
    ("line_amount_consistency", quality.LINE_AMOUNT_CONSISTENCY_SQL),
    ("schema_conformance_report", quality.SCHEMA_CONFORMANCE_REPORT_SQL),
    ("stores_without_activity", quality.STORES_WITHOUT_ACTIVITY_SQL),
    ("top_materials_per_store", reports.TOP_MATERIALS_PER_STORE_SQL),
    ("material_sales_ranking", reports.MATERIAL_SALES_RANKING_SQL),
    ("basket_size_distribution", reports.BASKET_SIZE_DISTRIBUTION_SQL),
    ("bill_value_quantiles", reports.BILL_VALUE_QUANTILES_SQL),
    ("store_weekly_trend", reports.STORE_WEEKLY_TREND_SQL),
    ("month_to_date_turnover", reports.MONTH_TO_DATE_TURNOVER_SQL),
    ("material_unit_price_changes", reports.MATERIAL_UNIT_PRICE_CHANGES_SQL),
    ("returns_by_store", reports.RETURNS_BY_STORE_SQL),
    ("material_return_rate", reports.MATERIAL_RETURN_RATE_SQL),
    ("store_month_over_month", reports.STORE_MONTH_OVER_MONTH_SQL),
    ("sales_at_every_level", totals.SALES_AT_EVERY_LEVEL_SQL),
    ("turnover_reconciliation", totals.TURNOVER_RECONCILIATION_SQL),
    ("promo_store_effect", promo_effect.PROMO_STORE_EFFECT_SQL),
    ("returns_with_sale_price", prices.RETURNS_WITH_SALE_PRICE_SQL),
    ("counter_outages", outages.COUNTER_OUTAGES_SQL),
    ("basket_value_by_weekday", reports.BASKET_VALUE_BY_WEEKDAY_SQL),
    ("store_conversion_ranking", reports.STORE_CONVERSION_RANKING_SQL),
    ("store_daily_conversion", reports.STORE_DAILY_CONVERSION_SQL),
    ("material_pair_cooccurrence", baskets.MATERIAL_PAIR_COOCCURRENCE_SQL),
    ("frequent_itemsets", baskets.FREQUENT_ITEMSETS_SQL),
    ("load_bills_item_months", loads.LOAD_BILLS_ITEM_MONTHS_SQL),
    ("load_bills_head_months", loads.LOAD_BILLS_HEAD_MONTHS_SQL),
    ("load_traffic_months", loads.LOAD_TRAFFIC_MONTHS_SQL),
    ("load_window_slice", loads.LOAD_WINDOW_SLICE_SQL),
    ("rows_loaded_by_month", loads.ROWS_LOADED_BY_MONTH_SQL),
    ("monthly_partition_layout", loads.MONTHLY_PARTITION_LAYOUT_SQL),
    ("table_row_counts", loads.TABLE_ROW_COUNTS_SQL),
    ("stream_traffic_by_store_day", stream_traffic.STREAM_TRAFFIC_BY_STORE_DAY_SQL),
    ("stream_receipt_lines_to_months", stream_receipts.STREAM_RECEIPT_LINES_TO_MONTHS_SQL),
    ("stream_store_sales_totals", stream_receipts.STREAM_STORE_SALES_TOTALS_SQL),
    ("stream_coupon_first_redemption", stream_coupons.STREAM_COUPON_FIRST_REDEMPTION_SQL),
]

STREAM_JOBS = {
    "stream_traffic_by_store_day": stream_traffic.traffic_by_store_day,
    "stream_receipt_lines_to_months": stream_receipts.lines_to_months,
    "stream_store_sales_totals": stream_receipts.store_sales_totals,
    "stream_coupon_first_redemption": stream_coupons.first_redemption,
}


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime) and value.time() == dt.time():
        return value.date()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows):
    out = {}
    for r in rows:
        key = tuple(normalize(v) for v in r)
        out[key] = out.get(key, 0) + 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, folder, name, sql):
    job = STREAM_JOBS.get(name) or getattr(jobs, name)
    df = job(spark, folder)
    got = as_multiset(tuple(r) for r in df.collect())
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    want = as_multiset(cur.fetchall())
    assert names == df.columns
    assert got == want


def test_price_elasticity_matches_reference_sql(spark, duck, folder):
    """Slopes come from sums in another order, so they agree to many digits, not all."""
    found = {r["material"]: tuple(r) for r in jobs.material_price_elasticity(spark, folder).collect()}
    want = {r[0]: r for r in duck.execute(prices.MATERIAL_PRICE_ELASTICITY_SQL).fetchall()}
    assert found.keys() == want.keys()
    for material, row in want.items():
        assert found[material] == pytest.approx(row, rel=1e-7, abs=1e-12)
