import datetime as dt
from decimal import Decimal as D

import pytest

from retail_cases import COUPONS_ROWS, EXPECTED_MART, HEADS_ROWS, TRAFFIC_ROWS, frames, write_folder
from tillbook.operators.mart import MART_COLUMNS, build_mart
from tillbook.plans import jobs


def mart_rows(spark, strict=False, **overrides):
    f = frames(spark, **overrides)
    df = build_mart(f["bills_item"], f["bills_head"], f["traffic"], f["coupons"], f["promos"],
                    f["stores"], "20210101", "20210228", strict)
    return {r["plant"]: tuple(r) for r in df.select(*MART_COLUMNS).collect()}


def test_golden_mart(spark):
    got = mart_rows(spark)
    assert got == {r[0]: r for r in EXPECTED_MART}


def test_mart_schema_matches_stored_table(spark):
    f = frames(spark)
    df = build_mart(f["bills_item"], f["bills_head"], f["traffic"], f["coupons"], f["promos"],
                    f["stores"], "2021-01-01", "2021-02-28")
    assert [(c, t) for c, t in df.dtypes] == [
        ("plant", "string"), ("plant_txt", "string"), ("turnover", "decimal(17,2)"),
        ("coupon_discount", "decimal(17,2)"), ("turnover_after_discount", "decimal(17,2)"),
        ("sold_materials", "int"), ("bills_num", "int"), ("traffic", "int"),
        ("promo_materials", "int"), ("promo_materials_percent", "decimal(17,2)"),
        ("materials_avg", "decimal(17,2)"), ("plant_cr", "decimal(17,2)"),
        ("bill_avg", "decimal(17,2)"), ("revenue_per_client_avg", "decimal(17,2)")]


def test_zero_traffic_gives_null_conversion_and_zero_revenue(spark):
    traffic = [r if r[0] != "M002" else (*r[:4], 0) for r in TRAFFIC_ROWS]
    got = mart_rows(spark, traffic=traffic)["M002"]
    assert got[MART_COLUMNS.index("plant_cr")] is None
    assert got[MART_COLUMNS.index("revenue_per_client_avg")] == D("0.00")


def test_zero_traffic_raises_when_strict(spark):
    traffic = [r if r[0] != "M002" else (*r[:4], 0) for r in TRAFFIC_ROWS]
    with pytest.raises(Exception):
        mart_rows(spark, strict=True, traffic=traffic)


def test_doubled_head_doubles_amounts_not_receipts(spark):
    heads = HEADS_ROWS + [(4, "M002", dt.date(2021, 1, 15))]
    got = mart_rows(spark, heads=heads)["M002"]
    assert got[MART_COLUMNS.index("turnover")] == D("60.10")
    assert got[MART_COLUMNS.index("sold_materials")] == 6
    assert got[MART_COLUMNS.index("bills_num")] == 1


def test_null_coupon_numbers_form_one_group(spark):
    coupons = [(*r[:2], None, *r[3:]) if r[2] in ("C1", "C2") else r for r in COUPONS_ROWS]
    got = mart_rows(spark, coupons=coupons)["M001"]
    assert got[MART_COLUMNS.index("promo_materials")] == 2
    assert got[MART_COLUMNS.index("coupon_discount")] == D("12.51")


def test_coupon_matches_line_of_any_date(spark):
    coupons = COUPONS_ROWS + [("M001", dt.date(2021, 2, 28), "C7", "PR2", 100, 3)]
    got = mart_rows(spark, coupons=coupons)["M001"]
    assert got[MART_COLUMNS.index("promo_materials")] == 4
    assert got[MART_COLUMNS.index("coupon_discount")] == D("127.41")


def test_mart_ignores_input_order(spark):
    a = mart_rows(spark)
    b = mart_rows(spark, coupons=list(reversed(COUPONS_ROWS)), heads=list(reversed(HEADS_ROWS)))
    assert a == b


def test_store_mart_job_stores_sorted_mart(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables")
    warehouse = f"{scratch}/warehouse"
    rows = jobs.store_mart(spark, folder, "20210101", "20210228", warehouse=warehouse).collect()
    assert [r["plant"] for r in rows] == ["M001", "M002", "M003", "M004", "M005"]
    assert [tuple(r) for r in rows] == EXPECTED_MART
    # Rebuilding replaces the stored mart rather than appending to it.
    again = jobs.store_mart(spark, folder, "20210101", "20210228", warehouse=warehouse)
    assert again.count() == 5
