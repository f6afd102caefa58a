"""Coupon redemption lag and coupon receipt uplift on built rows with known
answers: repeated and undated heads, coupons without a receipt number,
repeated coupon rows, rows outside the period, NULL stores and receipts
whose value is NULL."""

import datetime as dt
from decimal import Decimal as D

from tillbook.operators.coupons import redemption_lag
from tillbook.operators.reports import coupon_receipt_uplift
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, COUPONS

d = dt.date
START, END = d(2021, 1, 1), d(2021, 2, 28)


def by_plant(df):
    return {r.plant: r for r in df.collect()}


def test_redemption_lag_counts_days_from_the_earliest_head(spark):
    heads = spark.createDataFrame([
        (10, "A", d(2021, 1, 5)), (10, "A", d(2021, 1, 3)),  # repeated head: earliest day counts
        (11, "B", d(2021, 1, 10)), (12, "A", None), (None, "A", d(2021, 1, 1))], BILLS_HEAD)
    coupons = spark.createDataFrame([
        ("A", d(2021, 1, 3), "K1", "P", 1, 10),   # same day
        ("A", d(2021, 1, 5), "K2", "P", 1, 10),   # two days late
        ("A", d(2021, 1, 5), "K2", "P", 1, 10),   # the same row again, counted again
        ("A", d(2021, 1, 2), "K3", "P", 1, 10),   # a day before its receipt
        ("A", d(2021, 1, 4), "K4", "P", 1, 12),   # receipt has no dated head
        ("A", d(2021, 1, 4), "K5", "P", 1, None),  # no receipt number
        ("B", d(2021, 1, 10), "K6", "P", 1, 11),
        ("B", d(2021, 3, 10), "K7", "P", 1, 11),  # after the period
        (None, d(2021, 1, 10), "K8", "P", 1, 11)], COUPONS)
    got = by_plant(redemption_lag(coupons, heads, START, END))
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a.coupons, a.without_receipt, a.same_day, a.late, a.early) == (6, 2, 1, 2, 1)
    assert (a.avg_lag_days, a.max_lag_days) == (D("0.75"), 2)
    assert (b.coupons, b.without_receipt, b.same_day, b.late, b.early) == (1, 0, 1, 0, 0)
    assert (b.avg_lag_days, b.max_lag_days) == (D("0.00"), 0)


def test_receipt_uplift_compares_receipts_with_and_without_coupons(spark):
    def line(bill, item, amount, day=d(2021, 1, 10)):
        return (bill, item, 1, 1, None, None, amount, day)

    items = spark.createDataFrame([
        line(1, 1, D("100.00")), line(1, 2, D("50.00")), line(2, 1, D("60.00")),
        line(3, 1, D("40.00")), line(4, 1, None),
        line(5, 1, D("30.00"), d(2021, 3, 2)),  # after the period: the receipt has no value
        line(6, 1, D("25.00"))], BILLS_ITEM)
    heads = spark.createDataFrame(
        [(b, "A", d(2021, 1, 10)) for b in (1, 2, 3, 4, 5, 6, 6)] + [(6, "B", d(2021, 1, 10))],
        BILLS_HEAD)
    coupons = spark.createDataFrame([
        ("A", d(2021, 1, 10), "K1", "P", 1, 1), ("A", d(2021, 1, 10), "K2", "P", 1, 1),
        ("A", d(2021, 1, 10), "K3", "P", 1, 6), ("A", d(2021, 1, 10), "K4", "P", 1, 5),
        ("A", d(2021, 3, 10), "K5", "P", 1, 3),  # after the period: receipt 3 has no coupon
        ("A", d(2021, 1, 10), "K6", "P", 1, 4)], COUPONS)
    got = by_plant(coupon_receipt_uplift(items, heads, coupons, START, END))
    a, b = got["A"], got["B"]
    assert (a.receipts_with_coupon, a.receipts_without_coupon) == (2, 2)
    assert (a.avg_value_with_coupon, a.avg_value_without_coupon, a.uplift_pct) == (
        D("87.50"), D("50.00"), D("75.00"))
    assert (b.receipts_with_coupon, b.receipts_without_coupon) == (1, 0)
    assert (b.avg_value_with_coupon, b.avg_value_without_coupon, b.uplift_pct) == (
        D("25.00"), None, None)
