"""A small hand-made retail data set with known mart results.

Five stores, seven receipts, five counter readings, three promotions and
six coupons, chosen so every rule of the mart shows: both period ends,
a line after the period, a head dated outside the period, an unknown store,
a line without a head, a coupon matching two lines, a coupon for a product
outside its promotion, coupons without promotion or line, an unknown
promotion type, zero and missing traffic.
"""

import datetime as dt
from decimal import Decimal as D

from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, COUPONS, PROMO_TYPES, PROMOS, STORES, TRAFFIC_SOURCE

d = dt.date

STORES_ROWS = [("M001", "Central"), ("M002", "North"), ("M003", "South"),
               ("M004", "Closed"), ("M005", "Новый")]

HEADS_ROWS = [(1, "M001", d(2021, 1, 1)), (2, "M001", d(2021, 2, 28)), (3, "M001", d(2021, 3, 1)),
              (4, "M002", d(2021, 1, 15)), (5, "M003", d(2020, 12, 31)), (6, "M999", d(2021, 1, 20))]

ITEMS_ROWS = [
    (1, 1, 100, 2, D("166.67"), D("33.33"), D("200.00"), d(2021, 1, 1)),
    (1, 2, 100, 1, D("125.00"), D("25.00"), D("150.00"), d(2021, 1, 1)),
    (1, 3, 200, 1, D("41.67"), D("8.33"), D("50.00"), d(2021, 1, 1)),
    (2, 1, 300, 4, D("83.50"), D("16.70"), D("100.20"), d(2021, 2, 28)),
    (3, 1, 100, 1, D("832.50"), D("166.50"), D("999.00"), d(2021, 3, 1)),
    (4, 1, 200, 3, D("25.04"), D("5.01"), D("30.05"), d(2021, 1, 15)),
    (5, 1, 400, 2, D("66.67"), D("13.33"), D("80.00"), d(2021, 1, 2)),
    (6, 1, 100, 1, D("8.33"), D("1.67"), D("10.00"), d(2021, 1, 20)),
    (7, 1, 100, 1, D("8.33"), D("1.67"), D("10.00"), d(2021, 1, 21)),
]

TRAFFIC_ROWS = [("M001", "01.01.2021", "090000", "F1", 10), ("M001", "28.02.2021", "210000", "F2", 6),
                ("M001", "01.03.2021", "090000", "F1", 500), ("M002", "15.01.2021", "120000", "F3", 3),
                ("M004", "15.01.2021", "120000", "F4", 0)]

PROMOS_ROWS = [("PR1", "Flat 15", "001", 200, 15), ("PR2", "Ten percent", "002", 100, 10),
               ("PR3", "Gift", "003", 400, 5)]

PROMO_TYPES_ROWS = [("001", "Flat amount"), ("002", "Percentage"), ("003", "Other")]

COUPONS_ROWS = [("M001", d(2021, 1, 1), "C1", "PR2", 100, 1), ("M001", d(2021, 1, 1), "C2", "PR1", 200, 1),
                ("M001", d(2021, 2, 28), "C3", "PR2", 300, 2), ("M001", d(2021, 1, 1), "C4", "PR9", 100, 1),
                ("M001", d(2021, 1, 1), "C5", "PR1", 999, 1), ("M003", d(2021, 1, 2), "C6", "PR3", 400, 5)]

EXPECTED_MART = [
    ("M001", "Central", D("500.20"), D("27.51"), D("472.70"), 8, 2, 16, 3, D("37.50"), D("4.00"),
     D("12.50"), D("250.10"), D("31.30")),
    ("M002", "North", D("30.05"), None, None, 3, 1, 3, None, None, D("3.00"), D("33.33"),
     D("30.10"), D("10.00")),
    ("M003", "South", D("80.00"), None, None, 2, 1, None, 1, D("50.00"), D("2.00"), None,
     D("80.00"), None),
    ("M004", "Closed", None, None, None, None, None, 0, None, None, None, None, None, D("0.00")),
    ("M005", "Новый", None, None, None, None, None, None, None, None, None, None, None, None),
]


def frames(spark, items=ITEMS_ROWS, heads=HEADS_ROWS, traffic=TRAFFIC_ROWS, coupons=COUPONS_ROWS,
           promos=PROMOS_ROWS, stores=STORES_ROWS, promo_types=PROMO_TYPES_ROWS):
    return {
        "bills_item": spark.createDataFrame(items, BILLS_ITEM),
        "bills_head": spark.createDataFrame(heads, BILLS_HEAD),
        "traffic": spark.createDataFrame(traffic, TRAFFIC_SOURCE),
        "coupons": spark.createDataFrame(coupons, COUPONS),
        "promos": spark.createDataFrame(promos, PROMOS),
        "stores": spark.createDataFrame(stores, STORES),
        "promo_types": spark.createDataFrame(promo_types, PROMO_TYPES),
    }


def write_folder(spark, folder, **overrides):
    """Write the case as ``<folder>/<name>.parquet`` tables."""
    for name, df in frames(spark, **overrides).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
