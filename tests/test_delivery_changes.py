"""What a reload would change, and coupons that exceed the price."""

import os

import duckdb
import pytest

from tillbook.operators.coupons import COUPON_OVERDISCOUNTS_SQL
from tillbook.plans import jobs, loads
from tillbook.schemas import STORES


def test_changes_by_key(spark):
    loaded = [("A", "x"), ("B", "x"), ("B", "x"), ("C", None), ("D", "x"), (None, "x"), ("E", "x"), ("E", "y")]
    delivered = [("A", "x"), ("B", "x"), ("C", ""), ("F", "x"), (None, "x"), ("E", "y"), ("E", "x")]
    found = loads.delivery_changes(spark.createDataFrame(loaded, STORES), spark.createDataFrame(delivered, STORES),
                                   "stores", "plant")
    assert {tuple(r)[1:] for r in found.collect()} == {
        ("B", 2, 1, "changed"), ("C", 1, 1, "changed"), ("D", 1, 0, "removed"), ("F", 0, 1, "added")}


def test_same_delivery_changes_nothing(spark):
    rows = spark.createDataFrame([("A", "x"), (None, None)], STORES)
    assert loads.delivery_changes(rows, rows, "stores", "plant").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_overdiscounts_match_their_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in ("bills_item", "coupons", "promos"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(map(repr, con.execute(COUPON_OVERDISCOUNTS_SQL).fetchall()))
    assert want and sorted(repr(tuple(r)) for r in jobs.coupon_overdiscounts(spark, folder).collect()) == want


def test_delivered_files_against_loaded_tables(spark, data_dir):
    rows = jobs.delivery_changes(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert {r["table_name"] for r in rows} <= {"stores", "promo_types", "promos", "coupons"} and rows
    assert len({(r["table_name"], r["row_key"]) for r in rows}) == len(rows)
