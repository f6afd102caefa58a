"""Tables stay readable while they are replaced, and stopped writes are mended."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions.money import coupon_discount, round_money
from tillbook.operators.coupons import coupons_by_store, promo_performance
from tillbook.operators.mart import build_mart
from tillbook.plans import loads, refresh, storage
from tillbook.schemas import (BILLS_HEAD, BILLS_ITEM, COUPONS, FEED_LINES, PROMOS, STORES, TRAFFIC)

DAY = dt.date(2021, 1, 5)


def stores(spark, *names):
    return spark.createDataFrame([(n, n.lower()) for n in names], STORES)


def coupon_rows(spark, *numbers, day=DAY):
    return spark.createDataFrame([("M001", day, n, "P1", 1, 1) for n in numbers], COUPONS)


def names(df, column="plant"):
    return sorted(r[column] for r in df.collect())


def failing(df, column):
    """``df`` whose last row makes its task fail."""
    return df.withColumn(column, F.when(F.col(column) == "BAD", F.raise_error(F.lit("made to fail")).cast("string"))
                         .otherwise(F.col(column)))


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    path = f"{scratch}/stores"
    for version in (["A"], ["B", "C"], ["D"]):
        storage.publish(stores(spark, *version), path)
        assert names(storage.read_table(spark, path, STORES)) == version
        with pytest.raises(Exception, match="made to fail"):
            storage.publish(failing(stores(spark, "X", "BAD"), "plant"), path)
        assert names(storage.read_table(spark, path, STORES)) == version


def test_a_table_can_be_replaced_by_rows_read_from_it(spark, scratch):
    path = f"{scratch}/stores"
    storage.publish(stores(spark, "A", "B"), path)
    storage.publish(storage.read_table(spark, path, STORES).where("plant <> 'A'"), path)
    assert names(storage.read_table(spark, path, STORES)) == ["B"]


def test_a_failed_reload_of_months_leaves_the_old_rows(spark, scratch):
    path = f"{scratch}/coupons"
    loads.write_partitioned(coupon_rows(spark, "C1"), "coupons", path)
    with pytest.raises(Exception, match="made to fail"):
        loads.write_partitioned(failing(coupon_rows(spark, "C2", "BAD"), "coupon_num"), "coupons", path)
    assert names(loads.stored(spark, scratch, "coupons"), "coupon_num") == ["C1"]
    # Months that the new rows do not have become empty.
    loads.write_partitioned(coupon_rows(spark, "C3", day=dt.date(2021, 2, 1)), "coupons", path)
    assert names(loads.stored(spark, scratch, "coupons"), "coupon_num") == ["C3"]


class Source:
    def __init__(self, **tables):
        self.tables = tables

    def read(self, spark, table):
        return self.tables[table]


def test_a_half_written_table_is_seeded_again(spark, scratch):
    source = Source(stores=stores(spark, "A", "B"), coupons=coupon_rows(spark, "C1", "C2"))
    # What a job leaves that stops while it writes: a folder for unfinished files,
    # a version without its mark, a month that was moved before the others.
    os.makedirs(f"{scratch}/stores/_temporary/0")
    stores(spark, "A").write.parquet(f"{scratch}/stores/_versions/a")
    os.remove(f"{scratch}/stores/_versions/a/_SUCCESS")
    coupon_rows(spark, "C1").write.parquet(f"{scratch}/coupons/month=2021-01")
    refresh.seed_warehouse(spark, source, scratch, ["stores", "coupons"])
    assert names(loads.stored(spark, scratch, "stores")) == ["A", "B"]
    assert names(loads.stored(spark, scratch, "coupons"), "coupon_num") == ["C1", "C2"]


def test_a_complete_table_is_not_seeded_again(spark, scratch):
    source = Source(stores=stores(spark, "A"), coupons=coupon_rows(spark, "C1"))
    refresh.seed_warehouse(spark, source, scratch, ["stores", "coupons"])
    feed = spark.createDataFrame([("stores.csv", 0, "h;h"), ("stores.csv", 1, "NEW;New"),
                                  ("coupons.csv", 0, "h"), ("coupons.csv", 1, "NEW;2021-02-03;N1;P1;1;1")], FEED_LINES)
    for file_name in ("stores.csv", "coupons.csv"):
        loads.load_full(spark, feed, file_name, scratch)
    refresh.seed_warehouse(spark, source, scratch, ["stores", "coupons"])
    assert names(loads.stored(spark, scratch, "stores")) == ["NEW"]
    assert names(loads.stored(spark, scratch, "coupons"), "coupon_num") == ["N1"]


def test_discount_totals_are_rounded_once(spark):
    """One percent of 500001.49 over 1000003 units is 0.00499999990..., not half a cent."""
    items = spark.createDataFrame([(1, 1, 1, 1000003, Decimal("500001.49"), Decimal(0), Decimal("500001.49"), DAY)],
                                  BILLS_ITEM)
    heads = spark.createDataFrame([(1, "M001", DAY)], BILLS_HEAD)
    promos = spark.createDataFrame([("P1", "one", "002", 1, 1)], PROMOS)
    coupons = coupon_rows(spark, "C1")
    period = ("2021-01-01", "2021-01-31")
    assert coupons_by_store(coupons, promos, items, *period).first()["coupon_discount"] == 0
    assert promo_performance(coupons, promos, items, *period).first()["coupon_discount"] == 0
    mart = build_mart(items, heads, spark.createDataFrame([], TRAFFIC), coupons, promos, stores(spark, "M001"),
                      *period).first()
    assert (mart["coupon_discount"], mart["turnover_after_discount"]) == (0, Decimal("500001.49"))


def test_cut_off_digits_do_not_pull_a_total_below_half_a_cent(spark):
    """Three thirds of 0.015 are 0.015, though each third is cut off."""
    third = coupon_discount(F.lit("002"), F.lit(1).cast("bigint"), F.lit(Decimal("1.00")), F.lit(6).cast("bigint"))
    total = spark.range(9).agg(F.sum(third).alias("s"), F.count("id").alias("n"))
    assert total.select(round_money(F.col("s"), F.col("n"))).first()[0] == Decimal("0.02")
