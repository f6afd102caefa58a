"""Reports over all receipt lines keep what one task holds small, and stay right."""

import datetime as dt
from decimal import Decimal as D

from tillbook.operators import baskets, coupons, quality, totals
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, COUPONS, PROMOS

d = dt.date
START, END = d(2021, 1, 1), d(2021, 2, 28)


def line(bill, item, material, qty=1, amount=D("2.00"), day=d(2021, 1, 4)):
    return (bill, item, material, qty, None, None, amount, day)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_levels_count_receipts_without_a_table_of_receipts(spark):
    items = spark.createDataFrame([
        line(1, 1, 7), line(1, 2, 7), line(1, 3, None), line(1, 4, 7, day=d(2021, 1, 11)),
        line(2, 1, 7, qty=None), line(None, 1, 7)], BILLS_ITEM)
    heads = spark.createDataFrame([(1, "A", None), (1, "A", None), (1, None, None), (2, "A", None)], BILLS_HEAD)
    levels = totals.sales_at_every_level(items, heads, START, END)
    groups = [text for text in plan(levels).splitlines() if "Aggregate" in text]
    assert groups and not any("billnum" in text for text in groups)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in levels.collect()}
    first, second = d(2021, 1, 4), d(2021, 1, 11)
    assert got["total", None, None, None] == (D("26.00"), 12, 2)
    assert got["plant", "A", None, None] == (D("18.00"), 8, 2)
    assert got["plant", None, None, None] == (D("8.00"), 4, 1)
    assert got["week", None, first, None] == (D("20.00"), 9, 2)
    assert got["week", None, second, None] == (D("6.00"), 3, 1)
    assert got["material", None, None, None] == (D("6.00"), 3, 1)
    assert got["material", None, None, 7] == (D("20.00"), 9, 2)
    assert got["plant+material", "A", None, 7] == (D("14.00"), 6, 2)
    assert got["week+material", None, first, 7] == (D("14.00"), 6, 2)
    assert got["plant+week+material", "A", first, 7] == (D("10.00"), 4, 2)


def test_pairs_of_a_long_receipt_are_formed_in_portions(spark):
    items = spark.createDataFrame([line(1, i, i) for i in range(250)] + [line(2, 1, 3), line(2, 2, 240)], BILLS_ITEM)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert baskets.baskets(items, START, END).rdd.getNumPartitions() == parts
    got = {(r.material_a, r.material_b): r.support
           for r in baskets.pair_cooccurrence(items, START, END, min_support=1).collect()}
    assert got == {(a, b): 1 + ((a, b) == (3, 240)) for b in range(250) for a in range(b)}


def test_repeated_lines_are_counted_in_small_partitions(spark):
    items = spark.createDataFrame([line(1, 1, None), line(1, 1, None), line(1, 1, 5), line(2, 1, 5)], BILLS_ITEM)
    repeated = quality.repeated_lines(items)
    assert repeated.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [tuple(r) for r in repeated.collect()] == [(*line(1, 1, None), 2)]


def test_overdiscounts_read_the_lines_once(spark, scratch):
    spark.createDataFrame([
        line(1, 1, 7, qty=2, amount=D("8.00")), line(1, 2, 7, amount=D("5.00"), day=d(2020, 12, 30)),
        line(1, 3, 7, qty=-1, amount=D("-9.00")), line(2, 1, 7, amount=D("6.00")),
        line(3, 1, 7, qty=0, amount=D("1.00"))], BILLS_ITEM).write.parquet(f"{scratch}/lines")
    items = spark.read.schema(BILLS_ITEM).parquet(f"{scratch}/lines")
    promos = spark.createDataFrame([("P", None, "001", None, 6)], PROMOS)
    given = spark.createDataFrame([("A", d(2021, 1, 4), f"K{bill}", "P", 7, bill) for bill in (1, 2, 3)], COUPONS)
    over = coupons.overdiscounts(given, promos, items, START, END)
    assert plan(over).count("FileScan parquet") == 1
    assert [tuple(r) for r in over.collect()] == [("K1", "A", 1, 7, D("6.00"), D("5.00"), D("1.00"))]
