"""Rules that hold whatever the session, the month or the size of the numbers."""

import datetime as dt
import os
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_day_first
from tillbook.functions.money import coupon_discount, percent_change, ratio, round_money
from tillbook.operators.baskets import frequent_itemsets
from tillbook.operators.reports import exact_quantiles
from tillbook.operators.sales import sales_by_store, store_daily_sales
from tillbook.plans import loads, refresh, storage
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, COUPONS, FEED_LINES
from tillbook.session import session_conf
from tillbook.sources.remote import JdbcSource, Split


def lines(spark, rows):
    """Receipt lines (billnum, amount, day) of one product."""
    return spark.createDataFrame([(b, 1, 7, 1, Decimal(a), Decimal(0), Decimal(a), d) for b, a, d in rows], BILLS_ITEM)


def month_folder(scratch, table):
    return {name for name in os.listdir(f"{scratch}/{table}") if name.startswith("month=")}


def test_a_new_session_reads_the_buckets_as_written(spark, scratch):
    day = dt.date(2021, 1, 5)
    items = lines(spark, [(b, "2.50", day) for b in range(400)])
    heads = spark.createDataFrame([(b, "M001", day) for b in range(400)], BILLS_HEAD)
    with session_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        for table, source in (("bills_item", items), ("bills_head", heads)):
            loads.load_months(spark, source, table, scratch, "2021-01-01", "2021-02-01")
    for partitions in ("8", "32"):
        for table in ("bills_item", "bills_head"):  # a new session's catalog is empty
            spark.sql(f"DROP TABLE {storage.catalog_name(f'{scratch}/{table}', table)}")
        with session_conf(spark, {"spark.sql.shuffle.partitions": partitions}):
            stored = [loads.stored(spark, scratch, t, keep_partition=True) for t in ("bills_item", "bills_head")]
            row = sales_by_store(*stored, "2021-01-01", "2021-01-31").first()
            assert (row["turnover"], row["bills_num"]) == (Decimal("1000.00"), 400)


def test_loads_write_once_and_leave_nothing_behind(spark, scratch):
    old = lines(spark, [(1, "1.00", dt.date(2021, 1, 5))])
    loads.load_months(spark, old, "bills_item", scratch, "2021-01-01", "2021-02-01")
    heads = spark.createDataFrame([(b, "LONG STORE" if b == 77 else "M001", dt.date(2021, 1, 3))
                                   for b in range(100)], BILLS_HEAD)
    loads.load_months(spark, heads.where("billnum < 50"), "bills_head", scratch, "2021-01-01", "2021-02-01")
    with pytest.raises(loads.LoadError):
        loads.load_months(spark, heads, "bills_head", scratch, "2021-01-01", "2021-02-01")
    assert loads.stored(spark, scratch, "bills_head").count() == 50
    feed = spark.createDataFrame([("stores.csv", 0, "h;h"), ("stores.csv", 1, "M001;One")], FEED_LINES)
    loads.load_full(spark, feed, "stores.csv", scratch)
    assert not os.path.exists(f"{scratch}/_staging") or not os.listdir(f"{scratch}/_staging")


def test_march_can_be_loaded_and_read(spark, scratch):
    day = dt.date(2021, 3, 9)
    bounds = ("2021-01-01", "2021-04-01")
    loads.load_months(spark, lines(spark, [(1, "4.00", day)]), "bills_item", scratch, "2021-03-01", "2021-04-01", bounds)
    heads = spark.createDataFrame([(1, "M001", day)], BILLS_HEAD)
    loads.load_months(spark, heads, "bills_head", scratch, "2021-03-01", "2021-04-01", bounds)
    stored = [loads.stored(spark, scratch, t, keep_partition=True) for t in ("bills_item", "bills_head")]
    assert sales_by_store(*stored, "2021-03-01", "2021-03-31").first()["turnover"] == Decimal("4.00")
    assert sales_by_store(*stored, "2021-01-01", "2021-02-28").count() == 0


def test_coupons_outside_their_months_are_never_written(spark, scratch):
    coupon = spark.createDataFrame([("M001", dt.date(2021, 3, 1), "C1", "P1", 1, 1)], COUPONS)
    with pytest.raises(Exception, match="outside the table's months"):
        loads.write_partitioned(coupon, "coupons", f"{scratch}/coupons")
    loads.write_partitioned(coupon, "coupons", f"{scratch}/coupons", bounds=("2021-01-01", "2021-04-01"))
    assert month_folder(scratch, "coupons") == {"month=2021-03"}


class Source:
    """Fact tables that may change between runs."""

    def __init__(self, spark, amount):
        day = dt.date(2021, 3, 9)
        self.tables = {
            "bills_item": lines(spark, [(1, amount, day)]),
            "bills_head": spark.createDataFrame([(1, "M001", day)], BILLS_HEAD),
            "traffic": spark.createDataFrame([("M001", "09.03.2021", "090000", "F1", 2)],
                                             "plant string, date string, time string, frame_id string, quantity int")}

    def read(self, spark, table):
        return self.tables[table]


def test_each_refresh_reads_its_sources_again(spark, scratch):
    texts = {"stores.csv": "M001;One", "promo_types.csv": "001;amount", "promos.csv": "P1;n;001;7;1",
             "coupons.csv": "M001;2021-03-09;C1;P1;7;1"}
    feed = spark.createDataFrame([(f, i, t) for f, x in texts.items() for i, t in enumerate(["h", x])], FEED_LINES)
    dates = ("2021-03-01", "2021-04-01", "2021-03-01", "2021-03-31")

    def run(amount, **more):
        report = refresh.refresh_warehouse(spark, Source(spark, amount), feed, scratch, *dates,
                                           bounds=("2021-01-01", "2021-04-01"), **more)
        row = refresh.stored_mart(spark, scratch).first()
        return report, row["turnover"], row["turnover_after_discount"], row["traffic"]

    assert run("5.00")[1:] == (Decimal("5.00"), Decimal("4.00"), 2)
    report, *figures = run("50.00")
    assert not report.skipped and figures == [Decimal("50.00"), Decimal("49.00"), 2]
    with pytest.raises(refresh.RefreshInterrupted):
        run("6.00", stop_after="load_bills_head")
    report, *figures = run("7.00")  # takes up the stopped run with the lines it had loaded
    assert report.skipped == ["load_bills_item", "load_bills_head"] and figures[0] == Decimal("6.00")


def test_exact_discounts_and_ratios(spark):
    one = spark.range(1)

    def value(column):
        return one.select(column.alias("v")).first()["v"]

    def money(text):
        return F.lit(Decimal(text)).cast("decimal(38,2)")

    def long(n):
        return F.lit(n).cast("bigint")

    # Three coupons worth 9.985 together: 29.955 / 3 units in hundredths each.
    third = coupon_discount(F.lit("002"), long(50), F.lit(Decimal("19.97")).cast("decimal(17,2)"), long(3))
    assert value(round_money(third + third + third)) == Decimal("9.99")
    large = coupon_discount(F.lit("002"), long(3 * 10**9), F.lit(Decimal("-1.00")).cast("decimal(17,2)"), long(7))
    assert value(large) == Decimal("-4285714.285714285714285714")
    assert value(coupon_discount(F.lit("002"), long(5), F.lit(Decimal("1.00")).cast("decimal(17,2)"), long(0))) is None
    count = F.lit(20001).cast("decimal(20,0)")
    assert value(ratio(money("100.00"), count, 2)) == Decimal("0.00")
    assert value(ratio(money("-0.05"), money("10.00"), 2)) == Decimal("-0.01")
    assert value(ratio(money("1.00"), money("0.00"), 2)) is None
    assert value(percent_change(money("200099.99"), money("200000.00"))) == Decimal("0.00")


def test_remote_reads_are_split_per_table():
    source = JdbcSource("jdbc:made-up", tables={"traffic": "std.traffic"},
                        splits={"bills_item": Split("billnum", (1, 900), 4), "traffic": Split(predicates=("a", "b"))},
                        filters={"traffic": "date LIKE '%.01.2021'"})
    item, head, traffic = (source.options(t) for t in ("bills_item", "bills_head", "traffic"))
    assert (item["table"], item["column"], item["lowerBound"], item["upperBound"], item["numPartitions"]) \
        == ("bills_item", "billnum", 1, 900, 4)
    assert "column" not in head and "predicates" not in head
    assert traffic["table"] == "(SELECT * FROM std.traffic WHERE date LIKE '%.01.2021') AS traffic"
    assert traffic["predicates"] == ["a", "b"] and "date STRING" in traffic["properties"]["customSchema"]


def test_itemsets_of_any_size(spark):
    day = dt.date(2021, 1, 5)
    baskets = [(1, 2, 3, 4, 5)] * 3 + [(1, 2, 3)] * 2 + [(4, 6)]
    items = spark.createDataFrame([(b, 1, m, 1, None, None, Decimal(1), day)
                                   for b, held in enumerate(baskets) for m in held], BILLS_ITEM)
    found = frequent_itemsets(items, day, day, min_share=0.5, max_size=9).collect()
    want = {c: sum(set(c) <= set(b) for b in baskets) for k in range(1, 6) for c in combinations(range(1, 7), k)}
    assert {tuple(r["items"]): r["support"] for r in found} == {c: n for c, n in want.items() if n >= 3}
    assert all(r["item_count"] == len(r["items"]) for r in found)


def test_quantiles_over_several_stretches(spark):
    values = {"A": [Decimal(n * 37 % 1000) / 4 - 90 for n in range(500)], "B": [Decimal(5)] * 3}
    frame = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v decimal(17,2)")
    got = {r["k"]: r for r in exact_quantiles(frame, "k", "v", {"low": 0.1, "middle": 0.5}, width=10).collect()}
    for k, vs in values.items():
        vs = sorted(vs)
        assert (got[k]["n"], got[k]["largest"]) == (len(vs), vs[-1])
        assert (got[k]["low"], got[k]["middle"]) == (vs[-(-len(vs) // 10) - 1], vs[-(-len(vs) // 2) - 1])


def test_daily_sales_shuffle_the_lines_once(spark):
    day = dt.date(2021, 1, 5)
    heads = spark.createDataFrame([(1, "M001", day)], BILLS_HEAD)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        daily = store_daily_sales(lines(spark, [(1, "2.50", day)]), heads, day, day)
        text = daily._jdf.queryExecution().executedPlan().toString()
    # The lines and the heads, each once.
    assert text.count("hashpartitioning(billnum") == 2


def test_dates_between_dashes_have_two_digits(spark):
    texts = ["05-01-2021", "5-1-2021", " 5.1.2021", "05.01-2021", "31.02.2021"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_first(F.col("t")).alias("d"))
    day = dt.date(2021, 1, 5)
    assert [r["d"] for r in frame.collect()] == [day, None, day, None, None]
