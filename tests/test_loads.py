import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillbook.functions.dates import window_months
from tillbook.plans import loads, storage
from tillbook.schemas import BILLS_ITEM, COUPONS, FEED_LINES, STORES, TABLES, TRAFFIC_SOURCE

JAN_MAR = ("2021-01-01", "2021-04-01")


def line(billnum, day):
    return (billnum, 1, 100, 1, D("1.00"), D("0.20"), D("1.20"), day)


def items(spark, rows):
    return spark.createDataFrame(rows, BILLS_ITEM)


def stored_by_month(spark, warehouse, table="bills_item"):
    df = storage.read_table(spark, f"{warehouse}/{table}", TABLES[table].schema, partitioned=True)
    return {r["month"]: r["n"] for r in df.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}


def seeded(spark, warehouse):
    """A table holding one row in each of January, February, March and def."""
    old = items(spark, [line(1, dt.date(2021, 1, 5)), line(2, dt.date(2021, 2, 5)),
                        line(3, dt.date(2021, 3, 5)), line(4, dt.date(2020, 12, 5))])
    tagged = old.withColumn("month", F.when(F.col("calday") >= F.lit(dt.date(2021, 1, 1)),
                                            F.date_format("calday", "yyyy-MM")).otherwise("def"))
    storage.write_table(tagged, f"{warehouse}/bills_item", ["month"])


def fresh(spark):
    return items(spark, [line(10, dt.date(2021, 1, 9)), line(10, dt.date(2021, 1, 9)),
                         line(11, dt.date(2021, 2, 9)), line(12, dt.date(2021, 3, 9)),
                         line(13, dt.date(2021, 4, 9)), line(14, None)])


@pytest.mark.parametrize("start,end,months", [
    ("2021-01-01", "2021-03-01", ["2021-01", "2021-02"]),
    ("2021-01-01", "2021-02-10", ["2021-01", "2021-02"]),
    ("2021-01-15", "2021-02-10", ["2021-01"]),
    ("2021-01-31", "2021-03-30", ["2021-01", "2021-02", "2021-03"]),
    ("2021-03-01", "2021-03-01", []),
])
def test_window_months(start, end, months):
    assert window_months(start, end) == months


def test_monthly_load_replaces_only_window_months(spark, scratch):
    seeded(spark, scratch)
    result = loads.load_months(spark, fresh(spark), "bills_item", scratch,
                               "2021-01-01", "2021-03-01", bounds=JAN_MAR)
    assert stored_by_month(spark, scratch) == {"2021-01": 2, "2021-02": 1, "2021-03": 1, "def": 1}
    assert result.total_rows == 5
    assert result.rows_by_month == {"2021-01": 2, "2021-02": 1}
    again = loads.load_months(spark, fresh(spark), "bills_item", scratch,
                              "2021-01-01", "2021-03-01", bounds=JAN_MAR)
    assert again.total_rows == 5
    assert stored_by_month(spark, scratch) == {"2021-01": 2, "2021-02": 1, "2021-03": 1, "def": 1}


def test_month_without_source_rows_becomes_empty(spark, scratch):
    seeded(spark, scratch)
    source = items(spark, [line(10, dt.date(2021, 1, 9))])
    result = loads.load_months(spark, source, "bills_item", scratch, "2021-01-01", "2021-03-01",
                               bounds=JAN_MAR)
    assert result.rows_by_month == {"2021-01": 1, "2021-02": 0}
    assert stored_by_month(spark, scratch).get("2021-02", 0) == 0
    assert stored_by_month(spark, scratch)["2021-03"] == 1


def test_a_write_counts_its_rows(spark, scratch):
    """The size of a loaded table needs no second look at the rows just written."""
    spec, source = TABLES["bills_item"], fresh(spark).where("calday < '2021-04-01'")
    name = loads.fact_table(spark, spec, f"{scratch}/bills_item")
    tagged = source.withColumn("month", F.date_format("calday", "yyyy-MM"))
    assert storage.insert_bucketed(spark, tagged, name, spec.bucket_column) == 4
    assert storage.insert_bucketed(spark, tagged.where("billnum = 10"), name, spec.bucket_column) == 2
    assert storage.insert_bucketed(spark, tagged.where("billnum < 0"), name, spec.bucket_column) == 0
    assert spark.table(name).count() == 4


def test_load_without_source_rows_counts_the_other_months(spark, scratch):
    seeded(spark, scratch)
    for source in (items(spark, []), items(spark, [line(1, None)])):
        result = loads.load_months(spark, source, "bills_item", scratch, "2021-01-01", "2021-03-01", bounds=JAN_MAR)
        assert (result.total_rows, result.rows_by_month) == (2, {"2021-01": 0, "2021-02": 0})


def test_empty_window_changes_nothing(spark, scratch):
    seeded(spark, scratch)
    result = loads.load_months(spark, fresh(spark), "bills_item", scratch, "2021-03-01",
                               "2021-02-01", bounds=JAN_MAR)
    assert result.total_rows == 4


def test_window_outside_bounds_fails_before_writing(spark, scratch):
    seeded(spark, scratch)
    with pytest.raises(loads.LoadError):
        loads.load_months(spark, fresh(spark), "bills_item", scratch, "2021-03-01", "2021-05-01",
                          bounds=JAN_MAR)
    assert stored_by_month(spark, scratch) == {"2021-01": 1, "2021-02": 1, "2021-03": 1, "def": 1}


def test_traffic_load_parses_day_first_dates(spark, scratch):
    rows = [("M001", "05.01.2021", "090000", "F1        ", 1), ("M001 ", "05-01-2021", "090000", "F1", 2),
            ("M001", " 5.1.2021 ", "090000", "F1", 3), ("M001", None, "090000", "F1", 4)]
    src = spark.createDataFrame(rows, TRAFFIC_SOURCE)
    loads.load_months(spark, src, "traffic", scratch, "2021-01-01", "2021-02-01")
    got = loads.stored(spark, scratch, "traffic").collect()
    assert sorted(r["quantity"] for r in got) == [1, 2, 3]
    assert {r["date"] for r in got} == {dt.date(2021, 1, 5)}
    assert {r["plant"] for r in got} == {"M001"}
    assert {r["frame_id"] for r in got} == {"F1"}


def test_unparseable_traffic_date_fails_and_keeps_table(spark, scratch):
    good = spark.createDataFrame([("M001", "05.01.2021", "090000", "F1", 1)], TRAFFIC_SOURCE)
    loads.load_months(spark, good, "traffic", scratch, "2021-01-01", "2021-02-01")
    bad = spark.createDataFrame([("M001", "not-a-date", "090000", "F1", 1),
                                 ("M001", "06.01.2021", "090000", "F1", 9)], TRAFFIC_SOURCE)
    with pytest.raises(Exception):
        loads.load_months(spark, bad, "traffic", scratch, "2021-01-01", "2021-02-01")
    assert [r["quantity"] for r in loads.stored(spark, scratch, "traffic").collect()] == [1]


def test_staged_row_outside_its_month_is_refused(spark):
    staged = items(spark, [line(1, dt.date(2021, 2, 3))]).withColumn("month", F.lit("2021-01"))
    bad = loads.violations(staged, TABLES["bills_item"]).first()
    assert bad["outside_month"] == 1


def test_over_long_store_code_is_refused(spark, scratch):
    heads = spark.createDataFrame([(1, "M0001", dt.date(2021, 1, 3))], "billnum long, plant string, calday date")
    with pytest.raises(loads.LoadError):
        loads.load_months(spark, heads, "bills_head", scratch, "2021-01-01", "2021-03-01")


# ------------------------------------------------------------------ CSV loads

def feed(spark, file_name, lines):
    return spark.createDataFrame([(file_name, i * 10, text) for i, text in enumerate(lines)], FEED_LINES)


def test_csv_dialect(spark, scratch):
    lines = ["code;name", 'M001;"a;""b"""', "M002;", 'M003;""', "M004;  spaced  ", 'M005;"Новый"']
    loads.load_full(spark, feed(spark, "stores.csv", lines), "stores.csv", scratch)
    got = {r["plant"]: r["txt"] for r in loads.stored(spark, scratch, "stores").collect()}
    assert got == {"M001": 'a;"b"', "M002": None, "M003": "", "M004": "  spaced  ", "M005": "Новый"}


def test_csv_reasons(spark):
    lines = ["h", "A;B;C;1;2", "A;B", "A;B;C;1;2;3", "A;B;C;x;2", "A;B;C;1; 2 ", 'A;"B;C;1;2',
             "A;B;CCCCC;1;2", ""]
    parsed = loads.parse_feed(feed(spark, "promos.csv", lines), "promos.csv")
    got = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert got == {10: None, 20: "field_count", 30: "field_count", 40: "bad_number", 50: None,
                   60: "unterminated_quote", 70: "too_long", 80: "field_count"}


def _stores_with_rejects(n):
    return ["plant;txt"] + [f"M{i:03d};Store {i}" for i in range(5)] + [f"X{i}" for i in range(n)]


def test_nine_rejects_load(spark, scratch):
    res = loads.load_full(spark, feed(spark, "stores.csv", _stores_with_rejects(9)), "stores.csv", scratch)
    assert (res.total_rows, res.rejected) == (5, 9)


def test_ten_rejects_fail_and_keep_old_rows(spark, scratch):
    storage.write_table(spark.createDataFrame([("OLD1", "Old")], STORES), f"{scratch}/stores")
    with pytest.raises(loads.LoadError):
        loads.load_full(spark, feed(spark, "stores.csv", _stores_with_rejects(10)), "stores.csv", scratch)
    assert [tuple(r) for r in loads.stored(spark, scratch, "stores").collect()] == [("OLD1", "Old")]


def test_header_only_empties_table(spark, scratch):
    storage.write_table(spark.createDataFrame([("OLD1", "Old")], STORES), f"{scratch}/stores")
    res = loads.load_full(spark, feed(spark, "stores.csv", ["plant;txt"]), "stores.csv", scratch)
    assert res.total_rows == 0


def _old_coupons(spark, scratch):
    old = spark.createDataFrame([("M001", dt.date(2021, 2, 2), "OLD", "P1", 1, 1)], COUPONS)
    storage.write_table(old.withColumn("month", F.lit("2021-02")), f"{scratch}/coupons", ["month"])


@pytest.mark.parametrize("bad_day", ["2021-03-01", ""])
def test_coupon_outside_months_fails(spark, scratch, bad_day):
    _old_coupons(spark, scratch)
    lines = ["h", "M001;2021-01-05;C1;P1;1;1", f"M001;{bad_day};C2;P1;1;1"]
    with pytest.raises(loads.LoadError):
        loads.load_full(spark, feed(spark, "coupons.csv", lines), "coupons.csv", scratch)
    assert [r["coupon_num"] for r in loads.stored(spark, scratch, "coupons").collect()] == ["OLD"]


def test_coupon_reload_drops_old_months(spark, scratch):
    _old_coupons(spark, scratch)
    lines = ["h", "M001;2021-01-05;C1;P1; 7 ;1"]
    res = loads.load_full(spark, feed(spark, "coupons.csv", lines), "coupons.csv", scratch)
    got = [tuple(r) for r in loads.stored(spark, scratch, "coupons").collect()]
    assert res.total_rows == 1
    assert got == [("M001", dt.date(2021, 1, 5), "C1", "P1", 7, 1)]


def test_stored_facts_are_bucketed_by_receipt(spark, scratch, capsys):
    """A month holds one file per bucket, and aggregating or joining stored
    receipts on their number needs no shuffle."""
    loads.load_months(spark, fresh(spark), "bills_item", scratch, "2021-01-01", "2021-03-01",
                      bounds=JAN_MAR)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = [f for f in os.listdir(f"{scratch}/bills_item/month=2021-01") if f.endswith(".parquet")]
    assert 0 < len(files) <= buckets
    totals = loads.stored(spark, scratch, "bills_item").groupBy("billnum").agg(F.sum("qty"))
    totals.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert sorted(tuple(r) for r in totals.collect()) == [(10, 2), (11, 1)]
