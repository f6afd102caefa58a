import datetime as dt
from decimal import Decimal as D

import pytest

from retail_cases import write_folder
from tillbook.plans import jobs, refresh
from tillbook.plans.mart import BUCKET_JOINS
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, COUPONS, FEED_LINES, TRAFFIC_SOURCE
from tillbook.sources.remote import ParquetSource
from tillbook.streaming import coupons as stream_coupons
from tillbook.streaming import receipts as stream_receipts
from tillbook.streaming import traffic as stream_traffic
from tillbook.session import session_conf
from tillbook.streaming.common import drain, start_update_stream, stream_table

FEED = [
    ("stores.csv", 1, "plant;txt"), ("stores.csv", 2, "M001;Central"), ("stores.csv", 3, "M002;North"),
    ("stores.csv", 4, "M003;South"), ("stores.csv", 5, "M004;Closed"), ("stores.csv", 6, "M005;Новый"),
    ("promo_types.csv", 1, "promo_type;text"), ("promo_types.csv", 2, "001;Flat amount"),
    ("promos.csv", 1, "id;name;type;material;size"), ("promos.csv", 2, "PR1;Flat 15;001;200;15"),
    ("promos.csv", 3, "PR2;Ten percent;002;100; 10 "), ("promos.csv", 4, "PR3;Gift;003;400;5"),
    ("coupons.csv", 1, "plant;calday;coupon_num;coupon_promo;material;billnum"),
    ("coupons.csv", 2, "M001;2021-01-01;C1;PR2;100;1"), ("coupons.csv", 3, "M001;2021-01-01;C2;PR1;200;1"),
    ("coupons.csv", 4, "M001;2021-02-28;C3;PR2;300;2"),
]


@pytest.fixture()
def case_folder(spark, scratch):
    folder = write_folder(spark, f"{scratch}/tables")
    spark.createDataFrame(FEED, FEED_LINES).write.parquet(f"{folder}/feed_lines.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_builds_mart_from_loaded_tables(spark, scratch, case_folder):
    mart = rows(jobs.refresh_warehouse(spark, case_folder, warehouse=f"{scratch}/wh"))
    by_plant = {r[0]: r for r in mart}
    # Receipt 5's head is dated in December, so the monthly load drops it and
    # M003 has no sales; C3 still matches February's line of receipt 2.
    assert by_plant["M003"][2] is None
    assert by_plant["M001"][2] == D("500.20")
    assert by_plant["M001"][3] == D("27.51")
    assert len(mart) == 5


def _ancestors(plan, i):
    """Lines of the plan tree above line ``i`` on its path to the root."""
    def depth(line):
        return line.find("+- ")
    out, d = [], depth(plan[i])
    for j in range(i - 1, -1, -1):
        if depth(plan[j]) < d:
            out.append(plan[j])
            d = depth(plan[j])
    return out


def test_mart_from_warehouse_never_shuffles_lines(spark, scratch, case_folder, capsys):
    """Over the stored, bucketed tables the mart reads the receipt lines'
    buckets in place for both the receipt totals and the coupon match, even
    when no table may be broadcast."""
    warehouse = f"{scratch}/wh"
    jobs.refresh_warehouse(spark, case_folder, warehouse=warehouse)
    inputs = refresh.warehouse_inputs(spark, warehouse)
    with session_conf(spark, {**BUCKET_JOINS, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        inputs.mart("2021-01-01", "2021-02-28").explain()
    plan = capsys.readouterr().out.splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and ".bills_item_" in line]
    assert len(scans) == 2
    for i in scans:
        assert "Bucketed: true" in plan[i]
        assert not [a for a in _ancestors(plan, i) if "Exchange" in a]


def test_resumed_refresh_equals_one_run(spark, scratch, case_folder):
    whole = rows(jobs.refresh_warehouse(spark, case_folder, warehouse=f"{scratch}/one"))
    # Stopped after every step in turn (twice after the first), then finished.
    stops = (refresh.STEPS[0],) + tuple(refresh.STEPS[:-1])
    resumed = rows(jobs.refresh_warehouse_resume(spark, case_folder, stops=stops,
                                                 warehouse=f"{scratch}/resumed"))
    assert resumed == whole


def test_failed_full_load_keeps_previous_table(spark, scratch, case_folder):
    bad = FEED + [("stores.csv", 100 + i, f"X{i}") for i in range(10)]
    feed = spark.createDataFrame(bad, FEED_LINES)
    source = ParquetSource(case_folder)
    wh = f"{scratch}/wh"
    refresh.seed_warehouse(spark, source, wh, ["stores", "promo_types", "promos", "coupons"])
    report = refresh.refresh_warehouse(spark, source, feed, wh)
    assert "load_stores" in report.failures
    assert report.counts["load_stores"] == 5


# ------------------------------------------------------------------ streams

def landing(spark, folder, name, schema, batches):
    """Write each batch as its own Parquet file in a landing folder."""
    path = f"{folder}/{name}"
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def test_traffic_stream_survives_restart(spark, scratch):
    first = [("M001 ", "05.01.2021", "090000", "F1", 3), ("M001", "05-01-2021", "100000", "F1", 4)]
    late = [("M001", "5.1.2021", "110000", "F1", None), ("M002", "06.01.2021", "090000", "F2", 1),
            ("M002", None, "090000", "F2", 7)]
    src = landing(spark, scratch, "traffic", TRAFFIC_SOURCE, [first])
    work = f"{scratch}/work"
    drain(stream_traffic.run(spark, stream_table(spark, src, TRAFFIC_SOURCE, 1), work))
    landing(spark, scratch, "traffic", TRAFFIC_SOURCE, [late])
    drain(stream_traffic.run(spark, stream_table(spark, src, TRAFFIC_SOURCE, 1), work))
    # A third start with nothing new changes nothing.
    drain(stream_traffic.run(spark, stream_table(spark, src, TRAFFIC_SOURCE, 1), work))
    got = rows(stream_traffic.result(spark, work))
    assert got == [("M001", dt.date(2021, 1, 5), 3, 7), ("M002", dt.date(2021, 1, 6), 1, 1)]


def test_lines_to_months_exactly_once(spark, scratch):
    def line(b, day):
        return (b, 1, 1, 1, D("1.00"), D("0.20"), D("1.20"), day)
    a = [line(1, dt.date(2021, 1, 3)), line(1, dt.date(2021, 1, 3))]
    b = [line(2, dt.date(2021, 3, 3)), line(3, None)]
    src = landing(spark, scratch, "lines", BILLS_ITEM, [a])
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    drain(stream_receipts.start_lines_to_months(stream_table(spark, src, BILLS_ITEM, 1), out, ck))
    landing(spark, scratch, "lines", BILLS_ITEM, [b])
    drain(stream_receipts.start_lines_to_months(stream_table(spark, src, BILLS_ITEM, 1), out, ck))
    drain(stream_receipts.start_lines_to_months(stream_table(spark, src, BILLS_ITEM, 1), out, ck))
    got = sorted((r["billnum"], r["month_key"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "2021-01"), (1, "2021-01"), (2, "def"), (3, "def")]


def test_sales_totals_with_heads_arriving_late(spark, scratch):
    def line(b, amount):
        return (b, 1, 1, 2, None, None, D(amount), dt.date(2021, 1, 3))
    lines = landing(spark, scratch, "lines", BILLS_ITEM, [[line(1, "10.00"), line(2, "5.00")]])
    heads = landing(spark, scratch, "heads", BILLS_HEAD, [[(1, "M001", dt.date(2021, 1, 3))]])
    work = f"{scratch}/work"

    def run():
        q1 = stream_receipts.start_update_stream(
            stream_receipts.line_state(stream_table(spark, lines, BILLS_ITEM, 1), "2021-01-01", "2021-02-28"),
            ["billnum"], f"{work}/lines", f"{work}/ck-lines")
        q2 = stream_receipts.start_update_stream(
            stream_receipts.head_state(stream_table(spark, heads, BILLS_HEAD, 1)),
            ["billnum", "plant"], f"{work}/heads", f"{work}/ck-heads")
        drain(q1)
        drain(q2)

    run()
    assert rows(stream_receipts.current_totals(spark, work)) == [("M001", D("10.00"), 2, 1)]
    # Receipt 2's head arrives later, and receipt 1 gets a second head.
    landing(spark, scratch, "heads", BILLS_HEAD,
            [[(2, "M002", dt.date(2021, 1, 3)), (1, "M001", dt.date(2021, 1, 3))]])
    run()
    assert rows(stream_receipts.current_totals(spark, work)) == [
        ("M001", D("20.00"), 4, 1), ("M002", D("5.00"), 2, 1)]


def test_first_redemption_ignores_arrival_order(spark, scratch):
    c = [("M002", dt.date(2021, 1, 9), "K1", "P1", 5, 20), ("M001", dt.date(2021, 1, 2), "K1", "P2", 6, 10),
         ("M001", dt.date(2021, 1, 2), None, "P2", 6, 10)]
    results = []
    for order, label in ((c, "a"), (list(reversed(c)), "b")):
        src = landing(spark, f"{scratch}/{label}", "coupons", COUPONS, [[r] for r in order])
        work = f"{scratch}/{label}/work"
        drain(stream_coupons.start_update_stream(
            stream_coupons.redemption_state(stream_table(spark, src, COUPONS, 1)), ["coupon_num"],
            f"{work}/result", f"{work}/ck"))
        results.append(rows(stream_coupons.read_latest(
            spark, f"{work}/result", ["coupon_num"], stream_coupons.FIRST_ORDER + ["redemptions"])))
    assert results[0] == results[1]
    assert results[0] == [("K1", dt.date(2021, 1, 2), 10, 6, "M001", "P2", 2)]


def test_coupon_file_ingest_quarantines_and_skips_header(spark, scratch):
    lines = [("coupons.csv", 1, "plant;calday;coupon_num;coupon_promo;material;billnum"),
             ("coupons.csv", 2, "M001;2021-01-05;C1;P1; 7 ;1"),
             ("coupons.csv", 3, "M001;2021-02-30;C2;P1;7;1"),
             ("stores.csv", 1, "plant;txt")]
    src = landing(spark, scratch, "feed", FEED_LINES, [lines[2:], lines[:2]])
    work = f"{scratch}/work"
    for _ in range(2):
        drain(stream_coupons.start_file_ingest(stream_table(spark, src, FEED_LINES, 1), work))
    good, bad = stream_coupons.ingested(spark, work)
    assert [(r["coupon_num"], r["material"]) for r in good.collect()] == [("C1", 7)]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "bad_date")]


def test_log_with_whole_batches_reads_the_same(spark, scratch):
    readings = [("M001", "05.01.2021", "090000", "F1", n) for n in range(1, 4)]
    readings += [("M002", "06.01.2021", "090000", "F2", 7), (None, "06.01.2021", "090000", "F3", 1)]
    src = landing(spark, scratch, "traffic", TRAFFIC_SOURCE, [[r] for r in reversed(readings)])
    work = f"{scratch}/work"
    with session_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        drain(start_update_stream(
            stream_traffic.visitors_by_store_day(stream_table(spark, src, TRAFFIC_SOURCE, 1)), stream_traffic.KEYS,
            f"{work}/result", f"{work}/ck", whole_every=2))
    assert rows(stream_traffic.result(spark, work)) == [
        ("M001", dt.date(2021, 1, 5), 3, 6), ("M002", dt.date(2021, 1, 6), 1, 7), (None, dt.date(2021, 1, 6), 1, 1)]
    # The newest whole batch holds all groups on its own.
    log = spark.read.parquet(f"{work}/result").where("whole = 1")
    last = log.agg({"batch_id": "max"}).first()[0]
    assert last >= 4 and log.where(log["batch_id"] == last).count() == 3
