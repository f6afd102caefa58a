"""Marts over several periods and the visitor forecast.

The monthly marts and the mart history must hold exactly the rows of the
single-period mart for each of their periods; the forecast is checked on
built rows with a known weekly pattern and on held-out weeks of the
counter history."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retail_cases import EXPECTED_MART, STORES_ROWS, frames
from tillbook.operators.forecast import weekday_forecast
from tillbook.operators.traffic import period_readings
from tillbook.plans import jobs
from tillbook.plans.mart import MartInputs, read_history, upsert_mart_history
from tillbook.schemas import TRAFFIC_SOURCE


def multiset(rows):
    out = {}
    for r in rows:
        out[tuple(r)] = out.get(tuple(r), 0) + 1
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_monthly_marts_equal_single_period_marts(spark, folder, scratch):
    monthly = jobs.store_mart_monthly(spark, folder, months=("2021-01", "2021-02")).collect()
    for month, lo, hi in [("2021-01", "20210101", "20210131"), ("2021-02", "20210201", "20210228")]:
        single = jobs.store_mart(spark, folder, lo, hi, warehouse=f"{scratch}/{month}").collect()
        got = [tuple(r)[1:] for r in monthly if r.month == month]
        assert multiset(got) == multiset(tuple(r) for r in single), month


def test_history_holds_latest_mart_of_each_period(spark, folder, scratch):
    history = f"{scratch}/history"
    periods = [("2021-01-01", "2021-01-31"), ("2021-02-01", "2021-02-28"),
               ("2021-01-01", "2021-02-28"), ("2021-01-01", "2021-01-31")]
    got = jobs.store_mart_history_upsert(spark, folder, periods, history=history).collect()
    want = []
    for lo, hi in dict.fromkeys(periods):
        mart = jobs.store_mart(spark, folder, lo, hi, warehouse=f"{scratch}/{lo}-{hi}").collect()
        want += [(dt.date.fromisoformat(lo), dt.date.fromisoformat(hi)) + tuple(r) for r in mart]
    assert multiset(tuple(r) for r in got) == multiset(want)

    again = jobs.store_mart_history_upsert(spark, folder, periods[1:2], history=history).collect()
    assert multiset(tuple(r) for r in again) == multiset(want)


def test_history_computes_each_period_once(spark, scratch):
    computed = []

    class Inputs(MartInputs):
        def mart(self, start, end, strict=False):
            computed.append((start, end))
            return super().mart(start, end, strict)

    case = frames(spark, stores=[*STORES_ROWS, STORES_ROWS[0], (None, None)])
    inputs = Inputs(*[case[t] for t in ("bills_item", "bills_head", "traffic", "coupons", "promos", "stores")])
    january, both = (dt.date(2021, 1, 1), dt.date(2021, 1, 31)), (dt.date(2021, 1, 1), dt.date(2021, 2, 28))
    upsert_mart_history(spark, inputs, f"{scratch}/history", [january, both, ("20210101", "20210131")])
    assert computed == [january, both]
    got = [tuple(r) for r in read_history(spark, f"{scratch}/history").collect()]
    nobody = (None,) * 14
    assert multiset(r[2:] for r in got if r[:2] == both) == multiset([*EXPECTED_MART, EXPECTED_MART[0], nobody])
    assert len(got) == 14 and not os.listdir(f"{scratch}/history_work/_staging")


def _readings(rows):
    return [("S1", day.strftime("%d.%m.%Y"), "120000", "F1        ", n) for day, n in rows]


def test_forecast_repeats_weekday_pattern_and_ignores_glitch(spark):
    start = dt.date(2021, 1, 4)  # a Monday
    rows = []
    for i in range(28):
        day = start + dt.timedelta(days=i)
        n = 100 + 10 * day.weekday()
        if i == 9:
            n = 9999  # a counter glitch on one Wednesday
        rows.append((day, n))
    traffic = spark.createDataFrame(_readings(rows), TRAFFIC_SOURCE)
    end = start + dt.timedelta(days=27)
    got = weekday_forecast(traffic, start, end, horizon_days=14, history_weeks=4).collect()
    assert len(got) == 14
    for r in got:
        assert r.day > end
        assert r.visitors_forecast == 100 + 10 * r.day.weekday()
        assert r.history_days == 4


def test_forecast_beats_history_mean_on_held_out_weeks(spark, data_dir):
    traffic = spark.read.parquet(os.path.join(data_dir, "sf0.01", "traffic.parquet"))
    cut, last = dt.date(2021, 2, 14), dt.date(2021, 2, 28)
    forecast = weekday_forecast(traffic, "2021-01-01", cut, horizon_days=14, history_weeks=4)
    daily = (period_readings(traffic, cut + dt.timedelta(days=1), last)
             .where(F.col("plant").isNotNull())
             .groupBy("plant", "day").agg(F.sum("quantity").alias("actual")))
    mean = (period_readings(traffic, cut - dt.timedelta(days=27), cut)
            .where(F.col("plant").isNotNull())
            .groupBy("plant", "day").agg(F.sum("quantity").alias("v"))
            .groupBy("plant").agg(F.avg("v").alias("mean")))
    err = (forecast.join(daily, ["plant", "day"]).join(mean, "plant")
           .agg(F.avg(F.abs(F.col("visitors_forecast") - F.col("actual"))).alias("forecast"),
                F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("mean"),
                F.count(F.lit(1)).alias("n"))
           .first())
    assert err.n > 0
    assert err.forecast < err.mean


def test_month_over_month_compares_each_month_with_its_own_previous(spark, folder):
    """Months that are not adjacent still compare with the calendar month
    before each, and a month's figures do not depend on the other months
    asked for."""
    both = {(r.month, r.plant): r for r in
            jobs.store_month_over_month(spark, folder, months=("2021-02", "2021-03")).collect()}
    apart = {(r.month, r.plant): r for r in
             jobs.store_month_over_month(spark, folder, months=("2021-03", "2021-01")).collect()}
    alone = {(r.month, r.plant): r for r in
             jobs.store_month_over_month(spark, folder, months=("2021-01",)).collect()}
    assert {k for k in apart if k[0] == "2021-03"} == {k for k in both if k[0] == "2021-03"}
    for key, row in apart.items():
        same = both.get(key) if key[0] == "2021-03" else alone[key]
        assert row == same, key
    for (month, plant), row in both.items():
        if month == "2021-03" and ("2021-02", plant) in both:
            feb = both[("2021-02", plant)]
            assert (row.prev_turnover, row.prev_bills_num, row.prev_traffic) == (
                feb.turnover, feb.bills_num, feb.traffic)
