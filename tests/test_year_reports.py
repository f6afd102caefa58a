"""Comparisons with the year before, and receipts per visitor by hour."""

import datetime as dt
import os
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest

from tillbook.operators.reports import STORE_HOUR_CONVERSION_SQL
from tillbook.plans import jobs
from tillbook.plans.yearly import ASSORTMENT_CHANGES_SQL, METRICS, year_before


@pytest.mark.parametrize("job, sql", [(jobs.assortment_changes, ASSORTMENT_CHANGES_SQL),
                                      (jobs.store_hour_conversion, STORE_HOUR_CONVERSION_SQL)])
def test_jobs_match_their_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("bills_item", "bills_item_archive", "bills_head", "bills_time", "traffic", "stores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(map(repr, con.execute(sql).fetchall()))
    assert want and sorted(repr(tuple(r)) for r in job(spark, folder).collect()) == want


def test_year_over_year_repeats_both_marts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.store_mart_year_over_year(spark, folder).collect()
    mart = {r["plant"]: r for r in jobs.store_mart(spark, folder).collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/stores.parquet").count()
    known = 0
    for r in rows:
        for m in METRICS:
            assert r[m] == mart[r["plant"]][m]
            change = None if r[m] is None or r[f"{m}_before"] is None else r[m] - r[f"{m}_before"]
            assert r[f"{m}_change"] == change
            known += change is not None
    assert known > len(rows)
    half = Fraction(1, 200)
    figures = {r["plant"]: r for r in rows}
    for r in jobs.turnover_change_drivers(spark, folder).collect():
        y = figures[r["plant"]]
        r0, r1, n0, n1, t0, t1 = (None if y[k] is None else Fraction(y[k]) for m in ("turnover", "bills_num", "traffic")
                                  for k in (f"{m}_before", m))
        effects = [r["visitors_effect"], r["conversion_effect"], r["receipt_value_effect"]]
        if None in (r0, r1, n0, n1, t0, t1) or not t0:
            assert effects == [None] * 3
            continue
        exact = [r0 * (t1 / t0 - 1), r0 * (n1 / n0 - t1 / t0), r1 - r0 * n1 / n0]
        assert all(abs(Fraction(e) - x) <= half for e, x in zip(effects, exact, strict=True))
        assert abs(sum(effects) - r["turnover_change"]) <= Decimal("0.02")


def test_leap_days():
    assert year_before(dt.date(2020, 2, 29)) == dt.date(2019, 2, 28)
    assert year_before(dt.date(2021, 2, 28)) == dt.date(2020, 2, 28)
