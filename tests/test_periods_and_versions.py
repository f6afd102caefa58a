"""Turnover breaks, stored summaries of days and the history of promotion terms."""

import datetime as dt
import os
from decimal import Decimal
from fractions import Fraction
from math import sqrt

import duckdb
import numpy as np
import pytest

from tillbook.operators.breaks import change_points, turnover_breaks
from tillbook.plans import history, jobs, summaries
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, PROMOS, STORES


def split(values, start=0):
    """The same rule, written out with fractions and recursion."""
    n = len(values)
    mean = Fraction(sum(values), n)
    far = [abs(sum(values[:k]) - k * mean) for k in range(1, n + 1)]
    spread = sqrt(sum((v - mean) ** 2 for v in values) / n)
    k = far.index(max(far)) + 1
    if not spread or float(far[k - 1]) / (spread * sqrt(n)) <= 1.358:
        return []
    return [*split(values[:k], start), start + k, *split(values[k:], start + k)]


def test_change_points_follow_the_rule():
    rng = np.random.default_rng(3)
    assert change_points([]) == change_points([5]) == change_points([7] * 30) == []
    assert change_points([10] * 20 + [30] * 20) == [20]
    for _ in range(60):
        levels = rng.integers(0, 400, rng.integers(1, 5))
        values = [int(x) for level in levels for x in rng.integers(level, level + 300, rng.integers(1, 40))]
        assert change_points(values) == split(values)


def test_turnover_breaks(spark):
    first = dt.date(2021, 1, 1)
    rows = [(b, 1, 7, 1, None, None, Decimal("10.01") if b < 20 else Decimal("40.00"), first + dt.timedelta(days=b))
            for b in range(40)]
    heads = [(b, "M001", None) for b in range(40)] + [(b, "LOST", None) for b in range(40)]
    stores = spark.createDataFrame([("M001", "a"), ("M001", "b"), ("M002", "no sales"), (None, "c")], STORES)
    found = turnover_breaks(spark.createDataFrame(rows, BILLS_ITEM), spark.createDataFrame(heads, BILLS_HEAD),
                            stores, "2021-01-01", "2021-02-09")
    assert [tuple(r) for r in found.collect()] == [("M001", dt.date(2021, 1, 21), Decimal("10.01"), Decimal("40.00"))]


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_summaries_estimate_distinct_counts(spark, data_dir, scratch, part):
    folder = os.path.join(data_dir, part)
    found = jobs.distinct_counts_any_period(spark, folder, path=f"{scratch}/days").collect()
    con = duckdb.connect()
    want = {}
    for a, b in (("2021-01-01", "2021-01-31"), ("2021-02-01", "2021-02-28"), ("2021-01-01", "2021-02-28"),
                 ("2020-01-01", "2021-02-28")):
        for plant, receipts, materials in con.execute(f"""
                WITH i AS (SELECT * FROM '{folder}/bills_item.parquet' UNION ALL
                           SELECT * FROM '{folder}/bills_item_archive.parquet'),
                h AS (SELECT * FROM '{folder}/bills_head.parquet' UNION ALL
                      SELECT * FROM '{folder}/bills_head_archive.parquet')
                SELECT h.plant, COUNT(DISTINCT i.billnum), COUNT(DISTINCT i.material) FROM i JOIN h USING (billnum)
                WHERE h.plant IS NOT NULL AND i.calday BETWEEN '{a}' AND '{b}' GROUP BY 1""").fetchall():
            want[dt.date.fromisoformat(a), dt.date.fromisoformat(b), plant] = receipts, materials
    assert {tuple(r[:3]) for r in found} == set(want)
    for r in found:
        receipts, materials = want[tuple(r[:3])]
        assert abs(r["receipts_est"] - receipts) <= 0.05 * receipts
        assert abs(r["materials_est"] - materials) <= 0.05 * materials


def test_a_day_can_be_summarized_again(spark, scratch):
    def lines(*days):
        return spark.createDataFrame([(n, 1, n, 1, None, None, None, dt.date(2021, 1, d))
                                      for d in days for n in range(10 * d, 10 * d + 20)], BILLS_ITEM)

    heads = spark.createDataFrame([(n, "M001", None) for n in range(100)], BILLS_HEAD)
    path, period = f"{scratch}/days", [("2021-01-01", "2021-01-31")]
    summaries.store_days(lines(1, 2, 3), heads, path, *period[0])
    before = summaries.distinct_counts(spark, path, period).collect()
    assert [(round(r["receipts_est"]), round(r["materials_est"])) for r in before] == [(40, 40)]
    summaries.store_days(lines(2), heads, path, "2021-01-02", "2021-01-02")
    assert summaries.distinct_counts(spark, path, period).collect() == before


def test_promotion_terms_keep_every_version(spark, scratch):
    path = f"{scratch}/terms"
    one, two, three = ("P1", "one", "001", 1, 5), ("P1", "one", "001", 1, 6), (None, "", None, None, None)
    loads = [[one, one, three], [two, three], [one], []]
    want = {1: {(*one, 1, None), (*three, 1, None)},
            2: {(*one, 1, 1), (*two, 2, None), (*three, 1, None)},
            3: {(*one, 1, 1), (*two, 2, 2), (*three, 1, 2), (*one, 3, None)},
            4: {(*one, 1, 1), (*two, 2, 2), (*three, 1, 2), (*one, 3, 3)}}
    for number, rows in enumerate(loads, 1):
        for _ in range(2):
            history.add_load(spark, path, spark.createDataFrame(rows, PROMOS), number, PROMOS)
            found = [tuple(r) for r in history.read_history(spark, path, PROMOS).collect()]
            assert len(found) == len(set(found)) and set(found) == want[number]


def test_promotion_terms_over_the_delivered_file(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.promo_terms_history(spark, folder).collect()
    old = {tuple(r) for r in spark.read.schema(PROMOS).parquet(f"{folder}/promos.parquet").collect()}
    spans = {}
    for r in rows:
        spans.setdefault(tuple(r[:5]), []).append((r["first_load"], r["last_load"]))
    for version, held in spans.items():
        assert sorted(held) in ([[(1, None)], [(1, 1), (3, None)]] if version in old else [[(2, 2)]])
    assert old <= set(spans)
    with pytest.warns(UserWarning, match="refused"):
        refused = jobs.promo_terms_history(spark, folder, reject_limit=1)
    assert {tuple(r) for r in refused.collect()} == {(*v, 1, None) for v in old}
