"""The approximate jobs keep their stated error bounds: each estimate is
checked against the exact answer computed by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tillbook.operators.approx import heavy_materials
from tillbook.plans import jobs

PERIOD = "calday BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("bills_item", "bills_head"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _pairs_sql(value):
    return f"""SELECT h.plant, i.calday, i.{value} AS v
               FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum
               WHERE i.{PERIOD} AND h.plant IS NOT NULL"""


def test_receipts_per_store_day_within_bound(spark, duck, folder):
    exact = dict(((p, d), n) for p, d, n in duck.execute(
        f"SELECT plant, calday, COUNT(DISTINCT v) FROM ({_pairs_sql('billnum')}) GROUP BY 1, 2"
    ).fetchall())
    got = {(r.plant, r.calday): r.receipts_est
           for r in jobs.approx_receipts_per_store_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_distinct_materials_per_store_within_bound(spark, duck, folder):
    exact = dict(duck.execute(
        f"""SELECT plant, COUNT(DISTINCT v) FROM ({_pairs_sql('material')})
            WHERE v IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.plant: r.materials_est
           for r in jobs.approx_distinct_materials_per_store(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for plant, n in exact.items():
        if n <= 100:
            assert got[plant] == n, plant
        else:
            assert abs(got[plant] - n) <= 0.05 * n, plant


def _receipt_values(duck):
    rows = duck.execute(f"""
        WITH v AS (SELECT billnum, SUM(rpa_sat) AS value FROM bills_item
                   WHERE {PERIOD} GROUP BY 1),
             p AS (SELECT DISTINCT billnum, plant FROM bills_head WHERE plant IS NOT NULL)
        SELECT p.plant, CAST(v.value AS DOUBLE) FROM v JOIN p ON v.billnum = p.billnum
        WHERE v.value IS NOT NULL""").fetchall()
    out = {}
    for plant, value in rows:
        out.setdefault(plant, []).append(value)
    return {p: sorted(vs) for p, vs in out.items()}


def _rank_ok(values, estimate, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_bill_value_quantiles_within_rank_bound(spark, duck, folder):
    values = _receipt_values(duck)
    got = {r.plant: r for r in jobs.approx_bill_value_quantiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for plant, vs in values.items():
        row = got[plant]
        assert row.receipts == len(vs)
        assert _rank_ok(vs, row.p50_est, 0.5), plant
        assert _rank_ok(vs, row.p90_est, 0.9), plant


@pytest.mark.parametrize("phi,eps", [(0.01, 0.001), (0.002, 0.001)])
def test_heavy_materials_bounds(spark, duck, folder, phi, eps):
    counts = dict(duck.execute(
        f"SELECT material, COUNT(*) FROM bills_item WHERE {PERIOD} AND material IS NOT NULL "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.material: r.lines_est
           for r in jobs.approx_heavy_materials(spark, folder, phi=phi, eps=eps).collect()}
    for m, c in counts.items():
        if c >= phi * total:
            assert m in got, m
        if c < (phi - eps) * total:
            assert m not in got, m
    for m, est in got.items():
        assert abs(est - counts[m]) <= eps * total, m


def test_heavy_materials_from_many_tasks(spark, duck, folder):
    """Merged sketches keep the bounds when the lines lie in many tasks."""
    items = spark.read.parquet(f"{folder}/bills_item.parquet").repartition(40)
    counts = dict(duck.execute(f"SELECT material, COUNT(*) FROM bills_item WHERE {PERIOD} AND material IS NOT NULL "
                               "GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.material: r.lines_est for r in heavy_materials(items, "2021-01-01", "2021-02-28").collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(c >= 0.009 * total and abs(got[m] - c) <= 0.001 * total for m, c in counts.items() if m in got)
