"""Marts from cleaned tables, and the demand forecast."""

import os

import duckdb
import pytest
from retail_cases import COUPONS_ROWS, EXPECTED_MART, HEADS_ROWS, ITEMS_ROWS, frames, write_folder

from tillbook.operators.cleaning import cleaned, set_aside
from tillbook.operators.mart import STORE_MART_SQL
from tillbook.plans import jobs

TABLES = ("bills_item", "bills_head", "traffic", "coupons", "promos", "stores")
RAW = ["turnover", "sold_materials", "traffic", "plant_cr"]


def mart_of(folder, clean):
    con = duckdb.connect()
    for t in TABLES:
        only = "WHERE quantity IS DISTINCT FROM 9999" if clean and t == "traffic" else ""
        con.execute(f"CREATE VIEW {t} AS SELECT {'DISTINCT' * clean} * "
                    f"FROM read_parquet('{folder}/{t}.parquet') {only}")
    return con.execute(STORE_MART_SQL).df().astype(object)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_cleaned_mart_equals_the_mart_of_distinct_rows(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    got = jobs.cleaned_store_mart(spark, folder).collect()
    con = duckdb.connect()
    con.register("clean", mart_of(folder, True))
    con.register("raw", mart_of(folder, False).drop_duplicates())
    want = con.execute(f"""SELECT c.*, {", ".join(f"r.{c}" for c in RAW)} FROM clean c
                           JOIN raw r ON c.plant IS NOT DISTINCT FROM r.plant
                                     AND c.plant_txt IS NOT DISTINCT FROM r.plant_txt""").fetchall()

    def plain(rows):
        return sorted(repr([float(v) if v is not None and not isinstance(v, str) else v for v in r]) for r in rows)

    assert got and plain(got) == plain(want)


def test_removed_rows_and_kept_rows_make_up_the_table(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    counts = {(r.table_name, r.reason): r.rows_removed
              for r in jobs.removed_delivery_rows(spark, folder, scratch).collect()}
    assert counts["traffic", "counter glitch"] and counts["bills_item", "repeated row"]
    for name in TABLES:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        removed = sum(n for (t, _), n in counts.items() if t == name)
        once = cleaned(table)
        assert once.count() + removed == table.count()
        assert cleaned(once).exceptAll(once).isEmpty() and set_aside(once).isEmpty()


def test_store_with_glitches_alone_has_no_visitors(spark, scratch):
    readings = [("M001", "01.01.2021", "090000", "F1", 9999)] * 2 + [("M002", "01.01.2021", "090000", "F2", 4)] * 2
    folder = write_folder(spark, scratch, traffic=readings)
    got = {r.plant: (r.traffic, r.traffic_raw) for r in jobs.cleaned_store_mart(spark, folder).collect()}
    assert got == {"M001": (None, 19998), "M002": (4, 8), "M003": (None, None), "M004": (None, None),
                   "M005": (None, None)}


def test_repeated_lines_change_no_coupon_and_are_grouped_once(spark, scratch):
    coupons = [(*c[:2], None, *c[3:]) if c[2] == "C2" else c for c in COUPONS_ROWS]
    items = [*ITEMS_ROWS, (2, None, 300, None, None, None, None, None), (None, 1, 300, 1, None, None, None, None)]
    once = write_folder(spark, f"{scratch}/once", items=items, coupons=coupons)
    twice = write_folder(spark, f"{scratch}/twice", items=items * 2, coupons=coupons * 2, heads=HEADS_ROWS * 2)
    marts = [jobs.cleaned_store_mart(spark, folder) for folder in (once, twice)]
    first, second = ({r.plant: tuple(r)[:14] for r in m.collect()} for m in marts)
    assert first == second == {r[0]: r for r in EXPECTED_MART}
    # Lines are dealt by all their columns for the sales alone, not again for the coupons.
    plan = jobs.cleaned_store_mart(spark, twice)._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in text and "billitem" in text for text in plan.splitlines()) == 1


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_demand_forecast_names_every_pair_once(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    con = duckdb.connect()
    pairs = con.execute(f"""
        WITH i AS (SELECT billnum, material, qty, calday FROM '{folder}/bills_item.parquet' UNION ALL
                   SELECT billnum, material, qty, calday FROM '{folder}/bills_item_archive.parquet'),
             h AS (SELECT billnum, plant FROM '{folder}/bills_head.parquet' UNION ALL
                   SELECT billnum, plant FROM '{folder}/bills_head_archive.parquet')
        SELECT DISTINCT plant, material FROM i JOIN h USING (billnum)
        WHERE plant IS NOT NULL AND material IS NOT NULL AND qty > 0
              AND calday BETWEEN DATE '2020-01-01' AND DATE '2021-02-28'""").fetchall()
    got = jobs.material_demand_forecast(spark, folder).collect()
    assert sorted((r.plant, r.material) for r in got) == sorted(pairs)
    assert min(r.expected_units for r in got) >= 0


def test_demand_forecast_beats_the_mean(spark, data_dir):
    errors = jobs.material_demand_errors(spark, os.path.join(data_dir, "sf0.01")).first()
    assert errors.pairs > 1000 and errors.forecast_mse < errors.mean_mse


def test_demand_without_sales(spark):
    from tillbook.operators.demand import demand_forecast
    case = frames(spark)
    assert demand_forecast(case["bills_item"], case["bills_head"], "2019-01-01", "2019-02-01").isEmpty()
    # The last sale lies long before the period's end.
    rows = demand_forecast(case["bills_item"], case["bills_head"], "2021-01-01", "2021-12-31").collect()
    assert rows and {r.expected_units for r in rows} == {0.0}
