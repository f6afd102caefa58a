"""A warehouse filled with many months."""

import os

from tillbook.plans import jobs
from tillbook.plans.mart import monthly_marts


def test_months_are_stored_with_their_marts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(map(repr, jobs.backfill_warehouse(spark, folder, "2020-12", "2021-02", scratch).collect()))
    stores = spark.read.parquet(f"{folder}/stores.parquet").count()
    assert len(rows) == 3 * stores
    repeated = jobs.backfill_warehouse(spark, folder, "2020-12", "2021-02", scratch).collect()
    assert sorted(map(repr, repeated)) == rows
    # A later run of one month leaves the marts of the others.
    again = jobs.backfill_warehouse(spark, folder, "2021-02", "2021-02", scratch).collect()
    assert len(again) == 3 * stores
    assert {r["month"] for r in again} == {"2020-12", "2021-01", "2021-02"}

    sources = jobs._all_years(spark, folder)
    months = ["2020-12", "2021-01", "2021-02"]
    direct = {(r["month"], r["plant"], r["turnover"], r["traffic"], r["bills_num"])
              for r in monthly_marts(sources, months).collect() if r["month"] == "2021-01"}
    stored = {(r["month"], r["plant"], r["turnover"], r["traffic"], r["bills_num"])
              for r in again if r["month"] == "2021-01"}
    assert len(stored) == len(direct)
    assert sum(r[3] or 0 for r in stored) == sum(r[3] or 0 for r in direct)
