"""The monthly warehouse refresh as one resumable Spark job.

Steps, in order: receipt lines, receipt heads and counter readings are
replaced month by month from the remote source for the load window; stores,
promotion types, promotions and coupons are reloaded in full from their
delivered files; then the mart is rebuilt for the period.  Every step is
idempotent (a month load replaces whole months, a full load replaces the
whole table, the mart is staged then replaced), and a finished step leaves
a line in the warehouse's run log.  After a stop, the next call takes up the
unfinished run: it skips finished steps and redoes the rest, so the end state
equals that of one uninterrupted run.  After a finished run, the next call
starts a new one and reads every source again.
A full load that fails its reject or date check leaves its table as it was
and is reported, not retried.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import (DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, DEFAULT_WINDOW_END,
                      DEFAULT_WINDOW_START)
from tillbook.functions.dates import as_date
from tillbook.plans import loads, storage
from tillbook.plans.mart import MartInputs, build_store_mart, read_mart
from tillbook.schemas import TABLES

MONTH_STEPS = [("load_bills_item", "bills_item"), ("load_bills_head", "bills_head"),
               ("load_traffic", "traffic")]
FULL_STEPS = [("load_stores", "stores.csv"), ("load_promo_types", "promo_types.csv"),
              ("load_promos", "promos.csv"), ("load_coupons", "coupons.csv")]
STEPS = [s for s, _ in MONTH_STEPS] + [s for s, _ in FULL_STEPS] + ["build_mart"]


class RefreshInterrupted(RuntimeError):
    """Raised when a run is told to stop after a step."""


@dataclass
class RefreshReport:
    """Row counts each step returned, and the checks that failed."""

    counts: dict[str, int] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)


LOG = "dates string, run string, at double, step string, report string"


@dataclass
class RunLog:
    """The warehouse's log: a row for every step that a run has finished.
    Each append commits at once."""

    spark: SparkSession
    folder: str
    dates: str
    run: str = ""

    def add(self, step: str, report: dict) -> None:
        row = (self.dates, self.run, time.time(), step, json.dumps(report))
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").json(self.folder)

    def open(self) -> dict[str, dict]:
        """Take up the last run for these dates if it did not finish, else start a
        new one.  Returns the finished steps with what each reported."""
        self.spark.createDataFrame([], LOG).write.mode("ignore").json(self.folder)
        rows = self.spark.read.schema(LOG).json(self.folder).where(F.col("dates") == self.dates)
        last = rows.orderBy(F.desc("at")).first()
        if last is None or last["step"] == STEPS[-1]:
            self.run = uuid.uuid4().hex[:12]
            return {}
        self.run = last["run"]
        return {r["step"]: json.loads(r["report"]) for r in rows.where(F.col("run") == self.run).collect()}


def seed_warehouse(spark: SparkSession, source, warehouse: str, tables: list[str]) -> None:
    """Copy currently loaded tables into the warehouse layout, for example
    when a warehouse takes over tables kept elsewhere.  Tables that the
    warehouse already holds stay as they are; one that a stopped run left half
    written is copied again."""
    for table in tables:
        if storage.is_complete(spark, f"{warehouse}/{table}"):
            continue
        spec = TABLES[table]
        df = source.read(spark, table)
        if spec.date_column:
            loads.write_partitioned(df, table, f"{warehouse}/{table}")
        else:
            storage.publish(df, f"{warehouse}/{table}")


def refresh_warehouse(spark: SparkSession, facts, feed_lines: DataFrame, warehouse: str,
                      window_start=DEFAULT_WINDOW_START, window_end=DEFAULT_WINDOW_END,
                      period_start=DEFAULT_PERIOD_START, period_end=DEFAULT_PERIOD_END,
                      stop_after: str | None = None, reject_limit: int = 10,
                      bounds: tuple[str, str] | None = None) -> RefreshReport:
    """Run (or resume) the refresh into ``warehouse``.

    ``facts`` reads the remote fact tables (``read(spark, table)``);
    ``feed_lines`` holds the delivered files.  ``bounds`` is the half-open range
    of months that the tables may hold, by default that of each table.
    """
    ws, we = as_date(window_start), as_date(window_end)
    ps, pe = as_date(period_start), as_date(period_end)
    log = RunLog(spark, f"{warehouse}/_runs", f"{ws:%Y%m%d}-{we:%Y%m%d}-{ps:%Y%m%d}-{pe:%Y%m%d}")
    finished = log.open()
    report = RefreshReport()

    def step(name, work):
        done = finished.get(name)
        if done is None:
            done = work()
            log.add(name, done)
        else:
            report.skipped.append(name)
        if "count" in done:
            report.counts[name] = done["count"]
        if done.get("failure"):
            report.failures[name] = done["failure"]
        if stop_after == name:
            raise RefreshInterrupted(f"stopped after {name}")

    for name, table in MONTH_STEPS:
        step(name, lambda t=table: {"count": loads.load_months(
            spark, facts.read(spark, t), t, warehouse, ws, we, bounds).total_rows})

    for name, file_name in FULL_STEPS:
        def full(f=file_name):
            try:
                return {"count": loads.load_full(spark, feed_lines, f, warehouse, reject_limit,
                                                 bounds).total_rows}
            except loads.LoadError as err:
                table = loads.csvline.FEED_TABLES[f]
                return {"count": loads.stored(spark, warehouse, table).count(), "failure": str(err)}
        step(name, full)

    inputs = warehouse_inputs(spark, warehouse)
    step("build_mart", lambda: {"count": build_store_mart(spark, inputs, warehouse, ps, pe)})
    return report


def warehouse_inputs(spark: SparkSession, warehouse: str) -> MartInputs:
    """The mart's inputs read from the stored tables; month-partitioned
    tables keep their partition column so period filters prune partitions."""
    t = {name: loads.stored(spark, warehouse, name, keep_partition=True)
         for name in ("bills_item", "bills_head", "traffic", "coupons", "promos", "stores")}
    return MartInputs(t["bills_item"], t["bills_head"], t["traffic"], t["coupons"],
                      t["promos"], t["stores"])


def stored_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_mart(spark, warehouse)
