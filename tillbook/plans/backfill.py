"""Filling a warehouse with the history of many months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_range, months_between_bounds
from tillbook.plans import loads, storage
from tillbook.plans.mart import MartInputs, monthly_marts
from tillbook.schemas import MART

MARTS = "mart_months"


def backfill(spark: SparkSession, sources: MartInputs, warehouse: str, first: str, last: str) -> dict[str, int]:
    """Load the months ``first`` to ``last`` (``yyyy-MM``) of all fact tables into
    ``warehouse``, then build and store the mart of each month.

    Returns the row count of every stored table.  Marts see stored rows alone,
    so undated rows and those of other months play no part.  Any range of
    months within the same tables can be run again: it replaces its months.
    """
    start, end = month_range(first)[0], month_range(last)[1] + dt.timedelta(days=1)
    bounds = (start.isoformat(), end.isoformat())
    counts = {}
    for table, source in (("bills_item", sources.items), ("bills_head", sources.heads),
                          ("traffic", sources.traffic), ("coupons", sources.coupons)):
        counts[table] = loads.load_months(spark, source, table, warehouse, start, end, bounds).total_rows
    facts = [loads.stored(spark, warehouse, t, keep_partition=True) for t in counts]
    # Rows of months stored by earlier calls are no matches for this range.
    months = months_between_bounds(bounds)
    facts = [f.where(F.col(storage.PARTITION_COLUMN).isin(months)) for f in facts]
    marts = monthly_marts(MartInputs(*facts, sources.promos, sources.stores), months)
    storage.replace_partitions(marts.repartition("month"), f"{warehouse}/{MARTS}", ["month"])
    counts[MARTS] = stored_marts(spark, warehouse).count()
    return counts


def stored_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored monthly marts, ``month`` first."""
    return (storage.read_table(spark, f"{warehouse}/{MARTS}", MART, partitioned=True)
            .select(storage.PARTITION_COLUMN, *[f.name for f in MART.fields]))
