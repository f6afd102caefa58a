"""Visitors per store and day, kept current as counter readings arrive.

Readings may arrive in any order and any batch split, and late readings for
old days are never dropped, so the aggregation keeps its state without a
watermark; that state holds one row per store and day.  The result does
not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.sqltext import readings_sql
from tillbook.operators.traffic import readings
from tillbook.schemas import TRAFFIC_SOURCE
from tillbook.streaming.common import drain, read_latest, start_update_stream, table_stream, work_folder

KEYS = ["plant", "day"]
VALUES = ["readings", "visitors"]


def visitors_by_store_day(stream: DataFrame) -> DataFrame:
    """Streaming aggregation of raw readings per store and parsed day."""
    return (readings(stream).where(F.col("day").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("quantity").alias("visitors")))


def run(spark: SparkSession, source: DataFrame, work: str):
    """Start (or resume) the stream into ``work``; returns the query."""
    return start_update_stream(visitors_by_store_day(source), KEYS,
                               f"{work}/result", f"{work}/checkpoint")


def result(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/result", KEYS, VALUES)


def traffic_by_store_day(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the counter readings of ``folder`` to completion and return
    visitors per store and day."""
    work = work_folder(spark, "stream-traffic", work)
    drain(run(spark, table_stream(spark, folder, "traffic", TRAFFIC_SOURCE), work))
    return result(spark, work)


# Reference SQL (DuckDB, tables as views under their names): the result once
# every reading has arrived.

STREAM_TRAFFIC_BY_STORE_DAY_SQL = f"""
SELECT plant, day, COUNT(*) AS readings, SUM(quantity)::BIGINT AS visitors
FROM ({readings_sql()}) WHERE day IS NOT NULL GROUP BY 1, 2
"""
