"""Streaming receipt jobs.

``lines_to_months`` appends arriving receipt lines to month-partitioned
Parquet with a catch-all partition.  The file sink records each committed
batch in its metadata log, and readers of the folder see only committed
files, so a stop and restart neither loses nor doubles a line.

``store_sales_totals`` keeps per-store turnover, units and receipts current
while lines and heads arrive as two streams in any order.  Instead of a
stream-stream join (whose state would hold every raw line), each stream is
reduced to one state row per receipt: the lines' sums for the period and
the head count per store.  The per-store totals are the join of those two
small states, which holds every unmatched line or head until its partner
arrives, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import DEFAULT_PERIOD_END, DEFAULT_PERIOD_START
from tillbook.functions.dates import in_period, partition_key
from tillbook.functions.money import WIDE_MONEY
from tillbook.operators.sales import SALES_BY_STORE_SQL
from tillbook.schemas import BILLS_HEAD, BILLS_ITEM, JAN_FEB_2021
from tillbook.streaming.common import drain, read_latest, start_update_stream, table_stream, work_folder

ITEM_COLUMNS = [f.name for f in BILLS_ITEM.fields]


def with_month_key(lines: DataFrame, bounds=JAN_FEB_2021) -> DataFrame:
    return lines.withColumn("month_key", partition_key(F.col("calday"), bounds))


def start_lines_to_months(source: DataFrame, out: str, checkpoint: str, available_now=True):
    writer = (with_month_key(source).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint)
              .option("compression", "zstd").partitionBy("month_key"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def lines_to_months(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the receipt lines of ``folder`` into month partitions and
    return the stored rows with their month key."""
    work = work_folder(spark, "stream-lines", work)
    source = table_stream(spark, folder, "bills_item", BILLS_ITEM)
    drain(start_lines_to_months(source, f"{work}/bills_item", f"{work}/checkpoint"))
    stored = spark.read.parquet(f"{work}/bills_item")
    return stored.select(*[F.col(c).cast(BILLS_ITEM[c].dataType) for c in ITEM_COLUMNS],
                         F.col("month_key").cast("string"))


def line_state(lines: DataFrame, start, end) -> DataFrame:
    """Per receipt: sums of its lines dated in the period."""
    return (lines.where(in_period(F.col("calday"), start, end) & F.col("billnum").isNotNull())
            .groupBy("billnum")
            .agg(F.sum("rpa_sat").alias("turnover"), F.sum("qty").alias("sold_materials")))


def head_state(heads: DataFrame) -> DataFrame:
    """Per receipt and store: how many heads name it (NULL store kept)."""
    return (heads.where(F.col("billnum").isNotNull())
            .groupBy("billnum", "plant").agg(F.count(F.lit(1)).alias("heads")))


def totals_from_states(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Per-store totals from the two receipt-level states."""
    j = lines.join(heads, "billnum")
    return (j.groupBy("plant")
            .agg(F.sum(F.col("turnover") * F.col("heads")).cast(WIDE_MONEY).alias("turnover"),
                 F.sum(F.col("sold_materials") * F.col("heads")).alias("sold_materials"),
                 F.count_distinct("billnum").alias("bills_num")))


def store_sales_totals(spark: SparkSession, folder: str, start=DEFAULT_PERIOD_START,
                       end=DEFAULT_PERIOD_END, work: str | None = None) -> DataFrame:
    """Stream lines and heads of ``folder`` to completion and return the
    per-store totals for the period."""
    work = work_folder(spark, "stream-sales", work)
    q1 = start_update_stream(line_state(table_stream(spark, folder, "bills_item", BILLS_ITEM),
                                        start, end),
                             ["billnum"], f"{work}/lines", f"{work}/checkpoint-lines")
    q2 = start_update_stream(head_state(table_stream(spark, folder, "bills_head", BILLS_HEAD)),
                             ["billnum", "plant"], f"{work}/heads", f"{work}/checkpoint-heads")
    drain(q1)
    drain(q2)
    return current_totals(spark, work)


def current_totals(spark: SparkSession, work: str) -> DataFrame:
    lines = read_latest(spark, f"{work}/lines", ["billnum"], ["turnover", "sold_materials"])
    heads = read_latest(spark, f"{work}/heads", ["billnum", "plant"], ["heads"])
    return totals_from_states(lines, heads)


# Reference SQL (DuckDB, tables as views under their names): the results once
# every row has arrived.

STREAM_RECEIPT_LINES_TO_MONTHS_SQL = """
SELECT *, CASE WHEN calday >= DATE '2021-01-01' AND calday < DATE '2021-03-01'
               THEN strftime(calday, '%Y-%m') ELSE 'def' END AS month_key
FROM bills_item
"""

STREAM_STORE_SALES_TOTALS_SQL = SALES_BY_STORE_SQL
