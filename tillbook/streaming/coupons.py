"""Streaming coupon jobs.

``first_redemption`` keeps one redemption per coupon number as coupons
arrive: the first by calday, billnum, material, plant and coupon_promo
(ascending, NULLs last) and the number of redemptions seen.  The choice is
a ``min`` over an ordering struct, so it does not depend on arrival order.

``file_ingest`` parses coupon CSV lines as they arrive: good rows are
appended to the coupon table, malformed lines to a quarantine table with
their file and line number.  Each micro-batch replaces its own folder, so
a replayed batch lands once.  The header is the file's lowest line number,
which is only known once the whole file has arrived, so it is dropped when
the tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import csvline
from tillbook.plans import storage
from tillbook.schemas import COUPONS, FEED_LINES
from tillbook.streaming.common import (BATCH_COLUMN, drain, read_latest, start_update_stream,
                                       table_stream, work_folder)

FIRST_ORDER = ["calday", "billnum", "material", "plant", "coupon_promo"]
COUPON_COLUMNS = [f.name for f in COUPONS.fields]


def redemption_state(coupons: DataFrame) -> DataFrame:
    """Streaming aggregation: per coupon number the first redemption and the
    number seen, in one stateful operator."""
    keyed = coupons.where(F.col("coupon_num").isNotNull())
    parts = []
    for c in FIRST_ORDER:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return (keyed.groupBy("coupon_num")
            .agg(F.min(F.struct(*parts)).alias("first"), F.count(F.lit(1)).alias("redemptions"))
            .select("coupon_num", *[F.col(f"first.{c}").alias(c) for c in FIRST_ORDER],
                    "redemptions"))


def first_redemption(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the coupons of ``folder`` to completion and return one
    redemption per coupon number."""
    work = work_folder(spark, "stream-coupons", work)
    source = table_stream(spark, folder, "coupons", COUPONS)
    drain(start_update_stream(redemption_state(source), ["coupon_num"], f"{work}/result",
                              f"{work}/checkpoint"))
    latest = read_latest(spark, f"{work}/result", ["coupon_num"], FIRST_ORDER + ["redemptions"])
    return latest.select("coupon_num", "plant", "calday", "coupon_promo", "material", "billnum",
                         "redemptions")


def ingest_sink(work: str):
    fields = csvline.FEED_FIELDS["coupons.csv"]

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = csvline.parse_lines(batch, fields).persist()
        good = parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *COUPON_COLUMNS)
        bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
        storage.write_table(good, f"{work}/coupons/{BATCH_COLUMN}={batch_id}")
        storage.write_table(bad, f"{work}/quarantine/{BATCH_COLUMN}={batch_id}")
        parsed.unpersist()
    return write


def start_file_ingest(lines: DataFrame, work: str, available_now=True):
    coupon_lines = lines.where(F.col("file_name") == "coupons.csv")
    writer = (coupon_lines.writeStream.option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(ingest_sink(work)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """Good rows and quarantined lines so far, the header line excluded."""
    good = spark.read.parquet(f"{work}/coupons")
    bad = spark.read.parquet(f"{work}/quarantine")
    positions = good.select("file_name", "line_no").unionByName(bad.select("file_name", "line_no"))
    header = positions.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    good = good.join(header, ["file_name", "line_no"], "left_anti")
    bad = bad.join(header, ["file_name", "line_no"], "left_anti")
    return good, bad


def file_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the coupon file lines of ``folder`` to completion and return
    the good rows, values parsed."""
    work = work_folder(spark, "stream-coupon-file", work)
    drain(start_file_ingest(table_stream(spark, folder, "feed_lines", FEED_LINES), work))
    good, _ = ingested(spark, work)
    return good.select(*[F.col(c).cast(COUPONS[c].dataType) for c in COUPON_COLUMNS])


# Reference SQL (DuckDB, tables as views under their names): the result once
# every coupon has arrived.

STREAM_COUPON_FIRST_REDEMPTION_SQL = """
SELECT coupon_num, plant, calday, coupon_promo, material, billnum, redemptions FROM (
  SELECT *, row_number() OVER (PARTITION BY coupon_num ORDER BY calday NULLS LAST, billnum NULLS LAST,
                               material NULLS LAST, plant NULLS LAST, coupon_promo NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY coupon_num) AS redemptions
  FROM coupons WHERE coupon_num IS NOT NULL) WHERE rn = 1
"""
