"""Every version of a table that full loads overwrite.

The history has one row for each version of a row and each unbroken run of loads that
held it. Loads are numbered; ``last_load`` is NULL while the latest load still holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.plans import storage


def _schema(columns: T.StructType) -> T.StructType:
    return T.StructType([*columns.fields, T.StructField("first_load", T.IntegerType()),
                         T.StructField("last_load", T.IntegerType())])


def read_history(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    return storage.read_table(spark, path, _schema(columns))


def add_load(spark: SparkSession, path: str, rows: DataFrame, load: int, columns: T.StructType) -> None:
    """Take load number ``load`` into the history at ``path``.

    What the history already knows from this load or later ones is taken back first, so
    repeating a load changes nothing. A version is a row with all its columns; NULL equals
    NULL, and repeats within a load are one.
    """
    names = [f.name for f in columns.fields]
    known = (read_history(spark, path, columns).where(F.col("first_load") < load)
             .withColumn("last_load", F.when(F.col("last_load") < load - 1, F.col("last_load"))))
    closed = known.where(F.col("last_load").isNotNull())
    # An open version that the load lacks ends; one that only the load has begins.
    sides = (known.where(F.col("last_load").isNull()).select(*names, "first_load", F.lit(False).alias("_held"))
             .unionByName(rows.select(*names, F.lit(None).cast("int").alias("first_load"), F.lit(True).alias("_held"))))
    now = (sides.groupBy(*names).agg(F.min("first_load").alias("first_load"), F.bool_or("_held").alias("_held"))
           .select(*names, F.coalesce("first_load", F.lit(load)).alias("first_load"),
                   F.when(~F.col("_held"), load - 1).alias("last_load")))
    storage.publish(closed.unionByName(now), path)
