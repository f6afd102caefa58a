"""Rows that can be told apart, whatever their ids.

Operators that join results back to documents need an id for every row.  Most
corpora have one; where ids are missing or repeated, rows are numbered here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import new_run_folder

OWN = "_own_id"


def own_ids(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all its rows apart.

    That is ``key`` if it is filled and unique. Otherwise rows are numbered in the
    order of ``key``, those without one last, and written to the shared folder, so
    that numbers stay as they are when tasks are repeated.
    """
    odd = (docs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if((F.col("n") > 1) | F.col(key).isNull())).first()[0])
    if not odd:
        return docs, key
    folder = new_run_folder(docs.sparkSession, "numbered")
    # Chance spreads the rows of a very frequent id over several tasks.
    (docs.sort(F.asc_nulls_last(key), F.rand(7)).withColumn(OWN, F.monotonically_increasing_id())
     .write.parquet(folder))
    return docs.sparkSession.read.parquet(folder), OWN


def with_unique_ids(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with a different ``key`` in every row.

    The first row of each id keeps it; all others, and rows without an id, get new
    ones above those that exist.
    """
    rows, own = own_ids(docs, key)
    if own == key:
        return docs
    last = rows.agg(F.max(key)).first()[0] or 0
    first = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(own).alias("_first")).select("_first")
    kept = rows.join(first, F.col(own) == F.col("_first"), "left_semi")
    others = rows.join(first, F.col(own) == F.col("_first"), "left_anti")
    return (kept.unionByName(others.withColumn(key, F.col(own) + F.lit(last + 1).cast("long")))
            .select(docs.columns))
