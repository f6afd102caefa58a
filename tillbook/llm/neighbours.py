"""Reading every row together with the row that follows it in key order.

A window over the whole table would sort it in one task.  Here the keys are
cut into ranges, every range is sorted on its own, and the first row of the
next range is sent along as the end of this one, so each row travels once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4


def map_with_next(df: DataFrame, key: str, value: str,
                  function: Callable[[Iterator[tuple]], Iterator[tuple]],
                  schema: str) -> DataFrame:
    """``function`` over the rows ``(key, value)`` in key order.

    ``key`` is a unique, filled whole number.  ``function`` receives an
    iterator of ``(key, value, last)`` and yields the output rows; the row
    with ``last`` true closes a range: it is only there to be the successor
    of the row before it.  The row after the largest key is the smallest.
    Only range bounds (a few longs per partition) reach the driver.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(value).alias("value"))
    ranges = RANGES_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.percentile_approx("key", F.lit(cuts), 100 * ranges).alias("b")).first()["b"]
    bounds = np.unique(np.array(found or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), side="right").astype(np.int32))

    firsts = sorted((r["range"], r["first"]) for r in
                    rows.select("key").groupBy(range_of("key").alias("range"))
                    .agg(F.min("key").alias("first")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def places(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, keys.to_numpy(), side="right").tolist()
        return pd.Series([[r, before[k]] if k in before else [r]
                          for k, r in zip(keys.tolist(), own, strict=True)])

    dealt = (rows.select("key", "value", F.posexplode(places("key")).alias("last", "range"))
             .repartition("range").sortWithinPartitions("range", "last", "key"))

    names = [part.split()[0] for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read():
            for batch in batches:
                yield from zip(batch["key"].tolist(), batch["value"].tolist(),
                               (batch["last"] == 1).tolist(), strict=True)
        out = []
        for row in function(read()):
            out.append(row)
            if len(out) == 2000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return dealt.select("key", "value", "last").mapInPandas(run, schema)
