"""Exact top-k search with block-at-a-time pruning.

Vectors of whole numbers lie in blocks of consecutive ids.  For each component a
block keeps its largest and smallest value.  Summed over a query, they bound
the score of everything in the block.  A query visits blocks from the highest
bound down, scores a block's vectors through its forward index, and stops when
the next bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, the most bytes on a shelf of blocks that one task searches,
#: and queries that are searched together.
BLOCK, SHELF, QUERIES = 256, 64 << 20, 1 << 13
#: Sums of whole numbers are exact in a double below this.
EXACT = 2.0 ** 53
#: Least and highest score.
LONGS = -2**63, 2**63 - 1

_PACKED = "first long, size int, width int, ids binary, vectors binary"


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """``size`` vectors of consecutive ids in a row, shorter ones filled with 0."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for at in range(0, len(batch), size):
                ids = batch["vec_id"].iloc[at:at + size].to_numpy(np.int64)
                vectors = batch["vector"].iloc[at:at + size].tolist()
                values = np.zeros((len(ids), max(map(len, vectors))))
                for row, vector in zip(values, vectors, strict=True):
                    row[:len(vector)] = vector
                out.append((int(ids[0]), len(ids), values.shape[1], ids.tobytes(), values.tobytes()))
            yield pd.DataFrame(out, columns=["first", "size", "width", "ids", "vectors"])

    return rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInPandas(pack, _PACKED)


def _unpacked(rows: pd.DataFrame, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for r in rows.itertuples():
        values = np.zeros((r.size, width))
        values[:, :r.width] = np.frombuffer(r.vectors).reshape(r.size, r.width)
        out.append((np.frombuffer(r.ids, np.int64), values))
    return out


def search(queries: tuple[np.ndarray, np.ndarray], blocks: list[tuple[np.ndarray, np.ndarray]],
           k: int) -> Iterator[tuple[int, int, int]]:
    """``(query, id, score)`` of each query's k best among ``blocks``, its own id
    left out; equal scores go to the smaller id."""
    high = np.stack([v.max(axis=0) for _, v in blocks])
    low = np.stack([v.min(axis=0) for _, v in blocks])
    names, values = queries
    reach = np.maximum(np.abs(high), np.abs(low)).max(initial=0)
    if reach * np.abs(values).max(initial=0) * max(1, values.shape[1]) >= EXACT:
        # Too large for doubles: the same search in whole numbers of any size.
        whole = np.frompyfunc(int, 1, 1)
        values, high, low = whole(values), whole(high), whole(low)
        blocks = [(ids, whole(v)) for ids, v in blocks]
    bounds = np.clip(np.maximum(values, 0) @ high.T + np.minimum(values, 0) @ low.T, *LONGS)
    for name, query, bound in zip(names.tolist(), values, bounds, strict=True):
        ids, scores = np.empty(0, np.int64), np.empty(0, values.dtype)
        for b in np.argsort(-bound, kind="stable"):
            if len(ids) == k and bound[b] < scores[-1]:
                break
            block_ids, block = blocks[b]
            found = np.clip(block @ query, *LONGS)
            take = block_ids != name
            if len(ids) == k:
                take &= found >= scores[-1]
            ids, scores = np.concatenate([ids, block_ids[take]]), np.concatenate([scores, found[take]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        yield from ((name, i, int(s)) for i, s in zip(ids.tolist(), scores, strict=True))


def top_k(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components become ``floor(scale * x)``. ``is_query`` is a condition on
    ``vec_id``, a unique whole number; every other row is a candidate. Returns
    ``query_id, rank, vec_id, score``, ties by smaller ``vec_id``. Vectors
    that are NULL or hold a NULL or non-finite component take no part; where
    lengths differ, missing components count as 0. Scores beyond a long count
    as the nearest long.
    """
    x = F.col(vector)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(x.isNotNull() & usable).select(
        F.col(key).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("vector"))
    spark = vectors.sparkSession
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.expr(is_query)).alias("asked"),
                      F.max(F.size("vector")).alias("width")).first()
    stored = 8 * counts["all"] * (counts["width"] or 0)
    shelves = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // SHELF))
    batches = max(1, -(-counts["asked"] // QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    blocks = (_packed(rows, BLOCK)
              .withColumn("shelf", F.pmod(F.xxhash64("first"), F.lit(shelves)).cast("int"))
              .withColumn("batch", every(batches)))
    asked = (_packed(rows.where(is_query), BLOCK)
             .withColumn("batch", F.pmod(F.xxhash64("first"), F.lit(batches)).cast("int"))
             .withColumn("shelf", every(shelves)))

    def find(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(held) and len(wanted):
            width = int(max(held["width"].max(), wanted["width"].max()))
            own = _unpacked(held, width)
            for queries in _unpacked(wanted, width):
                out.extend(search(queries, own, k))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = (blocks.groupBy("shelf", "batch").cogroup(asked.groupBy("shelf", "batch"))
             .applyInPandas(find, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
