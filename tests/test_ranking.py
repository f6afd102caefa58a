"""The range-split dense rank equals a plain dense rank, with ties and
NULLs, for any number of ranges."""

import random
from decimal import Decimal as D

import pytest

from tillbook.operators.ranking import dense_rank_desc


def brute_force(values):
    order = sorted({v for v in values if v is not None}, reverse=True)
    rank = {v: i + 1 for i, v in enumerate(order)}
    rank[None] = len(order) + 1
    return rank


@pytest.mark.parametrize("max_ranges", [1, 2, 7, 64])
def test_dense_rank_matches_brute_force(spark, max_ranges):
    rng = random.Random(7)
    values = [D(rng.randint(-50, 400)) / 4 for _ in range(2000)]
    values += [None, None, D("0"), D("0"), D("100.00")]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(27,2)")
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", "rank", max_ranges).collect()}
    want = brute_force(values)
    assert got == {i: want[v] for i, v in rows}


def test_single_value_and_only_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "id bigint, v int")
    assert sorted(tuple(r) for r in dense_rank_desc(df, "v", "rank").collect()) == \
        [(1, 5, 1), (2, 5, 1), (3, None, 2)]
    nulls = spark.createDataFrame([(1, None)], "id bigint, v int")
    assert [tuple(r) for r in dense_rank_desc(nulls, "v", "rank").collect()] == [(1, None, 1)]
