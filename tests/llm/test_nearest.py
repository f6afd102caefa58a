import math
import random

import pytest

from tillbook.llm import nearest
from tillbook.llm.nearest import top_k


def reference(vectors, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    rows = []
    for q in (i for i in whole if i % 50 == 0):
        scores = {i: sum(a * b for a, b in zip(whole[q], v, strict=False)) for i, v in whole.items() if i != q}
        best = sorted((-max(-2**63, min(2**63 - 1, s)), i) for i, s in scores.items())[:k]
        rows += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(rows)


def frame(spark, vectors):
    rows = [(i, v, "x", 0) for i, v in vectors.items()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, shelf string, first int").repartition(4)


@pytest.mark.parametrize("clusters", [1, 12])
def test_matches_every_pair(spark, monkeypatch, clusters):
    monkeypatch.setattr(nearest, "BLOCK", 16)
    chance = random.Random(clusters)
    centres = [[chance.gauss(0, 1) for _ in range(8)] for _ in range(clusters)]
    vectors = {i: [round(x + chance.gauss(0, 0.1), 1) for x in centres[i * clusters // 900]] for i in range(900)}
    vectors |= {900: None, 901: [None] * 8, 902: [math.nan] * 8, 950: [math.inf] * 8, 903: [], 904: [1.0],
                905: vectors[0], 906: vectors[0]}
    assert sorted(map(tuple, top_k(frame(spark, vectors), "vec_id % 50 = 0").collect())) == reference(vectors, 5)


def test_very_large_components_stay_exact(spark):
    vectors = {i: [2.0 ** (14 + 2 * i), 1.0 + i, -3.0] for i in range(12)} | {50: [2.0 ** 22, 5.0, 1.0]}
    assert sorted(map(tuple, top_k(frame(spark, vectors), "vec_id % 50 = 0").collect())) == reference(vectors, 5)


def test_few_and_no_vectors(spark):
    assert top_k(frame(spark, {0: [1.0]}), "vec_id % 50 = 0").count() == 0
    assert top_k(frame(spark, {0: [1.0], 3: [2.0]}), "vec_id % 50 = 0").count() == 1
    assert top_k(frame(spark, {}), "vec_id % 50 = 0").count() == 0


def test_blocks_below_the_bound_are_not_scored():
    import numpy as np

    class Counted(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counted.scored += 1
            return np.asarray(self) @ np.asarray(other)

    rng = np.random.default_rng(0)
    blocks = [(np.arange(10) + 10 * b, (rng.integers(0, 5, (10, 4)) + 100.0 * b).view(Counted)) for b in range(20)]
    found = list(nearest.search((np.array([-1]), np.ones((1, 4))), blocks, 5))
    assert Counted.scored == 1 and all(i >= 190 for _, i, _ in found)
