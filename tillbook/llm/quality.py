"""A quality classifier for graded documents.

Ratings are ordered grades, so the model is a cumulative-link regression: one
set of weights over hashed text features gives every document a score, and
ordered thresholds cut the scores into grades.  From the same score follow the
expected grade and the chance of reaching the top grade, which selects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import slices, with_text_columns

#: Buckets of the hashed words; features of the whole text follow them.
WORDS = 1 << 18
#: Whole-text traits, and the bounds that cut the share of words with each
#: trait into steps.
TRAITS = ("upper case", "symbols", "no letters", "repeated")
STEPS = np.array([0.01, 0.03, 0.1, 0.3, 0.6])
FEATURES = WORDS + len(TRAITS) * (len(STEPS) + 1)
#: The most rated documents that a model is fitted on.
SAMPLE = 20_000
REMEMBERED = 1_000_000

_PLAIN = frozenset(".,;:'\"()")


class _Words(dict):
    """A word's bucket, with its traits in the bits above."""

    def __missing__(self, word: str) -> int:
        core = word.strip(punctuation)
        value = xxhash.xxh32_intdigest((core or word).lower().encode("utf-8", "surrogatepass")) % WORDS
        value |= (len(core) > 1 and core.isupper()) << 32
        value |= any(c in punctuation and c not in _PLAIN for c in word) << 33
        value |= (not any(map(str.isalpha, word))) << 34
        if len(self) < REMEMBERED:
            self[word] = value
        return value


_WORDS = _Words()


def features(text: str | None) -> np.ndarray:
    """The features that a text has: its different words, and a step for every
    trait. An empty text has the lowest steps alone."""
    words = (text or "").split()
    values = np.fromiter(map(_WORDS.__getitem__, words), np.int64, len(words))
    n = max(1, len(words))
    shares = [np.count_nonzero(values & 1 << 32 + i) / n for i in range(3)]
    shares.append(np.count_nonzero(values[1:] == values[:-1]) / n)
    steps = np.searchsorted(STEPS, shares, side="right") + np.arange(len(TRAITS)) * (len(STEPS) + 1)
    return np.concatenate([np.unique(values & (WORDS - 1)), WORDS + steps])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each text to reach grade 1, 2 and so on, a row per text."""
        scores = np.array([self.weights[features(t)].sum() for t in texts])
        return _logistic(scores[:, None] - self.thresholds)


def telling(rows: list[np.ndarray], grades: np.ndarray, errors: float) -> np.ndarray:
    """Which features to use: words whose documents' mean grade lies at least
    ``errors`` standard errors from that of all, and the whole-text traits."""
    flat, sizes = np.concatenate(rows), [len(r) for r in rows]
    counts = np.bincount(flat, minlength=FEATURES)
    means = np.bincount(flat, np.repeat(grades, sizes), FEATURES) / np.maximum(counts, 1)
    use = np.abs(means - grades.mean()) * np.sqrt(counts) >= errors * max(grades.std(), 1e-9)
    use[WORDS:] = True
    return use


def fit_rows(rows: list[np.ndarray], grades: np.ndarray, top: int, errors: float = 4.0,
             epochs: int = 30, batch: int = 64, rate: float = 0.2, seed: int = 7) -> Model:
    """Fit by gradient steps whose size shrinks per feature (AdaGrad). Words that
    tell nothing about the grade are left out first, so rare ones add no noise."""
    use = telling(rows, grades, errors)
    rows = [r[use[r]] for r in rows]
    shares = np.cumsum(np.bincount(grades, minlength=top + 1) + 1.0)[:-1] / (len(grades) + top + 1)
    thresholds = np.log(shares / (1 - shares))
    weights, seen, seen_thresholds = np.zeros(FEATURES), np.full(FEATURES, 1e-4), np.full(top, 1e-4)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for part in np.array_split(order.permutation(len(rows)), max(1, len(rows) // batch)):
            own, y = [rows[i] for i in part], grades[part]
            sizes = np.array([len(r) for r in own])
            flat = np.concatenate(own)
            scores = np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes)
            below = np.concatenate([np.zeros((len(y), 1)), _logistic(thresholds - scores[:, None]),
                                    np.ones((len(y), 1))], axis=1)
            lower, upper = below[np.arange(len(y)), y], below[np.arange(len(y)), y + 1]
            chance = np.maximum(upper - lower, 1e-9)
            touched, cells = np.unique(flat, return_inverse=True)
            slope = np.bincount(cells, np.repeat(upper + lower - 1, sizes)) / len(y)
            # The score should rise where the grade lies above what it says.
            seen[touched] += slope ** 2
            weights[touched] += rate * slope / np.sqrt(seen[touched])
            push = np.zeros(top + 2)
            np.add.at(push, y + 1, upper * (1 - upper) / chance)
            np.add.at(push, y, -lower * (1 - lower) / chance)
            push = push[1:-1] / len(y)
            seen_thresholds += push ** 2
            thresholds = np.sort(thresholds + rate * push / np.sqrt(seen_thresholds))
    return Model(weights, thresholds)


def fit(docs: DataFrame, ratings: DataFrame, top: int, sample: int = SAMPLE,
        key: str = "doc_id", text: str = "text") -> Model | None:
    """A model from ``ratings`` (``doc_id, grade`` with grades 0 to ``top``).

    At most ``sample`` rated documents take part, chosen by a hash of their
    id. Features are made where the documents lie, and one task fits them.
    Ratings that are NULL or have no document are passed over; without any
    rating there is no model.
    """
    chosen = (ratings.where(F.col("grade").between(0, top))
              .select(F.col(key).alias("_key"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("_key"), "_key").limit(sample))
    # At most ``sample`` pairs of numbers, so the texts need not move.
    rated = (docs.select(F.col(key).alias("_document"), F.col(text).alias("text"))
             .join(F.broadcast(chosen), F.col("_document") == F.col("_key")))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["_key"], "grade": batch["grade"],
                                "features": [features(t).astype(np.int32).tobytes() for t in batch["text"]]})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "grade": [], "features": []}), *batches]).sort_values("id")
        if len(rows):
            model = fit_rows([np.frombuffer(x, np.int32) for x in rows["features"]],
                             rows["grade"].to_numpy(np.int64), top)
            yield pd.DataFrame({"weights": [model.weights.tobytes()],
                                "thresholds": [model.thresholds.tobytes()]})

    found = (rated.mapInPandas(prepare, "id long, grade int, features binary")
             .repartition(1).mapInPandas(learn, "weights binary, thresholds binary").collect())
    if not found:
        return None
    return Model(np.frombuffer(found[0]["weights"]), np.frombuffer(found[0]["thresholds"]))


def grade(docs: DataFrame, model: Model | None, least: float = 0.5,
          key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, expected_grade, top_chance, selected`` for every document.

    ``top_chance`` is the chance of the top grade; ``selected`` asks for at
    least ``least``. Whole texts count, NULL as empty. Without a model the
    figures are NULL and every document is selected.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("top_chance"), F.lit(True).alias("selected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> tuple[np.ndarray, ...]:
        reached = shared.value.reached(texts)
        return reached.sum(axis=1), reached[:, -1], reached[:, -1] >= least

    return with_text_columns(rows, "text", compute, "expected_grade double, top_chance double, selected boolean")


def keep_selected(docs: DataFrame, model: Model | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``grade`` would select, as they are."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        found = [shared.value.reached(rows[part])[:, -1] >= least for part in slices([len(t or "") for t in rows])]
        pa.default_memory_pool().release_unused()
        return pd.Series(np.concatenate([np.zeros(0, bool), *found]))

    return docs.where(good(F.col(text)))


def grades_of(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 toxic, 1 poor, 2 good; NULL where a label is missing."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0)
                         .when(F.col("quality") == 0, F.when(F.col("toxic") == 0, 1))
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
