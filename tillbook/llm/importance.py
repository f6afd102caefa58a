"""Choosing documents that resemble a target, by importance resampling.

A text is described by its runs of words, hashed into buckets.  A bucket gains
weight if the target uses it more than the corpus does, and a document's weight
is the mean gain of its runs.  Random noise on the weights makes the highest
scores a sample in which likely documents are drawn more often.

The hash is the CRC-32 of a run.  Every document is scanned once, with one space
before each word, and the running CRC is kept at each word's end.  A CRC is a
remainder of polynomials over GF(2): the CRC up to the start of a run, moved on by
the run's length and taken from the CRC up to its end, leaves the CRC of the
run alone, whatever its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import slices, with_text_columns
from tillbook.session import cut_lineage

#: Longest run of words, number of buckets, fewest words of a document that can be
#: drawn, and how many percent of those are drawn.
RUN, BUCKETS, LEAST, PERCENT = 1, 10_000, 20, 10
#: The polynomial of CRC-32, lowest power in the highest bit.
POLYNOMIAL = 0xEDB88320

#: Lower-cases A-Z and makes every other character of ASCII but digits a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by what it makes of each byte in each place."""
    return (tables[0][crc & 255] ^ tables[1][crc >> 8 & 255]
            ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24])


def _shifts() -> list[np.ndarray]:
    """Maps that move a CRC on by 1, 2, 4, ... bytes."""
    one = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        one = one >> 1 ^ np.where(one & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    maps = [one]
    while len(maps) < 32:
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


_SHIFTS = _shifts()


def moved(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each CRC as if ``length`` zero bytes followed."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> bit & 1)
        crc[some] = _apply(_SHIFTS[bit], crc[some])
    return crc


def run_hashes(texts: list[str], longest: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and ``(text, CRC-32)`` of every run of up to ``longest``
    words, joined by one space."""
    ends, sizes, counts = [], [], []
    at = 0
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
        ends.append(np.array([at := crc32(w, crc32(b" ", at)) for w in words], np.uint32))
        sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        counts.append(len(words))
    end, size = np.concatenate(ends), np.concatenate(sizes)
    row = np.repeat(np.arange(len(texts)), counts)
    # From the end of one word over the space to the start of the next.
    start = moved(np.r_[np.uint32(0), end[:-1]], np.ones(len(end), np.int64)) ^ np.uint32(crc32(b" "))
    place = np.cumsum(size + 1)
    rows, hashes = [], []
    for more in range(longest):
        first = np.flatnonzero(row[:len(row) - more] == row[more:])
        last = first + more
        length = place[last] - place[first] + size[first]
        rows.append(row[first])
        hashes.append(end[last] ^ moved(start[first], length))
    return np.array(counts, np.int64), np.concatenate(rows), np.concatenate(hashes)


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``docs`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in slices([len(t) for t in texts]):
                total += np.bincount(run_hashes(texts[part], longest)[2] % buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    found = (docs.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(buckets, np.int64)
    for r in found:
        total[r["bucket"]] = r["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target to that in the
    corpus, with one added to every count, rounded down."""
    more_corpus, more_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * more_corpus / ((s + 1.0) * more_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text",
          longest: int = RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; ``weight`` is the mean
    gain of its runs, rounded down, and 0 without any."""
    def compute(texts: list[str]) -> tuple[np.ndarray, ...]:
        words, row, hashes = run_hashes(texts, longest)
        n = np.bincount(row, minlength=len(texts))
        # Sums of whole numbers are exact in doubles up to 2**53.
        total = np.bincount(row, gain[hashes % len(gain)], len(texts)).astype(np.int64)
        return words, n, total // np.maximum(n, 1)

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", compute, "n_words long, n_features long, weight long")


def draw(weighed: DataFrame, least: int = LEAST, percent: int = PERCENT, seed: int = 2024) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``; ``rank`` is NULL for rows not drawn.

    The score is the weight plus Gumbel noise that ``seed`` and ``doc_id`` fix. Of the
    rows with ``least`` words, the given percentage with the highest scores is drawn,
    ties by smaller ``doc_id``, those without an id last.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + F.floor(
        -1000 * F.log(-F.log((noise + 0.5) / F.lit(float(1 << 32)))))))
    able = F.col("n_words") >= least
    # The noise spreads any weights over thousands of scores, so the rows of one score
    # are few, and there are far fewer different scores than rows.
    scores = scored.where(able).groupBy(F.col("score").alias("_score")).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)
    places = scores.select("_score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"),
                           F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_wanted"))
    reached = places.where("_above < _wanted")
    tied = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    drawn = (scored.where(able).join(reached, F.col("score") == F.col("_score"))
             .withColumn("rank", F.col("_above") + F.row_number().over(tied))
             .withColumn("rank", F.when(F.col("rank") <= F.col("_wanted"), F.col("rank"))))
    others = (scored.join(reached, able & (F.col("score") == F.col("_score")), "left_anti")
              .withColumn("rank", F.lit(None).cast("long")))
    columns = [*scored.columns, "rank"]
    return drawn.select(columns).unionByName(others.select(columns))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
             target_text: str = "text", longest: int = RUN, buckets: int = BUCKETS, least: int = LEAST,
             percent: int = PERCENT) -> DataFrame:
    """Weight, score and rank of every document, for a sample that resembles ``target``.

    Texts that are NULL have no words; they and short ones are never drawn. Repeated
    rows are scored alike and count each. Only one count per bucket
    reaches the driver.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    return draw(weigh(docs, gain, key, text, longest), least, percent)
