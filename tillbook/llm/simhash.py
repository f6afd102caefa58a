"""Near-duplicate documents by SimHash and anchor points.

A fingerprint has a bit for each of 64 votes over the document's shingles, so
documents that share most shingles differ in few bits.  To find all pairs
within two bits without comparing all fingerprints, the words of a covering
code serve as anchors: every fingerprint lies within the code's covering radius of
one, so a fingerprint two bits further is within that radius plus two.  Each
fingerprint goes to all anchors in that reach and is compared there alone.

The code is the binary Golay code (23 bits, radius 3), used on three stretches that
cover the fingerprint.  That gives 2**36 anchors and about 120 places per
fingerprint, so places grow with the data and groups stay small: 20 billion
different fingerprints put about 35 into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import with_text_columns
from tillbook.llm.components import components
from tillbook.llm.ids import own_ids
from tillbook.session import cut_lineage

BITS = 64
#: The Golay code: length, covering radius and generator polynomial
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
LENGTH, RADIUS, GENERATOR = 23, 3, 0b110001110101
#: Bits that tell code words apart: the highest ones.
MESSAGE = 12
#: Where the stretches of the fingerprint begin; the last one ends in zeros.
STRETCHES = (0, LENGTH, 2 * LENGTH)
#: Fingerprints sent to their anchors at a time; each tries over a thousand.
TOGETHER = 1 << 10
#: Shingles hashed at a time, which bounds memory on very long texts.
BLOCK = 1 << 16


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case; a
    shingle is ``words`` of them joined by spaces. A shorter text is one
    shingle, a text without words has fingerprint 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(parts) - words + 1)
    spans = list(zip(starts[:count].tolist(), ends[len(parts) - count:].tolist(), strict=True))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, count, BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in spans[at:at + BLOCK]], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long holding the 64 bits) of every text; NULL
    counts as empty."""
    def compute(texts: list[str]) -> list[np.ndarray]:
        return [np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)]

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", compute, "fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder by the generator: equal for words that differ by a code word."""
    words, degree = words.copy(), GENERATOR.bit_length() - 1
    for bit in range(LENGTH - 1, degree - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - degree), 0)
    return words


class Anchors:
    """For every word, the code words within the radius plus ``distance``."""

    def __init__(self, distance: int):
        patterns = [sum(1 << b for b in bits) for weight in range(RADIUS + distance + 1)
                    for bits in combinations(range(LENGTH), weight)]
        patterns = np.array(patterns, np.int64)
        order = np.argsort(_syndrome(patterns), kind="stable")
        self.patterns = patterns[order]
        # How far each anchor lies beyond the covering radius.
        self.beyond = np.maximum(np.bitwise_count(self.patterns).astype(np.int64) - RADIUS, 0)
        self.first = np.searchsorted(_syndrome(patterns)[order], np.arange((1 << 11) + 1))

    def near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row, anchor, beyond)`` of every anchor of every word."""
        at = _syndrome(words)
        counts = self.first[at + 1] - self.first[at]
        rows = np.repeat(np.arange(len(words)), counts)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = self.first[at][rows] + nth
        return rows, words[rows] ^ self.patterns[found], self.beyond[found]


def places(values: np.ndarray, anchors: Anchors, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, anchor)`` of all anchors in reach of 64-bit ``values``.

    Bits that differ may lie in any stretch, so the distances beyond the radius
    add up over all of them."""
    rows = np.arange(len(values))
    anchor, spent = np.zeros((2, len(values)), np.int64)
    for start in STRETCHES:
        words = (values >> np.uint64(start)).astype(np.int64) & ((1 << LENGTH) - 1)
        held, near, more = anchors.near(words[rows])
        fits = spent[held] + more <= distance
        held = held[fits]
        rows, spent = rows[held], spent[held] + more[fits]
        anchor = anchor[held] << MESSAGE | near[fits] >> (LENGTH - MESSAGE)
    return rows, anchor


def near_in_group(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Pairs of different ``values`` within ``distance`` bits that connect
    everything so close, for the fingerprints of one anchor.

    Values are compared with the first of each cluster found so far before
    they are compared with the rest, so close copies cost one comparison."""
    left = np.arange(len(values))
    while len(left):
        front = left[:1]
        left = left[1:]
        while len(front) and len(left):
            here, front = front[0], front[1:]
            close = np.bitwise_count(values[left] ^ values[here]) <= distance
            for other in left[close]:
                yield here, other
            front = np.concatenate([front, left[close]])
            left = left[~close]


def links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """``one, two``: links that connect all different fingerprints within
    ``distance`` bits, through the anchors they share.

    ``prints`` has one column ``fingerprint`` of different longs. An anchor's
    fingerprints need not be linked in pairs, only through each other."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(distance)
        for batch in batches:
            every = batch["fingerprint"].to_numpy(np.int64)
            for at in range(0, len(every), TOGETHER):
                values = every[at:at + TOGETHER]
                rows, anchor = places(values.view(np.uint64), anchors, distance)
                yield pd.DataFrame({"anchor": anchor, "fingerprint": values[rows]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_anchor, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(anchor: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]) if len(anchor) else anchor
            sizes = np.diff(np.r_[starts, len(anchor)])
            bits, pairs = values.view(np.uint64), []
            # Most anchors have two or three fingerprints: compare those at once.
            small = starts[(sizes > 1) & (sizes <= 3)]
            ends = (starts + sizes)[(sizes > 1) & (sizes <= 3)]
            for a, b in ((0, 1), (0, 2), (1, 2)):
                at = small[small + b < ends]
                close = np.bitwise_count(bits[at + a] ^ bits[at + b]) <= distance
                pairs.append(np.stack([at[close] + a, at[close] + b], axis=1))
            for start, size in zip(starts[sizes > 3].tolist(), sizes[sizes > 3].tolist(), strict=True):
                own = list(near_in_group(bits[start:start + size], distance))
                if own:
                    pairs.append(np.array(own, np.int64) + start)
            both = np.concatenate(pairs)
            return pd.DataFrame({"one": values[both[:, 0]], "two": values[both[:, 1]]}).drop_duplicates()

        for batch in batches:
            anchor = np.concatenate([held_anchor, batch["anchor"].to_numpy(np.int64)])
            values = np.concatenate([held, batch["fingerprint"].to_numpy(np.int64)])
            # The last anchor may go on in the next batch.
            whole = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
            yield found(anchor[:whole], values[:whole])
            held_anchor, held = anchor[whole:], values[whole:]
        yield found(held_anchor, held)

    return (prints.mapInPandas(spread, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(compare, "one long, two long").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Equal fingerprints meet once, whatever their
    number. NULL and empty texts share fingerprint 0.
    """
    prints = cut_lineage(fingerprints(docs, words, key, text))
    values = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    near = components(links(values.select("fingerprint"), distance), "one", "two")
    grouped = (values.join(near, F.col("fingerprint") == F.col("node"), "left")
               .select(F.col("fingerprint").alias("value"), "first",
                       F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("value", "component_id")
    return (prints.join(named, F.col("fingerprint") == F.col("value"))
            .select("doc_id", "fingerprint", "component_id"))


def keep_first(docs: DataFrame, words: int = 3, distance: int = 2, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near-duplicates alone.

    Of rows that share an id, one stays for each group; rows without an id come last."""
    columns = docs.columns
    docs, key = own_ids(docs, key)
    later = near_duplicates(docs, words, distance, key, text).where("doc_id <> component_id")
    later = later.select(F.col("doc_id").alias("_key"))
    return docs.join(later.hint("shuffle_hash"), docs[key] == later["_key"], "left_anti").select(columns)


def written(fingerprint_: str = "fingerprint"):
    """The 64 bits as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint_), 16, "0"))
