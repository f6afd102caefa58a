"""Repeated passages, by looking up phrases in indexed reference blocks.

The corpus is its own reference.  It is dealt into blocks, and each block
indexes its phrases, the runs of ``PHRASE`` words.  Blocks tell each other which
of their phrases an earlier document of another block holds; phrases that
only one block has stay there.  Then the phrase at every word of a document is
looked up, and neighbouring phrases with the same smallest earlier document
become one factor.  Positions in that document are not kept, so it may hold the
phrases of a factor in several places.  Other words stay literal.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a phrase; also the shortest factor.
PHRASE = 13
#: Bytes of text in a block: about 100 MB of memory while it is parsed.
BLOCK = 8 << 20
#: Stands for a missing id, above all others.
NO_ID = 2**63 - 1
#: Words whose hashes a worker remembers.
REMEMBERED = 1_000_000
#: Odd constants of the phrase hash.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value


_HASHES = _WordHashes()


def _words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


class Block:
    """The phrases of a block's documents, in the order of their words."""

    def __init__(self, ids: np.ndarray, texts: list[str | None]):
        hashes = []
        for text in texts:
            words = _words(text)
            hashes.append(np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words)))
        self.sizes = np.array([len(h) for h in hashes], np.int64)
        self.ends = np.cumsum(self.sizes)
        words = np.concatenate([*hashes, np.empty(0, np.uint64)])
        row = np.repeat(np.arange(len(ids)), self.sizes)
        #: Word at which each phrase starts, and the row of its document.
        self.starts = np.flatnonzero(np.arange(len(words)) + PHRASE <= self.ends[row])
        self.rows = row[self.starts]
        rolled = np.zeros(max(0, len(words) - PHRASE + 1), np.uint64)
        for i in range(PHRASE if len(rolled) else 0):
            rolled = rolled * STEP + words[i:i + len(rolled)]
        rolled = (rolled ^ (rolled >> np.uint64(32))) * MIX
        phrases = (rolled ^ (rolled >> np.uint64(32)))[self.starts]
        #: Different phrases, which of them each start has, and the smallest
        #: ``doc_id`` of this block that holds each.
        self.phrases, self.which = np.unique(phrases, return_inverse=True)
        self.first = np.full(len(self.phrases), np.iinfo(np.int64).max)
        np.minimum.at(self.first, self.which, ids[self.rows])

    def factors(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(row, start, end, reference)`` of every factor: words of a document
        that follow the smallest earlier document holding them."""
        reference = self.first[self.which]
        known = np.flatnonzero(reference < ids[self.rows])
        at, row, source = self.starts[known], self.rows[known], reference[known]
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(source) != 0) | (np.diff(row) != 0)) + 1
        begins = np.concatenate([[0], breaks]) if len(at) else breaks
        lasts = np.concatenate([breaks, [len(at)]])[:len(begins)] - 1
        row, source, start, end = row[begins], source[begins], at[begins], at[lasts] + PHRASE
        # A factor takes up where the one before it in the document ended.
        before = np.where(np.diff(row, prepend=-1) == 0, np.roll(end, 1), 0)
        offset = (self.ends - self.sizes)[row]
        return row, np.maximum(start, before) - offset, end - offset, source


def _index(block: int, ids: np.ndarray, texts: list, slices: int) -> pd.DataFrame:
    """One row for each slice of the phrase hashes: the phrases by document."""
    own = Block(ids, texts)
    part = (own.phrases >> np.uint64(32)).astype(np.int64) * slices >> 32
    order = np.lexsort((own.first, part))
    part, first, phrases = part[order], own.first[order], own.phrases[order]
    rows = []
    for at, end in zip(*(np.searchsorted(part, np.arange(slices), side=s) for s in ("left", "right")),
                       strict=True):
        if at < end:
            docs, counts = np.unique(first[at:end], return_counts=True)
            rows.append((int(part[at]), block, docs.tobytes(), counts.astype(np.uint32).tobytes(),
                         phrases[at:end].tobytes()))
    return pd.DataFrame(rows, columns=["slice", "block", "docs", "counts", "phrases"])


def _answers(messages: pd.DataFrame) -> pd.DataFrame:
    """For each block, the phrases that an earlier document elsewhere holds."""
    phrases = np.concatenate([np.frombuffer(x, np.uint64) for x in messages["phrases"]])
    first = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.uint32))
                            for d, c in zip(messages["docs"], messages["counts"], strict=True)])
    block = np.repeat(messages["block"].to_numpy(), [len(x) // 8 for x in messages["phrases"]])
    order = np.argsort(phrases, kind="stable")
    phrases, first, block = phrases[order], first[order], block[order]
    begins = np.flatnonzero(np.r_[True, phrases[1:] != phrases[:-1]])
    least = np.repeat(np.minimum.reduceat(first, begins), np.diff(np.r_[begins, len(phrases)]))
    late = np.flatnonzero(least < first)
    late = late[np.argsort(block[late], kind="stable")]
    cuts = np.flatnonzero(np.diff(block[late])) + 1
    return pd.DataFrame([(int(block[x[0]]), phrases[x].tobytes(), least[x].tobytes())
                         for x in np.split(late, cuts) if len(x)], columns=["block", "phrases", "docs"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      block_bytes: int = BLOCK) -> DataFrame:
    """Passages of at least ``PHRASE`` words that an earlier document holds.

    Returns ``doc_id, n_words, factors, kept``. ``factors`` are the repeated
    passages as ``start, end`` (words, end exclusive) and ``reference``, the
    smallest ``doc_id`` with that phrase; they do not overlap. ``kept`` is
    the text of all other words, joined by one space. "Earlier" means a
    smaller ``doc_id``, so the first holder keeps its words, and repeats within
    one document stay. Texts that are NULL or have fewer words have no factors.
    A document without an id is later than all others and a reference for none.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = int(total // block_bytes) + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        return _index(int(group["block"].iat[0]), group["doc_id"].to_numpy(np.int64),
                      group["text"].tolist(), blocks)

    def parse(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        ids, texts = group["doc_id"].to_numpy(np.int64), group["text"].tolist()
        own = Block(ids, texts)
        for phrases, first in zip(answers["phrases"], answers["docs"], strict=True):
            own.first[np.searchsorted(own.phrases, np.frombuffer(phrases, np.uint64))] = \
                np.frombuffer(first, np.int64)
        row, start, end, source = own.factors(ids)
        cuts = np.searchsorted(row, np.arange(len(ids) + 1)).tolist()
        spans = list(zip(start.tolist(), end.tolist(), source.tolist(), strict=True))
        factors = [spans[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        return pd.DataFrame({"doc_id": ids, "n_words": own.sizes, "factors": factors,
                             "kept": [_kept(_words(t), f) for t, f in zip(texts, factors, strict=True)]})

    answers = (dealt.groupBy("block")
               .applyInPandas(index, "slice int, block int, docs binary, counts binary, phrases binary")
               .groupBy("slice").applyInPandas(_answers, "block int, phrases binary, docs binary"))
    return (dealt.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInPandas(parse, "doc_id long, n_words long, kept string, "
                                  "factors array<struct<start:long,end:long,reference:long>>")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def _kept(words: list[bytes], factors: list[tuple]) -> str:
    if factors:
        keep = np.ones(len(words), bool)
        for start, end, _ in factors:
            keep[start:end] = False
        words = compress(words, keep.tolist())
    return b" ".join(words).decode("utf-8", "surrogatepass")
