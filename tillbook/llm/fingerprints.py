"""Document fingerprints from prefix polynomial hashes.

``PrefixHashes`` keeps, for every position of a text, the polynomial hash of
everything before it.  Differences of two entries give the hash of any span,
so spans compare in constant time and the longest common extension of two
positions is found by binary search.  A fingerprint is the hash of the whole
text followed by the smallest span hashes, which makes the likeness of two
texts readable from their fingerprints alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.neighbours import map_with_next

#: Modulus of all hashes (a Mersenne prime) and the two bases. Two residues
#: together make accidental equality of different spans about 1 in 2**62.
PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)
#: Code points per span in the sketch, and how many span hashes it keeps.
SPAN = 16
SKETCH = 64


def _mod(x: np.ndarray) -> np.ndarray:
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x == PRIME, 0, x)


class _Powers:
    """Powers of a base, extended by doubling when a longer text comes."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), PRIME))
            self.values = np.concatenate([self.values, _mod(self.values * step)])
        return self.values[:n]


_POWERS = [_Powers(b) for b in BASES]
_INVERSES = [_Powers(pow(b, -1, PRIME)) for b in BASES]


class PrefixHashes:
    """Hashes of all prefixes of one text (code points)."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        self.length = len(codes)
        terms = codes.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for powers in _POWERS:
            sums = np.zeros(self.length + 1, dtype=np.uint64)
            np.cumsum(_mod(terms * powers.upto(self.length)), out=sums[1:])
            self.sums.append(_mod(sums))

    def span(self, start: int, end: int) -> tuple[int, int]:
        """Hash of the code points ``start`` to ``end`` (exclusive)."""
        return tuple((int(s[end]) - int(s[start])) * int(i.upto(start + 1)[start]) % PRIME
                     for s, i in zip(self.sums, _INVERSES, strict=True))

    def spans(self, width: int) -> np.ndarray:
        """First residue of the hash of every span of ``width`` code points."""
        sums, count = self.sums[0], self.length - width + 1
        return _mod(_mod(sums[width:] + np.uint64(PRIME) - sums[:count])
                    * _INVERSES[0].upto(count))

    def common_extension(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """Code points that both texts share from the two positions on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Whole-text hash (16 hex digits), then up to ``SKETCH`` smallest
        different span hashes (8 digits each)."""
        whole = "".join(f"{int(s[-1]):08x}" for s in self.sums)
        if not self.length:
            return whole
        hashes = self.spans(min(SPAN, self.length))
        # Few values lie below the limit, so the usual text needs no full sort.
        least = np.unique(hashes[hashes < PRIME * 3 * SKETCH // len(hashes)])
        if len(least) < SKETCH:
            least = np.unique(hashes)
        return whole + least[:SKETCH].astype(">u4").tobytes().hex()


def likeness(one: str, two: str) -> float:
    """Share of spans that two fingerprinted texts have in common, 0 to 1:
    twice the shared spans over all spans of both, estimated from the smallest
    span hashes. 1 for equal texts, also for two empty ones."""
    if one == two:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), dtype=">u4") for x in (one, two))
    if not len(a) or not len(b):
        return 0.0
    values, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    jaccard = float(np.mean(counts[:SKETCH] == 2))
    return 2 * jaccard / (1 + jaccard)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness.

    One row per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, common_edited, common_next``.
    The edited text replaces the last half by the start of the next document
    in key order (after the last comes the first). ``near_*`` is the likeness
    to the edited text and to the next document, ``common_*`` the number of
    code points shared from the start. NULL texts count as empty; a single
    document is its own successor; an empty table gives an empty result.
    """
    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        previous = None
        for doc_id, content, last in rows:
            content = content or ""
            hashes = PrefixHashes(content)
            now = (doc_id, content, hashes, hashes.fingerprint())
            if previous:
                own_id, own, own_hashes, own_print = previous
                changed = edited(own, content)
                changed_hashes = PrefixHashes(changed)
                changed_print = changed_hashes.fingerprint()
                yield (own_id, len(own),
                       hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                       own_print, changed_print, likeness(own_print, changed_print),
                       likeness(own_print, now[3]), own_hashes.common_extension(changed_hashes),
                       own_hashes.common_extension(hashes))
            previous = None if last else now

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    return map_with_next(rows, "doc_id", "text", compare,
                         "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double, "
                         "common_edited long, common_next long")
