"""Best-fit packing of token sequences, planned on the length histogram.

How sequences fill up depends only on how many pieces of each length there
are.  So the plan is made from the histogram, which has at most ``capacity``
rows however large the corpus is, and every piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.batches import slices, with_text_columns
from tillbook.session import cut_lineage

#: Id that closes every document.
END = 0
#: Runs of letters, numbers and marks whose ids a worker remembers (about 100 MB at most).
REMEMBERED = 500_000
#: Characters of text whose words are looked up together.
TOGETHER = 2 << 20
#: Separators that ``str.split`` takes as white space but the vocabulary's
#: own rules take as characters.
_INFORMATION_SEPARATORS = "\x1c\x1d\x1e\x1f"
_BLANK = re.compile("[ \\t\\n]")
#: Splitting rules that take each run of letters alone, whatever stands around it.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A run of letters, and the punctuation that may end it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class _WordIds:
    """Ids of a word as little-endian 32-bit numbers, encoded on first use.

    The vocabulary drops white space before it merges characters, so a text's
    ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A special token between words keeps them apart in one call for many.
        marks = self.tokenizer.get_added_tokens_decoder().items()
        self.mark, self.mark_text = next(
            ((i, t.content) for i, t in marks if t.special and not (t.lstrip or t.rstrip or t.single_word)),
            (None, None))
        self.known = {"": b""}
        self.letters, self.closes = self._for_letters()

    def _for_letters(self) -> tuple[Tokenizer | None, np.ndarray | None]:
        """The vocabulary without its rules, for runs of small letters between
        blanks, and which ids end a run; nothing where its rules may cut them."""
        rules = json.loads(self.tokenizer.to_str())
        suffix = rules["model"].get("end_of_word_suffix")
        lower = any(n["type"] == "Lowercase" for n in (rules["normalizer"] or {}).get("normalizers", []))
        splits = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        if not (suffix and lower and [s["type"] for s in splits] == ["Split", "ByteLevel"]
                and splits[0]["pattern"] == {"Regex": _LETTER_RUNS}):
            return None, None
        rules |= {"added_tokens": [], "normalizer": None,
                  "pre_tokenizer": {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, splits[1]]}}
        vocabulary = rules["model"]["vocab"]
        closes = np.zeros(max(vocabulary.values()) + 1, bool)
        closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return Tokenizer.from_str(json.dumps(rules)), closes

    def encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of each of ``runs`` of small letters."""
        if not runs:
            return []
        ids = np.array(self.letters.encode_batch_fast([" ".join(runs)], add_special_tokens=False)[0].ids, "<u4")
        packed, ends = ids.tobytes(), (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def encode_marked(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, by all rules of the vocabulary."""
        if not words:
            return []
        if self.mark is not None:
            line = self.mark_text.join(words)
            ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark)
            # A word may hold the mark itself.
            if len(ends) == len(words) - 1:
                packed, ends = ids.tobytes(), (4 * ends).tolist()
                return [packed[a:b] for a, b in zip([0, *[e + 4 for e in ends]], [*ends, len(packed)], strict=True)]
        return [self.encode(word) for word in words]

    def texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each of ``texts``, a bounded stretch of text at a time."""
        parts = [list(_parts(text)) for text in texts]
        flat = list(chain.from_iterable(parts))
        encoded = chain.from_iterable(self.together(flat[part]) for part in slices([len(t) for t in flat], TOGETHER))
        return [b"".join(islice(encoded, len(p))) for p in parts]

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``. What is remembered are runs of letters and
        what follows them, as the same run comes in capitals or before a comma too."""
        known = self.known
        ids = list(map(known.get, words))
        runs, rest, cut = set(), set(), []
        for i, found in enumerate(ids):
            if found is None:
                plain = self.letters and _PLAIN.fullmatch(words[i])
                run, tail = (plain[1].lower(), plain[2]) if plain else (words[i], "")
                (runs if plain else rest).add(run)
                rest.add(tail)
                cut.append((i, run, tail))
        new = [list(rest.difference(known)), list(runs.difference(known))]
        room = max(0, REMEMBERED - len(known))
        known.update(zip(new[0], self.encode_marked(new[0]), strict=True))
        known.update(zip(new[1], self.encode_runs(new[1]), strict=True))
        for i, run, tail in cut:
            ids[i] = known[run] + known[tail]
        for word in [*new[0], *new[1]][room:]:
            del known[word]
        return ids

    def together(self, texts: list[str]) -> list[bytes]:
        """The ids of each of ``texts``: every different word is looked up once,
        then its ids are copied to wherever it stands."""
        odd = {i for i, text in enumerate(texts) if any(c in text for c in _INFORMATION_SEPARATORS)}
        words = pc.utf8_split_whitespace(pa.array(["" if i in odd else t for i, t in enumerate(texts)], pa.string()))
        coded = words.values.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self.word_ids(different)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        places = coded.indices.to_numpy()
        each = lengths[places]
        ends = np.cumsum(each)
        source = np.repeat((np.cumsum(lengths) - lengths)[places] - ends + each, each)
        source += np.arange(len(source))
        copied = np.frombuffer(b"".join(ids), "<u4")[source]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy()].tolist()
        return [self.encode(text) if i in odd else copied[bounds[i]:bounds[i + 1]].tobytes()
                for i, text in enumerate(texts)]


def _parts(text: str) -> Iterator[str]:
    """``text``, cut at white space into stretches of about ``TOGETHER`` characters."""
    start = 0
    while len(text) - start > TOGETHER and (blank := _BLANK.search(text, start + TOGETHER)):
        yield text[start:blank.start()]
        start = blank.start()
    yield text[start:]


_LOADED: dict[str, _WordIds] = {}


def _word_ids(path: str) -> _WordIds:
    if path not in _LOADED:
        _LOADED[path] = _WordIds(path)
    return _LOADED[path]


def default_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048,
                 key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's ids, closed by ``END`` and cut where they exceed
    ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and with ``keep_ids``
    also ``ids`` (little-endian 32-bit numbers) and ``row``, a number that tells the
    rows of ``docs`` apart where ids do not. ``vocabulary`` is the path of
    a tokenizer file that every executor has; its rules must drop white
    space. A NULL or empty text is the closing id alone.
    """
    piece = "struct<piece:int,start:long,length:long,ids_crc32:long" + (",ids:binary>" if keep_ids else ">")
    width = 4 * capacity

    def cut(texts: list[str]) -> list[list]:
        words = _word_ids(vocabulary)
        rows = []
        for content in words.texts(texts):
            ids = content + END.to_bytes(4, "little")
            parts = [ids[at:at + width] for at in range(0, len(ids), width)]
            rows.append([(i, i * capacity, len(part) // 4, zlib.crc32(part), part)[:5 if keep_ids else 4]
                         for i, part in enumerate(parts)])
        return [rows]

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       *[F.monotonically_increasing_id().alias("row")] * keep_ids)
    cut_up = with_text_columns(rows, "text", cut, f"pieces array<{piece}>")
    return cut_up.select("doc_id", *["row"] * keep_ids, F.inline("pieces"))


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Longest first, a piece goes to the open sequence with the least room that
    still holds it. All pieces of one length that meet equally full sequences
    are placed at once. Returns rows ``(length, first_rank, first_sequence,
    per_sequence, offset)``: from ``first_rank`` on, each sequence from
    ``first_sequence`` on takes ``per_sequence`` pieces starting at ``offset``.
    """
    open_by_room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((r for r in range(length, capacity) if open_by_room[r]), capacity)
            each = room // length
            if room == capacity:
                first, held = sequences, -(-left // each)
                sequences += held
            else:
                first, held = open_by_room[room].pop()
            used = min(held, -(-left // each))
            placed = min(left, used * each)
            runs.append((length, rank, first, each, capacity - room))
            if used < held:
                open_by_room[room].append((first + used, held - used))
            short = used * each - placed
            full = used - (short > 0)
            if full:
                open_by_room[room - each * length].append((first, full))
            if short:
                open_by_room[room - (each - short) * length].append((first + full, 1))
            rank, left = rank + placed, left - placed
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (with ``doc_id, piece, length``) and the ``sequence_id`` and
    ``offset`` where each lies; sequences are filled from 0 without gaps.

    The result does not depend on how the rows are partitioned. ``length``
    must lie between 1 and ``capacity``. A document may come several times;
    every copy gets places of its own.
    """
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan(counts, capacity)
    # One sortable number for length and rank finds the run of a piece.
    keys = (runs[:, 0] << 44) + runs[:, 1]
    order = np.argsort(keys)
    runs, keys = runs[order], keys[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        run = runs[np.searchsorted(keys, (lengths << 44) + ranks, side="right") - 1]
        nth = ranks - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * lengths})

    # Ranks within a length: ranks within its slices, plus the slices before.
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy("length", "_slice").count()
               .select("length", "_slice",
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    return (sliced.withColumn("_rank", F.row_number().over(within) - 1)
            .join(offsets, ["length", "_slice"])
            .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """All documents as token pieces with their places in packed sequences."""
    pieces = token_pieces(docs, vocabulary or default_vocabulary(), capacity, keep_ids=keep_ids)
    if not keep_ids:
        return pack(pieces, capacity)
    # Places are found without the ids, which then need no sorting.
    pieces = cut_lineage(pieces)
    places = pack(pieces.select("doc_id", "row", "piece", "length"), capacity)
    return pieces.join(places.select("row", "piece", "sequence_id", "offset").hint("shuffle_hash"),
                       ["row", "piece"]).select(*pieces.columns, "sequence_id", "offset")
