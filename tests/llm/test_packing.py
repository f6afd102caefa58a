import os
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillbook.llm import packing
from tillbook.llm.packing import _word_ids, default_vocabulary, pack_documents, plan

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths, capacity):
    """Number of sequences when pieces are placed one by one."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return len(rooms)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_over_counts_equals_best_fit_over_pieces(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    runs = plan(counts, 24)
    used = defaultdict(list)
    for length, count in counts.items():
        own = runs[runs[:, 0] == length]
        for rank in range(count):
            _, first, sequence, each, offset = own[own[:, 1] <= rank][-1]
            nth = rank - first
            used[int(sequence + nth // each)].append((int(offset + nth % each * length), length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 24
    assert len(used) == best_fit(lengths, 24)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=80) | st.text("aB'sΣ́ẛ\x1c\x85  <|endoftext|>", max_size=40)
                | st.sampled_from(["a<|startoftext|>b", "<|endoftext|> <|startoftext|>"]), max_size=5))
def test_ids_of_words_are_ids_of_the_text(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in _word_ids(VOCABULARY).texts(texts)] == want


def test_pieces_hold_whole_documents(documents, odd_texts):
    rows = pack_documents(documents(odd_texts), capacity=512, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    for i, text in enumerate(odd_texts):
        pieces = sorted(by_document[10 * i], key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == [512 * n for n in range(len(pieces))]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512


def test_no_documents_need_no_sequences(documents):
    assert pack_documents(documents([])).count() == 0


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(packing, "TOGETHER", 20)
    words = packing._WordIds(VOCABULARY)
    texts = ["Don't stop, ÉTÉ (no. 12)!\n" * 9, "a" * 90, "", "one\x1ctwo three " * 9, "Été, don't \t" * 9]
    assert words.texts(texts) == [words.encode(text) for text in texts]
