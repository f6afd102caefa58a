import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.fingerprints import PrefixHashes, edited, fingerprint_documents, likeness


@settings(max_examples=60, deadline=None)
@given(st.text("ab\U0001f600", max_size=60), st.text("ab\U0001f600", max_size=60), st.data())
def test_spans_and_common_extensions_match_the_text(one, two, data):
    a, b = PrefixHashes(one), PrefixHashes(two)
    i = data.draw(st.integers(0, len(one)))
    j = data.draw(st.integers(0, len(two)))
    n = data.draw(st.integers(0, min(len(one) - i, len(two) - j)))
    assert (a.span(i, i + n) == b.span(j, j + n)) == (one[i:i + n] == two[j:j + n])
    shared = 0
    while i + shared < len(one) and j + shared < len(two) and one[i + shared] == two[j + shared]:
        shared += 1
    assert a.common_extension(b, i, j) == shared


def test_likeness_follows_shared_text():
    one = " ".join(f"left{i}" for i in range(400))
    two = " ".join(f"right{i}" for i in range(400))
    prints = [PrefixHashes(t).fingerprint() for t in (one, one, two, one[:len(one) // 2] + two[:len(one) // 2])]
    assert likeness(prints[0], prints[1]) == 1
    assert likeness(prints[0], prints[2]) < 0.1
    assert 0.3 < likeness(prints[0], prints[3]) < 0.7


@pytest.mark.parametrize("count", [0, 1, 2, 9])
def test_every_document_meets_its_successor(documents, odd_texts, count):
    texts = odd_texts[:count]
    rows = {r["doc_id"]: r for r in fingerprint_documents(documents(texts)).collect()}
    assert sorted(rows) == [10 * i for i in range(count)]
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % count] or ""
        changed = edited(text, after)
        assert len(changed) == len(text) - len(text) // 2 + min(len(text) // 2, len(after))
        row = rows[10 * i]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert row["fingerprint"] == PrefixHashes(text).fingerprint()
        assert row["edited_fingerprint"] == PrefixHashes(changed).fingerprint()
        assert row["near_next"] == likeness(row["fingerprint"], PrefixHashes(after).fingerprint())
