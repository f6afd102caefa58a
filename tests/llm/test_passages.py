import random
import re

from tillbook.llm.passages import repeated_passages


def reference(texts):
    """Kept words by looking up every run of 13 words in all earlier texts."""
    seen, kept = {}, []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 12):
            if seen.setdefault(tuple(words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        kept.append(" ".join(w for at, w in enumerate(words) if at not in gone))
    return kept


def made_up(count):
    """Texts of few different words that share passages of 5 to 60 words."""
    chance = random.Random(2)
    passages = [[f"p{chance.randrange(40)}" for _ in range(chance.randrange(5, 60))] for _ in range(12)]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(chance.randrange(1, 8)):
            words += chance.choice(passages) if chance.random() < 0.6 else [f"q{chance.randrange(9)}"] * 3
        texts.append(" ".join(words))
    return texts


def test_passages_of_earlier_documents_go(documents, odd_texts):
    texts = odd_texts + made_up(150) + odd_texts[-2:]
    want = reference(texts)
    for block_bytes in (1 << 30, 20_000):  # one block, many blocks
        rows = repeated_passages(documents(texts), block_bytes=block_bytes).collect()
        assert {r["doc_id"]: r["kept"] for r in rows} == {10 * i: k for i, k in enumerate(want)}
        for r in rows:
            ends = 0
            for f in sorted(r["factors"]):
                assert ends <= f["start"] < f["end"] <= r["n_words"] and f["reference"] < r["doc_id"]
                ends = f["end"]


def test_no_documents(documents):
    assert repeated_passages(documents([])).count() == 0
