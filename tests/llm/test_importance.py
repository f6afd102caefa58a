import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tillbook.llm import importance, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    """Every run of words, written out and hashed on its own."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)]


def test_hashes_from_prefixes(odd_texts):
    texts = [t or "" for t in odd_texts] + ["ÀB-c3 x\x7fy", "a" * 70_000 + " b " + "c" * 300]
    for longest in (1, 3):
        _, row, hashes = importance.run_hashes(texts, longest)
        for i, text in enumerate(texts):
            assert Counter(hashes[row == i].tolist()) == Counter(runs(text, longest))


def plain(docs, target):
    """The same scores and ranks from whole lists."""
    size = 10_000
    counts = [Counter(h % size for _, t in rows for h in runs(t, 1)) for rows in (docs, target)]
    more = [sum(c.values()) + size for c in counts]
    gain = [math.floor(1000 * math.log((counts[1][b] + 1) * more[0] / ((counts[0][b] + 1) * more[1])))
            for b in range(size)]
    out = []
    for doc_id, text in docs:
        found = [gain[h % size] for h in runs(text, 1)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:10 * len(able) // 100]):
        row[4] = rank + 1
    return sorted(map(tuple, out), key=str)


def test_importance_sample(spark, folder_of, odd_texts):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choice(words[:50] if i % 7 else words[50:], rng.integers(1, 60))) for i in range(400)]
    docs = [(2**60 + i, t) for i, t in enumerate([*texts, *odd_texts])] + [(None, texts[0]), (2**60, texts[0])]
    target = [(i, " ".join(words[60:120])) for i in range(5)] + [(9, None)]
    schema = "{} long, text string, weight string, row string"
    folder = folder_of(documents=spark.createDataFrame([(*d, "x", "x") for d in docs], schema.format("doc_id")),
                       benchmark=spark.createDataFrame([(*t, "x", "x") for t in target], schema.format("item_id")))
    found = queries.importance_sample(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, target)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0
