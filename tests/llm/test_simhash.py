import random
import re

import numpy as np
import xxhash

from tillbook.llm.components import components
from tillbook.llm.simhash import Anchors, fingerprint, keep_first, links, near_duplicates, places


def reference(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(items, near):
    root = {i: i for i in items}
    for i in items:
        for j in items:
            if i < j and near(i, j) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_fingerprints(odd_texts):
    for text in [*odd_texts, "A b C d É"]:
        assert fingerprint(text or "") == reference(text)


def test_words_within_reach_share_an_anchor():
    # Every pair within two bits, wherever the bits lie, meets at an anchor.
    chance, anchors = random.Random(3), Anchors(2)
    for _ in range(200):
        one = chance.getrandbits(64)
        two = one ^ sum(1 << b for b in chance.sample(range(64), 2))
        rows, anchor = places(np.array([one, two], np.uint64), anchors, 2)
        assert set(anchor[rows == 0]) & set(anchor[rows == 1])
    assert 1 <= np.bincount(rows).max() < 200


def test_links_connect_what_is_near(spark):
    chance = random.Random(5)
    values = {chance.getrandbits(64) for _ in range(30)}
    for value in list(values)[:12]:
        for _ in range(12):  # chains and dense groups of near fingerprints
            value ^= 1 << chance.randrange(64)
            values.add(value)
    signed = [v - (v >> 63 << 64) for v in values]
    want = groups(signed, lambda i, j: ((i ^ j) & (1 << 64) - 1).bit_count() <= 2)
    found = links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    got = {r["node"]: r["component"] for r in components(found, "one", "two").collect()}
    assert {v: got.get(v, v) for v in signed} == want


def test_long_chains_become_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(500, 500), (901, 900), (900, 901)]
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(4), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_near_duplicates_of_odd_texts(documents, odd_texts):
    texts = odd_texts + ["copy " * 50, "copy " * 50]
    rows = near_duplicates(documents(texts)).collect()
    prints = {10 * i: reference(t) for i, t in enumerate(texts)}
    want = groups(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    docs = documents(texts)
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())
    assert near_duplicates(documents([])).count() == 0
