import os
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tillbook.llm import packing


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """What every stage returns over a small corpus."""
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        out.append(stage(spark, out[-1], folder).cache())
    return out


def test_stages_keep_the_columns_and_take_effect(stages):
    docs, good, different, clean, mixed, packed = stages
    for stage in stages[:-1]:
        assert stage.schema.names == docs.schema.names
    counts = [s.count() for s in stages]
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert clean.where("text LIKE '%<secret>%'").count() > 0
    assert clean.where("text RLIKE 'AKIA[A-Z0-9]{12}|[0-9a-f]{32}'").count() == 0
    assert mixed.select("doc_id").distinct().count() > 0
    assert packed.where("piece = 0").count() == counts[4]


def test_documents_without_an_id_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    last = docs.agg({"doc_id": "max"}).first()[0]
    docs = docs.selectExpr("IF(doc_id % 3 = 0, NULL, doc_id) AS doc_id", *docs.columns[1:])
    out = [docs]
    for _, stage in corpus_pipeline.STAGES[:4]:
        out.append(stage(spark, out[-1], folder).cache())
    _, good, _, clean, mixed = out
    assert good.where("doc_id IS NULL").count() == 0
    assert good.select("doc_id").distinct().count() == good.count()
    assert clean.where("text RLIKE 'AKIA[A-Z0-9]{12}|[0-9a-f]{32}'").count() == 0
    assert mixed.where(f"doc_id > {last}").count() > 0


def test_an_empty_corpus_passes_through(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_repeated_rows_count_once_and_sequences_can_be_rebuilt(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.where("doc_id % 2 = 0"))
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        out.append(stage(spark, out[-1], folder).cache())
    _, good, different, clean, mixed, packed = out
    assert good.select("doc_id").distinct().count() == good.count()
    assert different.select("text").distinct().count() == different.count() == clean.count()
    # Every row of the mix comes back from its pieces, and sequences have no gaps.
    rows, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"]
        rows[r["doc_id"], r["row"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    encode = packing._word_ids(packing.default_vocabulary()).encode
    want = sorted((r["doc_id"], encode(r["text"] or "") + bytes(4)) for r in mixed.collect())
    assert sorted((doc_id, b"".join(ids.tobytes() for _, ids in sorted(parts, key=lambda p: p[0])))
                  for (doc_id, _), parts in rows.items()) == want
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
