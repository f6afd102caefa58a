"""The corpus operators applied to a folder of tables.

Every function takes the session and the folder that holds
``documents.parquet`` and its companions, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    dialogues,
    filtering,
    fingerprints,
    importance,
    mixing,
    nearest,
    packing,
    passages,
    personal,
    quality,
    secrets,
    simhash,
    webtext,
)
from tillbook.session import new_run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, of its edited text, and their likeness."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token pieces, packed into sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per rule, and all spans by start.

    Each run keeps a ledger of its own; a standing corpus passes the same
    ledger folder to ``secrets.scan`` every time.
    """
    docs = _table(spark, folder, "documents")
    ledger = new_run_folder(spark, "secret-ledger")
    secrets.scan(docs, ledger, "doc_id", "text")
    spans = secrets.written(F.col("_spans"))
    return (secrets.findings(docs, ledger, "doc_id", "text")
            .withColumn("_spans", secrets.ordered_spans())
            .select("doc_id", *[F.size(r.name).cast("long").alias(f"n_{r.name}") for r in secrets.RULES],
                    F.sha2(F.encode(spans, "UTF-8"), 256).alias("base_sha256"), spans.alias("spans")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))
    order = F.array(*[F.lit(k) for k in personal.KINDS])

    def joined(spans: Column) -> Column:
        by_kind = F.array_sort(F.transform(spans, lambda s: F.struct(
            F.array_position(order, s["kind"]).alias("order"), s["start"], s["end"], s["kind"])))
        return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("written", _of_kind(kind))).cast("long").alias(f"n_{kind}")
          for kind in personal.KINDS],
        F.sha2(F.encode(joined(F.col("written")), "UTF-8"), 256).alias("base_sha256"),
        joined(F.concat("written", "inferred")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", simhash.written())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of every document without the passages of earlier ones."""
    found = passages.repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"),
                        F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth embedding."""
    return nearest.top_k(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = _table(spark, folder, "documents")
    model = quality.fit(docs, quality.grades_of(_table(spark, folder, "labels")), top=2)
    return quality.grade(docs, model)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation written out for each of its participants."""
    return dialogues.perspectives(_table(spark, folder, "conversations"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark, and the tenth that is drawn."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order."""
    return filtering.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return webtext.extract(_table(spark, folder, "pages"))
