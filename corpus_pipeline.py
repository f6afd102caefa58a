"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it left, as Parquet in the
cluster's shared folder, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import mixing, packing, quality, secrets, simhash
from tillbook.llm.ids import with_unique_ids
from tillbook.session import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labels, expects to be good,
    all with an id of their own."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_selected(with_unique_ids(docs), quality.fit(docs, quality.grades_of(labels), top=2))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    ledger = new_run_folder(spark, "secret-ledger")
    secrets.scan(docs, ledger, "doc_id", "text")
    clean = secrets.redact(docs, secrets.findings(docs, ledger, "doc_id", "text"))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mixed(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and where it lies in the
    training sequences. ``row`` tells the copies of a document apart."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("pack", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
