"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each works on all documents that the stage
before has kept, and its result is written to the shared checkpoint folder and
read again. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, packing, quality, sanitise, simhash
from marquee.llm.corpus import has_own_ids, numbered, pinned, small
from marquee.llm.jobs import tokenizer_file
from marquee.llm.token_ids import Encoder
from marquee.plans.workspace import new_run_dir


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows whose ids ``dropped`` returns for them.

    Rows that share an id, or have none, are judged one by one.
    """
    own = has_own_ids(docs)
    rows = docs if own else numbered(docs)
    left = rows.join(small(pinned(dropped(rows).select("doc_id"))), "doc_id", "left_anti")
    return left.select(docs.columns) if own else left.select("doc.*")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs.drop("label").join(labels, "doc_id"))
    return docs.where(quality.quality_of(docs, model) >= 0.3)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one, the one with the largest id, of several documents with the same text."""
    return _without(docs, lambda rows: exact_dedup.exact_duplicates(rows).where("not kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    return _without(docs, lambda rows: simhash.near_duplicates(rows, shingle=3, limit=2).where("doc_id <> component_id"))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return sanitise.sanitised(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack(docs, Encoder(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("SimHash near-dedup", distinct_documents),
    ("PII", private_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
