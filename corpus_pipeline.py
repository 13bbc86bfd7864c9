"""From crawled documents to packed training sequences.

``STAGES`` run in order, each on what the one before kept: low-quality documents go,
near-duplicate classes keep one document, documents with benchmark passages go,
secrets are replaced by their kind, and the rest is packed into token sequences.
Every stage's result is written as Parquet and read again, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.decontamination import drop_leaked
from stridelake.llm.linear_grouping import pack_documents
from stridelake.llm.near_duplicates import keep_one_each
from stridelake.llm.quality_classifier import keep_good
from stridelake.llm.queries import table, tokenizer_file
from stridelake.llm.secret_scan import redact_secrets
from stridelake.sources.store import new_run_folder


def good_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Labels come from the ``labels`` table."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    return keep_one_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return drop_leaked(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced; ``n_chars`` follows the text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_only),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the result is the last stage's."""
    folder, docs = new_run_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
