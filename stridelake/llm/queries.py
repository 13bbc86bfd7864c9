"""Each operator applied to a folder of tables (``documents``, ``labels``, ``benchmark``).

Tokenizers are read from the folder in the environment variable TOKENIZER_DIR
unless a path is given; it must hold the same files on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import (
    decontamination, linear_grouping, manifest, near_duplicates, personal_data, phrases, quality_classifier, quality_rules, secret_scan,
    sharding, token_counts, token_matrices, vector_duplicates,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and spans."""
    return secret_scan.secret_report(table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=40)


def tokens_per_document(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer or tokenizer_file(), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality_classifier.classify_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def training_matrices(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as packed token id matrices of 4096 columns."""
    return token_matrices.token_matrices(table(spark, folder, "documents"), tokenizer or tokenizer_file())


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into few sequences of 4096 tokens."""
    return linear_grouping.pack_documents(table(spark, folder, "documents"), tokenizer or tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_rules(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rejected_by",
    )


def row_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle leaf, roots and proof of every document; a change of ``n_chars`` in one of seven is found out."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1)
    proven = manifest.merkle_manifest(
        table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], group="lang", order="doc_id", tampered={"n_chars": changed}
    )
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return vector_duplicates.near_vectors(table(spark, folder, "embeddings"))


def phrase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest collocations of every language."""
    return phrases.collocations(table(spark, folder, "documents"))
