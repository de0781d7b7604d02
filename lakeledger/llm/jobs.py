"""Corpus jobs from a folder of tables to a result.

Each takes the session and a folder with ``documents.parquet`` and, where it
learns or compares, ``labels.parquet`` or ``benchmark.parquet``.  Labels of
every fifth document, by a checksum of its id, are left out of training, so
that results can be judged on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    language_profiles,
    line_dedup,
    neighbour_graph,
    ngram_join,
    quality_ranking,
    rule_outliers,
    sharding,
    surrogates,
    token_alignment,
    toxicity,
)
from lakeledger.llm.labelled import fold
from lakeledger.sources import fresh_folder, read_source

SHARDS = 24


def _training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "labels").filter(fold("doc_id", 5) != 0)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic, and whether its label was held out of training."""
    docs = read_source(spark, source_dir, "documents")
    model = toxicity.fit(docs, _training_labels(spark, source_dir))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document from 0 to 1, and whether its label was held out of training."""
    docs = read_source(spark, source_dir, "documents")
    model = quality_ranking.fit(docs, _training_labels(spark, source_dir))
    score = quality_ranking.quality("text", model).alias("score")
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.GOOD).cast("int"))


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's shard of near-equal bytes and its place there."""
    docs = read_source(spark, source_dir, "documents")
    return sharding.sharded(docs, SHARDS, fresh_folder(spark, "slot-map")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document; a third of the languages given are held out of training."""
    docs = read_source(spark, source_dir, "documents")
    profiles = language_profiles.fit(docs.filter(fold("doc_id", 3) != 1))
    found = language_profiles.language("text", profiles).alias("found")
    return docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether it is kept."""
    docs = read_source(spark, source_dir, "documents")
    forest = rule_outliers.fit(docs, _training_labels(spark, source_dir))
    return docs.select("doc_id", rule_outliers.judge("text", forest).alias("found")).select("doc_id", "found.*")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text they decode to."""
    docs = read_source(spark, source_dir, "documents")
    digest = byte_bpe.round_trip(spark, "text", byte_bpe.default_ranks()).alias("found")
    return docs.select("doc_id", digest).select("doc_id", "found.*")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontamination.benchmark_leaks(
        read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without lines that occur earlier."""
    docs = read_source(spark, source_dir, "documents")
    return line_dedup.without_repeated_lines(docs.select("doc_id", "text"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_join.similarity_groups(read_source(spark, source_dir, "documents"), words=3, percent=90)


def surrogate_texts(spark: SparkSession, source_dir: str, key: str = "corpus-release") -> DataFrame:
    """Documents with personal data replaced; set a secret ``key`` for data that leave the house."""
    return surrogates.with_surrogates(read_source(spark, source_dir, "documents").select("doc_id", "text"), key)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between embeddings of one label, and which one of each linked group stays."""
    return neighbour_graph.near_duplicates(read_source(spark, source_dir, "embeddings"), threshold=0.93)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source in every order."""
    return filter_audit.filter_interactions(
        read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    return token_alignment.aligned_tokens(read_source(spark, source_dir, "documents"), *token_alignment.default_files())
