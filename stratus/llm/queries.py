"""Ready-made jobs: each reads a folder of tables and returns its operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bpe_codec import decode_ids, encode_texts
from stratus.llm.common import id_remainder, read_table
from stratus.llm.decontaminate import benchmark_leaks
from stratus.llm.embedding_dedup import similar_vectors
from stratus.llm.language_id import fit_languages, identify_languages
from stratus.llm.licenses import scan_licenses
from stratus.llm.line_dedup import without_repeats
from stratus.llm.lm_scoring import score_texts
from stratus.llm.minhash_dedup import near_duplicates
from stratus.llm.mixing import mix_sources
from stratus.llm.token_counts import default_vocabulary, token_counts
from stratus.llm.toxicity import fit_toxicity, score_toxicity
from stratus.llm.whitening import whiten


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, detections and labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs of 50 words or more."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_deleted")


def minhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of documents by two-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), default_vocabulary())


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance and outcome of drawing each document for the mix."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), id_remainder("doc_id", 4) == 2
    model = fit_toxicity(docs.filter(~held_out), read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents that are not held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), id_remainder("doc_id", 4) == 2
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under models of the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out))


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests that stored data can be checked against."""
    vocabulary = default_vocabulary()
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
