"""The operators applied to the landed text tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.llm import (collocations, decontamination, filter_audit, language_id, licences, line_dedup, minhash, nearest_vectors,
                            ngram_scoring, piece_encoding, secret_scan, shingle_join, token_counts)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    return piece_encoding.encode_and_decode(_documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return decontamination.find_leaks(_documents(spark, tables_dir), items)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by the n-grams of all others."""
    return ngram_scoring.score_documents(_documents(spark, tables_dir))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_secrets(_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document."""
    return token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and wording in every document."""
    return licences.scan_licences(_documents(spark, tables_dir))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that others keep: line counts and the digest of what is left."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, tables_dir))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("row.text", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the others are marked as held out."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    return (language_id.identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return shingle_join.near_duplicates(_documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.find_collocations(_documents(spark, tables_dir))


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by MinHash, and the one of each group to keep."""
    return minhash.near_duplicates(_documents(spark, tables_dir))


def filter_order_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes, in every order, per language."""
    return filter_audit.audit_filters(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
