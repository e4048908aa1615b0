"""Preparing a text corpus: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept. All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwatch.checkpoints import work_root
from boardwatch.llm import decontamination, language_id, line_dedup, piece_encoding, shingle_join
from boardwatch.llm.queries import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give documents without a lang the one predicted, and drop those without text or letters, and only these.

    The model learns from the labelled documents. Without any, all texts with
    letters are kept and their lang stays as it is.
    """
    model = spark.sparkContext.broadcast(language_id.fit_languages(docs))

    def make():
        def language(text: str) -> str | None:
            if model.value.members:
                return model.value.predict(text)[0]
            return language_id.UNKNOWN if language_id.features(text) is None else None
        return lambda ids, texts: {"found": [language(t) for t in texts]}

    known = language_id.map_texts(docs, make, "found string", keep_rows=True).where(~F.col("found").eqNullSafe(language_id.UNKNOWN))
    return known.select(F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that many documents share, except in one of them."""
    return line_dedup.drop_repeated_lines(docs).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    gone = shingle_join.near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("gone"))
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == F.col("gone"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    gone = decontamination.find_leaks(docs, items).select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"] == F.col("gone"), "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents that are left: doc_id and packed token ids."""
    return piece_encoding.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on documents; each result but the last is written to shared storage and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, tables_dir)
