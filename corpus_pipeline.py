"""From raw documents to packed training sequences, in five stages.

``python corpus_pipeline.py TABLES_DIR OUTPUT_DIR`` runs all stages over ``TABLES_DIR/documents.parquet``
and writes the sequences' pieces. Every stage works on what the one before it kept, stored as Parquet
in the shared checkpoint folder, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os
import sys
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, line_dedup, packing, quality, simhash, unused
from tidewater.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far from the others of their language and source."""
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines seen in earlier documents; whole copies go, and so do documents of which only scraps are left.

    Scraps are lines too short to compare that are together shorter than what was cut. Short lines that make up
    most of a document stay, as they are its own text.
    """
    before = unused(docs, "_before")
    cut = line_dedup.dedup_lines(docs.withColumn(before, F.char_length("text")), drop_copies=True)
    own = F.exists(F.split("text", "\n"), lambda line: line_dedup.is_comparable(line)) | (2 * F.char_length("text") > F.col(before))
    cut = cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]") & own)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=3, distance=2)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens: one row per piece, with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, capacity=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of the packed sequences."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
