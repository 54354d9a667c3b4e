"""The corpus operators applied to stored tables, with the settings used in production.

Every function takes the session and the folder of the tables and returns a DataFrame. Tokenizer
files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import classifier, decontamination, line_dedup, main_text, packing, personal_data, quality, repeats, simhash, token_counts, warc
from tidewater.session import checkpoint_dir


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, and whether they exceed a 1024-token window."""
    return token_counts.count_tokens(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), limit=1024)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that a 200-byte string found elsewhere covers, and a digest of what is left."""
    cut = repeats.remove_repeats(_documents(spark, tables_dir), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the fewest edits between them."""
    return decontamination.leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge(_documents(spark, tables_dir))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to compressed WARC files, read every record back, and return what it holds."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid4().hex}"
    index = warc.write_archives(_pages(spark, tables_dir), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: strict finds counted by kind and digested, and all spans with those the judge adds."""
    found = personal_data.find_personal_data(_documents(spark, tables_dir))
    counts = [F.size(F.filter("strict", lambda s: s["nth"] == nth)).cast("long").alias(f"n_{kind}") for nth, kind in enumerate(personal_data.KINDS, 1)]
    every = F.array_sort(F.concat("strict", "added"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("strict")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the 2048-token training sequences, with a checksum of its ids."""
    pieces = packing.pack(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier line of any document, exactly or up to one word."""
    return line_dedup.dedup_lines(_documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(_pages(spark, tables_dir))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is good text, learned from the labelled ones that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = classifier.score_quality(_documents(spark, tables_dir), labels, "quality")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
