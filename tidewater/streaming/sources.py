"""Streaming sources: Kafka topics, landed text files, and replays of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import SCHEMAS


def topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A Kafka topic as message rows: topic, kafka_partition, kafka_offset, arrival_ts, value.

    Needs the Spark Kafka connector on the classpath. Progress lives in the query checkpoint,
    so a restarted query resumes after the last committed offsets.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay stored table ``name`` from ``tables_dir`` as a stream, with its fixed schema.

    New files matching ``<name>*.parquet`` that land in the folder are picked up as they come.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir).select(*SCHEMAS[name].fieldNames())


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``path``, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Newline-delimited text landing in ``path``: ``value`` plus ``arrival_ts``, the time the
    micro-batch read it (processing time)."""
    lines = spark.readStream.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
    return lines.withColumn("arrival_ts", F.current_timestamp())


def edit_folder_stream(spark: SparkSession, path: str) -> DataFrame:
    """Edit events landed as JSON lines in ``path``, read with the fixed edit schema."""
    return spark.readStream.schema(SCHEMAS["edit_events"]).json(os.path.join(path, ""))
