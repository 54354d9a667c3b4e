"""Record identity: keep one row per delivered record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Columns that identify one record of a message topic.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` with ``key`` and ``columns`` (default: all columns), for feeds that
    repeat a record only as an identical copy.

    Because copies agree in every column, removing identical rows of (key, columns) removes the
    copies, and only the columns a job needs are read and shuffled. That plans as a hash
    aggregate with a partial aggregate before the shuffle, so a record delivered many times is
    collapsed on the map side; ``dropDuplicates(key)`` would keep the first of each other column,
    which Spark can only plan as a sort-based aggregate.
    """
    key = list(key)
    if not key:
        raise ValueError("a record key is required")
    if columns is not None:
        df = df.select(*key, *[c for c in columns if c not in key])
    return df.distinct()


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's default parallelism when it has fewer partitions.

    Per-row work such as JSON decoding is CPU-bound; an input stored as a single large block
    would otherwise be decoded by one task. Inputs that already have enough partitions (any
    large, multi-file table) are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
