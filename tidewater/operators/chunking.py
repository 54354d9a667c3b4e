"""Split a total order into contiguous, balanced chunks.

Order-dependent scans (running maxima, running sums) are computed in two levels: a scan inside
each chunk, and a carry from all earlier chunks. Chunks are Spark's range partitions of the whole
order, so they stay balanced whatever the arrival pattern: rows that share their leading value, such
as a burst at one arrival instant, are divided by the later order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, shuffle_partitions

CHUNK = "_chunk"
POSITION = "_position"


def default_chunks(df: DataFrame) -> int:
    """Four chunks per shuffle partition: enough to even out hash placement of whole chunks."""
    return max(1, 4 * shuffle_partitions(df.sparkSession))


def with_order_chunk(df: DataFrame, order_cols: str | Sequence[str], chunks: int | None = None, positions: bool = False) -> DataFrame:
    """Add ``_chunk``, at most ``chunks`` numbers that never fall along ``order_cols`` (nulls first).

    Rows alike in all order columns share a chunk. The rows are checkpointed with their chunk (an
    eager job), so that every branch of a plan sees the same one. With ``positions``, ``_position`` numbers
    the rows in their order, so that a later sort needs no other column.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(chunks or default_chunks(df), *order_cols)
    if positions:
        ranges = ranges.sortWithinPartitions(*order_cols).withColumn(POSITION, F.monotonically_increasing_id())
    return ranges.withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)
