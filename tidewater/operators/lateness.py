"""Late data under a bounded-disorder watermark, decided record by record.

Records are taken in arrival order. A record's watermark is the largest event time among all
earlier records minus the bound (null for the first record). With epoch-aligned tumbling
windows on event time, a record is

* ``dropped``   when its window's last millisecond is at or below the watermark (the window has
  already fired and is gone),
* ``late_kept`` when only its event time is at or below the watermark (its window is still open),
* ``on_time``   otherwise.

This is the deterministic form of what an event-time windowed stream does with out-of-order
input: a window closes once the watermark passes its end, and records for it are then ignored.

The running maximum is a prefix scan over the arrival order, computed without a global sort:
rows are cut into contiguous chunks (``operators.chunking``), each chunk scans its own rows in a
window partitioned by chunk and sorted by position, and the maxima of all earlier chunks come from
a per-chunk table whose size is bounded by the chunk count, which is broadcast back. The scan and
the per-chunk table read the same checkpointed rows instead of recomputing their (often costly)
lineage. Positions stand for the order columns, which are then only shuffled if the caller uses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timewin import millis_to_timestamp, shifted_ms, window_start_ms
from .chunking import CHUNK, POSITION, with_order_chunk

ON_TIME = "on_time"
LATE_KEPT = "late_kept"
DROPPED = "dropped"


def late_status(event_ms: Column, watermark_ms: Column, window_ms: int) -> Column:
    """Status of a record from its event time and the watermark it met."""
    window_last_ms = shifted_ms(window_start_ms(event_ms, window_ms), window_ms - 1)
    return (
        F.when(watermark_ms.isNotNull() & (window_last_ms <= watermark_ms), F.lit(DROPPED))
        .when(watermark_ms.isNotNull() & (event_ms <= watermark_ms), F.lit(LATE_KEPT))
        .otherwise(F.lit(ON_TIME))
    )


def label_late_records(
    records: DataFrame,
    order_cols: Sequence[str],
    event_col: str,
    bound_ms: int = 3000,
    window_ms: int = 10_000,
    chunks: int | None = None,
    newest_ms: int | None = None,
) -> DataFrame:
    """Add ``watermark_ms`` and ``status`` to every row of ``records``.

    ``records`` holds one row per record; ``order_cols`` give the arrival order and must be
    unique together; ``event_col`` is the event time in epoch ms. ``newest_ms`` is the largest event time
    among records that came before all of these, if any. The records are checkpointed in chunks of
    that order first (an eager job).
    """
    chunked = with_order_chunk(records, order_cols, chunks, positions=True)
    event = F.col(event_col)

    earlier_in_chunk = Window.partitionBy(CHUNK).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, -1)
    scanned = chunked.withColumn("_max_in_chunk", F.max(event).over(earlier_in_chunk))

    chunk_max = chunked.groupBy(CHUNK).agg(F.max(event).alias("_chunk_max"))
    earlier_chunks = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(CHUNK, F.max("_chunk_max").over(earlier_chunks).alias("_max_before_chunk"))

    before = F.lit(newest_ms).cast("bigint")
    watermark = shifted_ms(F.greatest(F.col("_max_before_chunk"), F.col("_max_in_chunk"), before), -bound_ms)
    return (
        scanned.join(F.broadcast(carry), CHUNK, "left")
        .withColumn("watermark_ms", watermark)
        .withColumn("status", late_status(event, F.col("watermark_ms"), window_ms))
        .drop(CHUNK, POSITION, "_max_in_chunk", "_max_before_chunk")
    )


def kept_records(labelled: DataFrame) -> DataFrame:
    """The records a windowed aggregate still counts (everything but ``dropped``)."""
    return labelled.where(F.col("status") != F.lit(DROPPED))


def count_per_event_window(labelled: DataFrame, key_col: str, event_col: str, window_ms: int, out_col: str) -> DataFrame:
    """What an event-time windowed count emits: per window and ``key_col``, the number of kept
    records (``window_start``, ``window_end``, key, ``out_col``)."""
    start = window_start_ms(event_col, window_ms)
    counts = kept_records(labelled).groupBy(start.alias("_start_ms"), key_col).agg(F.count(F.lit(1)).alias(out_col))
    return counts.select(
        millis_to_timestamp("_start_ms").alias("window_start"),
        millis_to_timestamp(shifted_ms("_start_ms", window_ms)).alias("window_end"),
        key_col,
        out_col,
    )
