"""Epoch-aligned time windows as plain integer arithmetic on microseconds or milliseconds.

Windows are half-open ``[start, start + size)``. Starts are multiples of the size (tumbling) or
of the slide (sliding) counted from the epoch; ``pmod`` keeps times before 1970 aligned too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value: Column | str, step: int) -> Column:
    """Largest multiple of ``step`` not above ``value`` (integers)."""
    value = _col(value)
    return value - F.pmod(value, F.lit(step))


def window_start_us(ts: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding timestamp ``ts``, in epoch microseconds."""
    return floor_to(F.unix_micros(_col(ts)), size_ms * MICROS_PER_MS)


def window_bounds(start_us: Column | str, size_ms: int) -> tuple[Column, Column]:
    """``(window_start, window_end)`` timestamps from a start in epoch microseconds."""
    start_us = _col(start_us)
    return (
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(size_ms * MICROS_PER_MS)).alias("window_end"),
    )


MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1


def shifted_ms(value: Column | str, by: Column | int) -> Column:
    """``value + by`` in 64 bits, held at the smallest or largest value instead of overflowing."""
    value, by = _col(value), by if isinstance(by, Column) else F.lit(by).cast("bigint")
    limit = F.when(by < 0, F.lit(MIN_LONG)).otherwise(F.lit(MAX_LONG))
    return F.coalesce(F.try_add(value.cast("bigint"), by), F.when(value.isNotNull(), limit))


def window_start_ms(event_ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding epoch-millisecond ``event_ms``."""
    event_ms = _col(event_ms)
    return shifted_ms(event_ms, -F.pmod(event_ms, F.lit(size_ms).cast("bigint")))


# Largest absolute epoch-millisecond value that still fits a microsecond timestamp.
MAX_TIMESTAMP_MS = 9_223_372_036_854_775


def millis_to_timestamp(event_ms: Column | str) -> Column:
    """The instant ``event_ms`` (epoch milliseconds); null when it is outside the timestamp range."""
    event_ms = _col(event_ms)
    return F.when(event_ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(event_ms))


def sliding_offsets(size_ms: int, slide_ms: int) -> list[int]:
    """Offsets, in ms, from a slide-aligned pane start back to the starts of the windows holding it."""
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    return [k * slide_ms for k in range(size_ms // slide_ms)]
