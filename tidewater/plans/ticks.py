"""Jobs over ``key,millis`` tick messages: parse them, set bad lines aside, trace the watermark,
and count ticks per key in event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ticks import parse_tick
from ..functions.timewin import millis_to_timestamp
from ..operators.lateness import count_per_event_window, label_late_records
from ..operators.records import MESSAGE_KEY, distinct_records, spread_for_cpu
from ..sources.tables import read_table
from .pagelog import MESSAGE_ARRIVAL_ORDER


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Attach the parsed struct ``parsed`` (key, ts_ms, reject_reason) to every message."""
    return messages.withColumn("parsed", parse_tick("value"))


def valid_ticks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("parsed.reject_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "arrival_ts", F.col("parsed.key").alias("key"), F.col("parsed.ts_ms").alias("ts_ms")
    )


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ticks(spread_for_cpu(read_table(spark, tables_dir, "tick_msgs")))


def tick_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tick messages that cannot be parsed, unchanged, with the reason."""
    rejected = _parsed(spark, tables_dir).where(F.col("parsed.reject_reason").isNotNull()).select(
        *MESSAGE_KEY, "arrival_ts", "value", F.col("parsed.reject_reason").alias("reason")
    )
    return distinct_records(rejected, MESSAGE_KEY).select("kafka_partition", "kafka_offset", "arrival_ts", "value", "reason")


def distinct_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed tick once (parsed before deduplication, so only key and time are shuffled)."""
    parsed = _parsed(spark, tables_dir).where(F.col("parsed.reject_reason").isNull()).select(
        *MESSAGE_KEY, "arrival_ts", F.col("parsed.key").alias("key"), F.col("parsed.ts_ms").alias("ts_ms")
    )
    return distinct_records(parsed, MESSAGE_KEY).drop("topic")


def _labelled_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_late_records(distinct_ticks(spark, tables_dir), MESSAGE_ARRIVAL_ORDER, "ts_ms")


def watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed tick with its event instant, the watermark it met and its late status."""
    labelled = _labelled_ticks(spark, tables_dir)
    return labelled.select(
        "kafka_partition", "kafka_offset", "key", "ts_ms", millis_to_timestamp("ts_ms").alias("event_ts"),
        "watermark_ms", "status",
    )


def tick_window_count(spark: SparkSession, tables_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Parsed ticks per key in 10 s event-time windows, dropped ticks left out."""
    return count_per_event_window(_labelled_ticks(spark, tables_dir), "key", "ts_ms", window_ms, "records")


# Parsed ticks with watermark and status, in SQL.
TICK_TRACE_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_ts, value FROM tick_msgs),
p AS (SELECT kafka_partition, kafka_offset, arrival_ts, split_part(value, ',', 1) AS key,
             CASE WHEN regexp_full_match(split_part(value, ',', 2), '[+-]?[0-9]+') AND len(string_split(value, ',')) >= 2
                  THEN TRY_CAST(split_part(value, ',', 2) AS BIGINT) END AS ts_ms
      FROM d WHERE value IS NOT NULL),
v AS (SELECT * FROM p WHERE ts_ms IS NOT NULL),
m AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ts, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms FROM v)
SELECT kafka_partition, kafka_offset, key, ts_ms, make_timestamp(ts_ms * 1000) AS event_ts, watermark_ms,
       CASE WHEN watermark_ms IS NOT NULL AND (ts_ms - ((ts_ms % 10000) + 10000) % 10000) + 9999 <= watermark_ms THEN 'dropped'
            WHEN watermark_ms IS NOT NULL AND ts_ms <= watermark_ms THEN 'late_kept'
            ELSE 'on_time' END AS status
FROM m
"""

# Ticks per key and 10 s event window, dropped ones left out.
TICK_WINDOW_COUNT_SQL = f"""
WITH t AS ({TICK_TRACE_SQL}),
k AS (SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS s, key FROM t WHERE status <> 'dropped')
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end, key,
       count(*)::BIGINT AS records
FROM k GROUP BY s, key
"""
