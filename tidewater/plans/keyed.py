"""Sliding-window sums over the keyed feed: built in, through a user combiner, and through a
function that sees each window's rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.windows import WINDOW_START_US, apply_to_windows, pane_start_us, reduce_windows, sliding_sum
from ..sources.tables import read_table

SIZE_MS = 2500
SLIDE_MS = 500


def sliding_key_sum(spark: SparkSession, tables_dir: str, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Sum of values per key over 2.5 s windows sliding every 0.5 s of arrival time."""
    values = read_table(spark, tables_dir, "keyed_values")
    sums = sliding_sum(values, ["key"], "arrival_ts", "value", size_ms, slide_ms)
    return sums.select("window_start", "window_end", "key", "value_sum")


WINDOW_SUM_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.LongType()),
        T.StructField("value_sum", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)


def make_window_sum(size_ms: int):
    """A window function: per window and key, the sum of non-null ``value`` (null when every
    value is null) and the number of rows, vectorised over all windows in the frame it gets."""

    def window_sum(frame: pd.DataFrame) -> pd.DataFrame:
        grouped = frame.groupby([WINDOW_START_US, "key"], sort=False, dropna=False)["value"]
        out = pd.DataFrame(
            {"value_sum": grouped.sum(min_count=1).astype("Int64"), "rows": grouped.size().astype("int64")}
        ).reset_index()
        start = pd.to_datetime(out[WINDOW_START_US], unit="us", utc=True)
        return pd.DataFrame(
            {
                "window_start": start,
                "window_end": start + pd.Timedelta(milliseconds=size_ms),
                "key": out["key"],
                "value_sum": out["value_sum"],
                "rows": out["rows"],
            }
        )

    return window_sum


def window_apply_sum(spark: SparkSession, tables_dir: str, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Sliding-window sums and row counts per key from a function given all of a window's rows."""
    values = read_table(spark, tables_dir, "keyed_values").select("key", "value", "arrival_ts")
    # The function never sees a row's time, so the slide that holds it is all that has to be shuffled.
    panes = values.withColumn("arrival_ts", F.timestamp_micros(pane_start_us("arrival_ts", slide_ms)))
    return apply_to_windows(
        panes, ["key"], "arrival_ts", size_ms, slide_ms, make_window_sum(size_ms), WINDOW_SUM_SCHEMA, columns=["value"]
    )


def custom_window_reduce(spark: SparkSession, tables_dir: str, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Sliding-window values per key combined pairwise with a user combiner (64-bit addition)."""
    values = read_table(spark, tables_dir, "keyed_values").select(
        "key", F.col("value").cast("bigint").alias("value"), "arrival_ts"
    )
    reduced = reduce_windows(values, ["key"], "arrival_ts", "value", size_ms, slide_ms, lambda a, b: a + b, "value_sum")
    return reduced.select("window_start", "window_end", "key", "value_sum")


# Sliding sums: every row lies in the five 2.5 s windows starting at its 0.5 s pane and the four before.
SLIDING_KEY_SUM_SQL = """
WITH p AS (SELECT key, value, (epoch_us(arrival_ts) // 500000) * 500000 AS pane FROM keyed_values),
w AS (SELECT key, value, pane - o * 500000 AS s FROM p, (SELECT unnest(range(5)) AS o))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2500000) AS window_end, key, sum(value)::BIGINT AS value_sum
FROM w GROUP BY s, key
"""

# Sliding sums with the row count of each window.
WINDOW_SUM_AND_ROWS_SQL = """
WITH p AS (SELECT key, value, (epoch_us(arrival_ts) // 500000) * 500000 AS pane FROM keyed_values),
w AS (SELECT key, value, pane - o * 500000 AS s FROM p, (SELECT unnest(range(5)) AS o))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2500000) AS window_end, key,
       sum(value)::BIGINT AS value_sum, count(*)::BIGINT AS rows
FROM w GROUP BY s, key
"""
