"""How far arrival trails event time in each timed feed: the input for choosing a watermark
bound. A bound below the high percentiles drops or delays that share of records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timewin import MAX_LONG
from .edits import distinct_edits
from .pagelog import distinct_page_views
from .ticks import distinct_ticks

PERCENTILES = [0.5, 0.9, 0.99]
ACCURACY = 10_000


def delay_profile(records: DataFrame, feed: str, event_ms: Column, bound_ms: int = 3000) -> DataFrame:
    """One row: ``feed``, ``records``, approximate ``delay_p50_ms``/``p90``/``p99``, exact
    ``delay_max_ms`` and ``beyond_bound`` (records arriving more than ``bound_ms`` after their
    event time)."""
    # A time near the smallest 64-bit value is further back than a delay can say.
    delay = F.coalesce(F.try_subtract(F.unix_millis("arrival_ts"), event_ms), F.when(event_ms < 0, F.lit(MAX_LONG))).alias("delay_ms")
    delays = records.select(delay)
    quantiles = F.percentile_approx("delay_ms", PERCENTILES, ACCURACY)
    summary = delays.agg(
        F.count(F.lit(1)).alias("records"),
        quantiles.alias("_q"),
        F.max("delay_ms").alias("delay_max_ms"),
        F.count_if(F.col("delay_ms") > F.lit(bound_ms)).alias("beyond_bound"),
    )
    return summary.select(
        F.lit(feed).alias("feed"),
        "records",
        F.col("_q")[0].alias("delay_p50_ms"),
        F.col("_q")[1].alias("delay_p90_ms"),
        F.col("_q")[2].alias("delay_p99_ms"),
        "delay_max_ms",
        "beyond_bound",
    )


def arrival_delay_profile(spark: SparkSession, tables_dir: str, bound_ms: int = 3000) -> DataFrame:
    """Arrival delay percentiles per feed (page views, edits, ticks) and how many records
    arrive beyond the watermark bound."""
    profiles = [
        delay_profile(distinct_page_views(spark, tables_dir, ["arrival_ts", "event_time_ms"]), "page_views", F.col("event_time_ms"), bound_ms),
        delay_profile(distinct_edits(spark, tables_dir, ["arrival_ts", "ts_ms"]), "edits", F.col("ts_ms"), bound_ms),
        delay_profile(distinct_ticks(spark, tables_dir), "ticks", F.col("ts_ms"), bound_ms),
    ]
    return reduce(DataFrame.unionByName, profiles)
