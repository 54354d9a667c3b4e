"""Running sales totals per category: after every record, once per micro-batch, and as a final
snapshot with the grand total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formats import map_text
from ..operators.running import running_sum
from ..operators.windows import WINDOW_START_US, tumbling_window_start
from ..sources.tables import read_table


def running_total_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale with its category's running total in arrival (``seq``) order."""
    sales = read_table(spark, tables_dir, "category_amounts").select("seq", "category", "amount")
    return running_sum(sales, ["category"], "seq", "amount", "running_total")


def totals_per_batch(sales: DataFrame, trigger_ms: int) -> DataFrame:
    """Per micro-batch of ``trigger_ms`` of arrival time and each category that batch changed:
    the batch's amount and the category's running total at the end of the batch."""
    batches = tumbling_window_start(sales, "arrival_ts", trigger_ms)
    per_batch = batches.groupBy(WINDOW_START_US, "category").agg(F.sum(F.col("amount").cast("bigint")).alias("batch_amount"))
    totals = running_sum(per_batch, ["category"], WINDOW_START_US, "batch_amount", "running_total")
    return totals.select(
        F.timestamp_micros(WINDOW_START_US).alias("batch_start"),
        F.timestamp_micros(F.col(WINDOW_START_US) + F.lit(trigger_ms * 1000)).alias("batch_end"),
        "category",
        "batch_amount",
        "running_total",
    )


def running_total_per_batch(spark: SparkSession, tables_dir: str, trigger_ms: int = 1000) -> DataFrame:
    """Running totals emitted once per 1 s micro-batch of arrival, for the categories it changed.

    This is what an update-mode streaming aggregate emits with a 1 s trigger over the same
    arrivals; one row per (batch, changed category), so a busy category adds one row per batch.
    """
    sales = read_table(spark, tables_dir, "category_amounts").select("arrival_ts", "category", "amount")
    return totals_per_batch(sales, trigger_ms)


def category_totals(sales: DataFrame) -> DataFrame:
    """``category``, ``total``: 64-bit sum of amounts per exact category value."""
    return sales.groupBy("category").agg(F.sum(F.col("amount").cast("bigint")).alias("total"))


def category_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final total per category (null is one group) with the grand total in every row."""
    sales = read_table(spark, tables_dir, "category_amounts").select("category", "amount")
    grand = sales.select(F.sum(F.col("amount").cast("bigint"))).scalar()
    return category_totals(sales).select("category", "total", grand.alias("grand_total"))


def snapshot_of(totals: DataFrame) -> DataFrame:
    """One row: ``snapshot`` map of the non-null categories' totals, its text and the grand total.

    The map holds one entry per category, so it belongs to feeds with a modest number of
    categories; ``category_snapshot_rows`` is the row form for any number.
    """
    named = totals.where(F.col("category").isNotNull())
    snap = named.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "total")))).alias("snapshot"),
        F.sum("total").alias("grand_total"),
    )
    return snap.select(
        F.coalesce("snapshot", F.create_map().cast("map<string,bigint>")).alias("snapshot"),
        map_text(F.coalesce("snapshot", F.create_map().cast("map<string,bigint>"))).alias("snapshot_text"),
        F.coalesce("grand_total", F.lit(0).cast("bigint")).alias("grand_total"),
    )


def category_sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final snapshot of totals per category as a map, its ``{A=7, B=5}`` text and the grand total."""
    sales = read_table(spark, tables_dir, "category_amounts").select("category", "amount")
    return snapshot_of(category_totals(sales))


# Running total per category in seq order.
RUNNING_TOTAL_PER_RECORD_SQL = """
SELECT seq, category, amount,
       sum(amount::BIGINT) OVER (PARTITION BY category ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running_total
FROM category_amounts
"""

# Final totals per category with the grand total.
CATEGORY_SNAPSHOT_ROWS_SQL = """
SELECT category, sum(amount::BIGINT)::BIGINT AS total,
       (SELECT sum(amount::BIGINT) FROM category_amounts)::BIGINT AS grand_total
FROM category_amounts GROUP BY category
"""
