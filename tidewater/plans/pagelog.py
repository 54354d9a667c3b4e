"""Jobs over the page-view topic: decode JSON bodies with a fixed schema, set bad ones aside,
publish canonical JSON, and count views per province with and without an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.pagelog import encode_page_view, page_view_columns, with_decoded_page_view
from ..operators.lateness import DROPPED, count_per_event_window, label_late_records
from ..operators.records import MESSAGE_KEY, distinct_records, spread_for_cpu
from ..operators.running import running_sum
from ..sources.tables import read_table

MESSAGE_ARRIVAL_ORDER = ["arrival_ts", "kafka_partition", "kafka_offset"]
#: Identifies a record within the landed table of one topic.
LANDED_KEY = ["kafka_partition", "kafka_offset"]
PAGE_VIEW_COLUMNS = [
    "kafka_partition", "kafka_offset", "arrival_ts", "app_type", "page_name",
    "price", "province", "sex", "event_time_ms", "event_ts",
]
REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_ts", "value", "reason"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Attach the decoded struct ``decoded`` to every message (batch or stream)."""
    return with_decoded_page_view(messages, "value", "decoded")


def page_views(decoded: DataFrame) -> DataFrame:
    """The decodable messages as typed page views."""
    return decoded.where(F.col("decoded.reject_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "arrival_ts", *page_view_columns("decoded")
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The messages that cannot be decoded, unchanged, with the reason."""
    return decoded.where(F.col("decoded.reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "arrival_ts", "value", F.col("decoded.reject_reason").alias("reason")
    )


def distinct_page_views(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Each decodable record once, as a page view with ``columns`` (default all).

    Messages are decoded before repeated deliveries are removed: copies decode to identical
    rows, so deduplicating the narrow decoded rows gives the same result while the shuffle
    carries only the fields a job uses, not the message bodies.
    """
    columns = columns or [c for c in PAGE_VIEW_COLUMNS if c not in ("kafka_partition", "kafka_offset")]
    decoded = decode_messages(spread_for_cpu(read_table(spark, tables_dir, "page_log_msgs")))
    views = decoded.where(F.col("decoded.reject_reason").isNull()).select(
        "topic", "kafka_partition", "kafka_offset", "arrival_ts", *page_view_columns("decoded")
    )
    return distinct_records(views, MESSAGE_KEY, columns).drop("topic")


def page_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page views, one per distinct decodable message."""
    return distinct_page_views(spark, tables_dir).select(*PAGE_VIEW_COLUMNS)


def page_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: distinct messages that cannot be decoded, with a reason."""
    decoded = decode_messages(spread_for_cpu(read_table(spark, tables_dir, "page_log_msgs")))
    rejected = decoded.where(F.col("decoded.reject_reason").isNotNull()).select(
        *MESSAGE_KEY, "arrival_ts", "value", F.col("decoded.reject_reason").alias("reason")
    )
    return distinct_records(rejected, MESSAGE_KEY).select(*REJECT_COLUMNS)


def page_log_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page view re-encoded as canonical JSON, ready to publish without a message key."""
    views = distinct_page_views(spark, tables_dir, ["app_type", "page_name", "price", "province", "sex", "event_time_ms"])
    return views.select("kafka_partition", "kafka_offset", encode_page_view().alias("message"))


def label_page_view_lateness(
    views: DataFrame, bound_ms: int = 3000, window_ms: int = 10_000
) -> DataFrame:
    """Every page view with the watermark it met on arrival and its late status."""
    return label_late_records(
        views, MESSAGE_ARRIVAL_ORDER, "event_time_ms", bound_ms, window_ms
    )


def _labelled_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    views = distinct_page_views(spark, tables_dir, ["arrival_ts", "province", "event_time_ms"])
    return label_page_view_lateness(views)


def page_log_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page view labelled on_time, late_kept or dropped under a 3 s bound and 10 s windows."""
    labelled = _labelled_views(spark, tables_dir)
    return labelled.select("kafka_partition", "kafka_offset", "province", "event_time_ms", "watermark_ms", "status")


def province_window_count(spark: SparkSession, tables_dir: str, window_ms: int = 10_000) -> DataFrame:
    """Page views per province in 10 s event-time windows, late views dropped under a 3 s watermark."""
    return count_per_event_window(_labelled_views(spark, tables_dir), "province", "event_time_ms", window_ms, "views")


def province_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time views per province, however late, with the grand total in every row."""
    views = distinct_page_views(spark, tables_dir, ["province"])
    total = views.select(F.count(F.lit(1))).scalar()
    return views.groupBy("province").agg(F.count(F.lit(1)).alias("views")).select(
        "province", "views", total.alias("total_views")
    )


def province_views_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page view with its province's views so far, in arrival order and however late its event time."""
    views = distinct_page_views(spark, tables_dir, ["arrival_ts", "province"])
    counted = views.select(*LANDED_KEY, "province", F.struct(*MESSAGE_ARRIVAL_ORDER).alias("arrival"), F.lit(1).alias("view"))
    return running_sum(counted, ["province"], "arrival", "view", "views_so_far").select(*LANDED_KEY, "province", "views_so_far")


def province_count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province: all-time views, views the windowed count kept, and views lateness dropped."""
    labelled = _labelled_views(spark, tables_dir)
    counts = labelled.groupBy("province").agg(
        F.count(F.lit(1)).alias("all_time"), F.count_if(F.col("status") != F.lit(DROPPED)).alias("windowed")
    )
    return counts.withColumn("dropped", F.col("all_time") - F.col("windowed"))
