"""The jobs as Structured Streaming queries.

Each builder takes a streaming DataFrame (from ``streaming.sources``) and returns either the
streaming result, for the caller to ``writeStream`` with its own sink and checkpoint, or a
started query when the job's sink is part of its definition. Windows use ``F.window`` with
watermarks, so append mode emits each window once it has closed and state is purged behind the
watermark. Where Spark's micro-batch watermark differs from the record-by-record rule of the
batch jobs (``operators.lateness``), the batch job is the exact definition and the stream is the
incremental form: a window closes once the largest event time seen in earlier micro-batches
passes its end plus the bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions.formats import pair_text
from ..functions.timewin import MICROS_PER_MS, millis_to_timestamp, window_start_us
from ..functions.tokenize import space_split
from ..operators.records import MESSAGE_KEY, distinct_records
from ..plans.edits import EDIT_KEY, label_edit_lateness, land_edits, net_bytes_per_user, top_pages
from ..plans.pagelog import LANDED_KEY, decode_messages, page_views, rejected_messages
from ..plans.relational import union_orders
from ..plans.sales import category_totals, snapshot_of
from ..plans.text import token_totals, windowed_token_counts
from ..plans.ticks import parse_ticks, valid_ticks
from ..sinks import insert_new_rows, table_exists, upsert_rows


def _ms(ms: int) -> str:
    return f"{ms} milliseconds"


def _flatten_window(df: DataFrame, *rest: str) -> DataFrame:
    return df.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def _with_watermark(df: DataFrame, ts_col: str, delay: str | None) -> DataFrame:
    return df if delay is None else df.withWatermark(ts_col, delay)


def windowed_token_counts_stream(
    lines: DataFrame,
    splitter: Callable[[Column], Column],
    size_ms: int,
    ts_col: str = "arrival_ts",
    delay: str | None = "10 seconds",
) -> DataFrame:
    """Token counts per word in tumbling windows of ``ts_col``; each window is final when emitted
    in append mode. Pass ``delay=None`` when the input already has a watermark on ``ts_col``
    (as ``distinct_messages_stream`` output does)."""
    tokens = _with_watermark(lines, ts_col, delay).select(
        F.window(ts_col, _ms(size_ms)).alias("w"), F.explode(splitter(F.col("value"))).alias("word")
    )
    return _flatten_window(tokens.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count")), "word", "count")


def distinct_messages_stream(messages: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Each record of a topic once; repeated deliveries arriving within ``delay`` are dropped."""
    return messages.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def token_total_stream(messages: DataFrame, splitter: Callable[[Column], Column], size_ms: int) -> DataFrame:
    """Number of tokens per tumbling window of arrival."""
    windowed = messages.where(F.col("value").isNotNull()).select(
        F.window("arrival_ts", _ms(size_ms)).alias("w"), F.size(splitter(F.col("value"))).cast("bigint").alias("n")
    )
    totals = windowed.groupBy("w").agg(F.sum("n").alias("tokens"))
    return _flatten_window(totals, "tokens")


def corrected_windows_writer(
    rows: DataFrame,
    record_key: Sequence[str],
    size_ms: int,
    count: Callable[[DataFrame], DataFrame],
    result_key: Sequence[str],
    landed_path: str,
    view: str,
    folder: str,
) -> DataStreamWriter:
    """Results per tumbling window of ``arrival_ts`` in a keyed table that late rows correct, however late they come.

    Every micro-batch inserts its new records into the table at ``landed_path`` and hands all landed records of the
    windows it touches to ``count``; what that returns (``window_start``, ``result_key``, ...) is merged into ``view``, whose
    files lie in ``folder`` by hour. A record counts once, however often it is delivered, and an interrupted
    batch runs again with the same result.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        insert_new_rows(batch, landed_path, record_key)
        start = window_start_us("arrival_ts", size_ms)
        touched = batch.select(start.alias("touched")).distinct()
        low, high = touched.agg(F.min("touched"), F.max("touched")).first()
        if low is None:
            return
        landed = batch.sparkSession.read.schema(batch.schema).parquet(landed_path)
        near = landed.where(F.col("arrival_ts").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high + size_ms * MICROS_PER_MS))))
        hour = F.floor(F.unix_seconds("window_start") / 3600)
        upsert_rows(count(near.join(touched, start == F.col("touched"), "left_semi")), view, folder, ["window_start", *result_key], part=hour)

    return rows.writeStream.foreachBatch(handle)


def message_word_count_writer(messages: DataFrame, landed_path: str, view: str, folder: str, size_ms: int = 10_000) -> DataStreamWriter:
    """Space-token counts per word and window of message arrival, corrected by late messages."""
    count = lambda landed: windowed_token_counts(landed, space_split, size_ms)
    return corrected_windows_writer(messages, MESSAGE_KEY, size_ms, count, ["word"], landed_path, view, folder)


def windowed_token_total_writer(messages: DataFrame, landed_path: str, view: str, folder: str, size_ms: int = 10_000) -> DataStreamWriter:
    """Number of space tokens per window of message arrival, corrected by late messages."""
    return corrected_windows_writer(messages, MESSAGE_KEY, size_ms, lambda landed: token_totals(landed, size_ms), [], landed_path, view, folder)


def user_byte_change_writer(edits: DataFrame, landed_path: str, view: str, folder: str, size_ms: int = 5000) -> DataStreamWriter:
    """Net bytes per editor and window of arrival, corrected by late edits."""
    return corrected_windows_writer(edits, EDIT_KEY, size_ms, lambda landed: net_bytes_per_user(landed, size_ms), ["user_name"], landed_path, view, folder)


def most_edited_pages_writer(edits: DataFrame, landed_path: str, view: str, folder: str, size_ms: int = 600_000) -> DataStreamWriter:
    """The ten most edited pages per channel and window of arrival, as far as edits have come."""
    return corrected_windows_writer(edits, EDIT_KEY, size_ms, lambda landed: top_pages(landed, size_ms), ["channel", "rank"], landed_path, view, folder)


def edits_with_event_time(edits: DataFrame, bound: str = "3 seconds") -> DataFrame:
    """Edits with ``event_ts`` from ``ts_ms`` and a watermark ``bound`` behind it."""
    return edits.withColumn("event_ts", millis_to_timestamp("ts_ms")).withWatermark("event_ts", bound)


def channel_edit_count_stream(edits: DataFrame, size_ms: int = 10_000, bound: str = "3 seconds") -> DataFrame:
    """Edits per channel in event-time windows; edits behind the watermark are dropped silently.

    ``edits`` is the stream of landed edits (``edit_landing_writer`` keeps each edit once).
    Deduplicating here instead would not do: a streaming deduplication discards every row whose
    own event time is behind the watermark, even when its window is still open and would count
    it. The number dropped is reported in the query progress as ``numRowsDroppedByWatermark``.
    """
    timed = edits_with_event_time(edits, bound)
    counts = timed.groupBy(F.window("event_ts", _ms(size_ms)).alias("w"), "channel").agg(F.count(F.lit(1)).alias("edits"))
    return _flatten_window(counts, "channel", "edits")


def late_edits_writer(edits: DataFrame, labelled_path: str, newest_path: str, bound_ms: int = 3000, window_ms: int = 10_000) -> DataStreamWriter:
    """Every edit labelled on time, late but kept, or dropped, by the same record-by-record rule as the batch job.

    Micro-batches must follow the order of arrival; where they are cut makes no difference. Labelled edits are inserted
    into the table at ``labelled_path``. The largest event time of every micro-batch is stored at ``newest_path``, and
    later ones start from it, so that an interrupted batch runs again with the same result.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, newest = batch.sparkSession, None
        if table_exists(spark, newest_path):
            newest = spark.read.parquet(newest_path).where(F.col("batch_id") < batch_id).agg(F.max("newest_ms")).first()[0]
        distinct = distinct_records(batch, EDIT_KEY, ["arrival_ts", "channel", "ts_ms"])
        insert_new_rows(label_edit_lateness(distinct, bound_ms, window_ms, newest), labelled_path, EDIT_KEY)
        largest = batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.max("ts_ms").alias("newest_ms"))
        insert_new_rows(largest, newest_path, ["batch_id"])

    return edits.writeStream.foreachBatch(handle)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, summed over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
            total += int(op["numRowsDroppedByWatermark"] if isinstance(op, dict) else op.numRowsDroppedByWatermark)
    return total


def user_byte_change_stream(edits: DataFrame, size_ms: int = 5000, delay: str = "10 seconds") -> DataFrame:
    """Net bytes per editor in tumbling windows of arrival (processing) time.

    Repeated deliveries arrive together, so deduplicating within ``delay`` of arrival time
    removes them; ``delay`` also bounds how out of order arrival times may be.
    """
    distinct = edits.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(EDIT_KEY)
    sums = distinct.groupBy(F.window("arrival_ts", _ms(size_ms)).alias("w"), "user_name").agg(
        F.coalesce(F.sum(F.col("byte_diff").cast("bigint")), F.lit(0).cast("bigint")).alias("bytes")
    )
    return _flatten_window(sums, "user_name", "bytes")


def user_byte_change_messages_stream(edits: DataFrame, size_ms: int = 5000, delay: str = "10 seconds") -> DataFrame:
    """The per-editor sums as ``(user,bytes)`` messages, ready for ``publish_messages_writer``."""
    sums = user_byte_change_stream(edits, size_ms, delay)
    return sums.select("window_start", "window_end", "user_name", pair_text("user_name", "bytes").alias("message"))


def sliding_key_sum_stream(values: DataFrame, size_ms: int = 2500, slide_ms: int = 500, delay: str = "10 seconds") -> DataFrame:
    """Sums per key over sliding windows of arrival time, in append mode.

    Values are summed once per key and slide-long pane; only complete panes are copied into the windows that hold them.
    """
    panes = values.withWatermark("arrival_ts", delay).groupBy(F.window("arrival_ts", _ms(slide_ms)).alias("pane"), "key")
    sums = panes.agg(F.sum(F.col("value").cast("bigint")).alias("pane_sum"))
    windows = sums.groupBy(F.window(F.window_time("pane"), _ms(size_ms), _ms(slide_ms)).alias("w"), "key")
    return _flatten_window(windows.agg(F.sum("pane_sum").alias("value_sum")), "key", "value_sum")


def discard_writer(frame: DataFrame, output_mode: str = "append") -> DataStreamWriter:
    """Compute a streaming result and throw it away (``noop`` sink), as a load or timing run."""
    return frame.writeStream.outputMode(output_mode).format("noop")


def province_window_count_stream(views: DataFrame, size_ms: int = 10_000, bound: str = "3 seconds") -> DataFrame:
    """Decoded page views per province in event-time windows behind a ``bound`` watermark."""
    counted = views.withWatermark("event_ts", bound).groupBy(F.window("event_ts", _ms(size_ms)).alias("w"), "province")
    return _flatten_window(counted.agg(F.count(F.lit(1)).alias("views")), "province", "views")


def tick_window_count_stream(ticks: DataFrame, size_ms: int = 10_000, bound: str = "3 seconds") -> DataFrame:
    """Parsed ticks (landed by ``tick_landing_writer``) per key in event-time windows behind a
    ``bound`` watermark."""
    timed = ticks.withColumn("event_ts", millis_to_timestamp("ts_ms")).withWatermark("event_ts", bound)
    counted = timed.groupBy(F.window("event_ts", _ms(size_ms)).alias("w"), "key")
    return _flatten_window(counted.agg(F.count(F.lit(1)).alias("records")), "key", "records")


def orders_union_stream(orders_a: DataFrame, orders_b: DataFrame) -> DataFrame:
    """Feed A orders above 2 and feed B orders below 2; append-only."""
    return union_orders(orders_a, orders_b)


def category_totals_stream(sales: DataFrame) -> DataFrame:
    """Running total per category; in update mode each micro-batch emits the categories it changed."""
    return category_totals(sales).withColumnRenamed("total", "running_total")


def category_snapshot_writer(
    sales: DataFrame,
    on_snapshot: Callable[[int, Row], None],
    totals_view: str | None = None,
    totals_folder: str | None = None,
) -> DataStreamWriter:
    """Complete-mode totals per category; after every micro-batch the snapshot row
    (``snapshot`` map, ``snapshot_text``, ``grand_total``) goes to ``on_snapshot(batch_id, row)``.

    With ``totals_view`` the categories whose total changed are merged into that table (``category``, ``total``),
    whose files lie in ``totals_folder``; see ``sinks.upsert_rows``. Start it with a ``checkpointLocation`` so
    totals continue after a restart.
    """
    totals = category_totals(sales)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if totals_view:
            spark = batch.sparkSession
            known = spark.catalog.tableExists(totals_view)
            upsert_rows(batch.subtract(spark.table(totals_view)) if known else batch, totals_view, totals_folder, ["category"])
        on_snapshot(batch_id, snapshot_of(batch).first())
        batch.unpersist()

    return totals.writeStream.outputMode("complete").foreachBatch(handle)


def province_snapshot_writer(views: DataFrame, on_snapshot: Callable[[int, DataFrame], None]) -> DataStreamWriter:
    """Complete-mode views per province; after every micro-batch ``on_snapshot(batch_id, rows)``
    gets every province's count with the grand total (``province``, ``views``, ``total_views``)."""
    counts = views.groupBy("province").agg(F.count(F.lit(1)).alias("views"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        total = batch.select(F.sum("views")).scalar()
        on_snapshot(batch_id, batch.select("province", "views", total.alias("total_views")))

    return counts.writeStream.outputMode("complete").foreachBatch(handle)


def page_log_landing_writer(messages: DataFrame, views_path: str, rejects_path: str) -> DataStreamWriter:
    """Decode each micro-batch once and insert its page views and its rejects into two Parquet tables.

    A record is inserted unless its table holds it already, however late it comes or is delivered
    again, so replays and interrupted batches lose nothing and write nothing twice; both
    downstream counts read the landed views.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        insert_new_rows(page_views(decoded), views_path, LANDED_KEY)
        insert_new_rows(rejected_messages(decoded), rejects_path, LANDED_KEY)
        decoded.unpersist()

    return messages.writeStream.foreachBatch(handle)


def tick_landing_writer(messages: DataFrame, ticks_path: str, rejects_path: str) -> DataStreamWriter:
    """Parse ``key,millis`` messages per micro-batch, inserting parsed ticks and rejects into tables of their own."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        parsed = parse_ticks(batch).persist()
        insert_new_rows(valid_ticks(parsed), ticks_path, LANDED_KEY)
        rejects = parsed.where(F.col("parsed.reject_reason").isNotNull()).select(
            "kafka_partition", "kafka_offset", "arrival_ts", "value", F.col("parsed.reject_reason").alias("reason")
        )
        insert_new_rows(rejects, rejects_path, LANDED_KEY)
        parsed.unpersist()

    return messages.writeStream.foreachBatch(handle)


def edit_landing_writer(edits: DataFrame, table_path: str) -> DataStreamWriter:
    """Merge every micro-batch of edits into the edit table by ``edit_id``; reruns and replays
    after a restart add nothing twice."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        insert_new_rows(land_edits(batch), table_path, EDIT_KEY)

    return edits.writeStream.foreachBatch(handle)


def publish_messages_writer(messages: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "message") -> DataStreamWriter:
    """Publish ``value_col`` as keyless string messages to a Kafka topic, at least once."""
    return (
        messages.select(F.col(value_col).cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
