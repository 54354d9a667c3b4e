"""Streaming jobs: a stream over stored tables gives the batch result, scripted micro-batches
give the expected per-batch output, and restarts from a checkpoint neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import rows_from, rows_of
from tidewater.functions.tokenize import whitespace_split
from tidewater.plans import edits, pagelog, relational, sales, text
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs
from tidewater.streaming.sources import folder_stream, table_stream


def run_available(writer, checkpoint):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(300)
    return query


def collect_batches(frame, mode, checkpoint):
    batches = []

    def keep(batch, batch_id):
        batches.append((batch_id, batch.collect()))

    query = run_available(frame.writeStream.outputMode(mode).foreachBatch(keep), checkpoint)
    return query, batches


def test_orders_union_stream_equals_batch(spark, odd, tmp_path):
    orders = table_stream(spark, odd, "shop_orders")
    frame = jobs.orders_union_stream(orders.where("feed = 'A'"), orders.where("feed = 'B'"))
    _, batches = collect_batches(frame, "append", str(tmp_path / "ck"))
    streamed = rows_from(r for _, rows in batches for r in rows)
    assert streamed == rows_of(relational.orders_union(spark, odd))


def test_windowed_word_count_stream_equals_batch(spark, odd, tmp_path):
    lines = table_stream(spark, odd, "text_lines")
    frame = jobs.windowed_token_counts_stream(lines, whitespace_split, 5000)
    _, batches = collect_batches(frame, "complete", str(tmp_path / "ck"))
    final = rows_from(batches[-1][1])
    assert final == rows_of(text.windowed_word_count(spark, odd))


def test_category_totals_update_mode(spark, odd, tmp_path):
    frame = jobs.category_totals_stream(table_stream(spark, odd, "category_amounts"))
    _, batches = collect_batches(frame, "update", str(tmp_path / "ck"))
    latest = {}
    for _, rows in batches:
        for r in rows:
            latest[r.category] = r.running_total
    assert latest == {r.category: r.total for r in sales.category_snapshot_rows(spark, odd).collect()}


def test_snapshot_writer_hands_each_snapshot_to_the_callback(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("amount", T.IntegerType())])
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate([[("A", 3), ("B", 5), ("A", 4)], [("C", 1), ("B", 2)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        for f in os.listdir(tmp_path / f"stage{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"stage{i}" / f, landing / f"b{i}-{f}")
    seen = []
    writer = jobs.category_snapshot_writer(
        folder_stream(spark, str(landing), schema, max_files_per_trigger=1),
        lambda batch_id, row: seen.append((row.snapshot, row.snapshot_text, row.grand_total)),
        "snapshot_totals",
        str(tmp_path / "totals"),
    )
    run_available(writer, str(tmp_path / "ck"))
    assert seen == [({"A": 7, "B": 5}, "{A=7, B=5}", 12), ({"A": 7, "B": 7, "C": 1}, "{A=7, B=7, C=1}", 15)]
    assert sorted(tuple(r) for r in spark.table("snapshot_totals").collect()) == [("A", 7), ("B", 7), ("C", 1)]
    spark.sql("DROP VIEW snapshot_totals")


def test_channel_count_stream_drops_rows_behind_the_watermark(spark, tmp_path):
    # edits made up for the test, one file per micro-batch, some arriving after their window closed
    from tidewater.sources.tables import EDIT_EVENT

    landing = tmp_path / "landing"
    landing.mkdir()
    script = [[("a", 1000), ("a", 9999)], [("a", 12000)], [("b", 2000)], [("a", 13000)], [("c", 3000)], [("d", 4000)], [("z", 60000)]]
    edit_id = 0
    for i, rows in enumerate(script):
        data = []
        for channel, ms in rows:
            edit_id += 1
            data.append((edit_id, ms, dt.datetime(2026, 3, 2, 8, 0, i), channel, "t", "u", 1, None, "url", False, False, False))
        spark.createDataFrame(data, EDIT_EVENT).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        for f in os.listdir(tmp_path / f"stage{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"stage{i}" / f, landing / f"b{i:02d}-{f}")
    frame = jobs.channel_edit_count_stream(folder_stream(spark, str(landing), EDIT_EVENT, max_files_per_trigger=1))
    query, batches = collect_batches(frame, "append", str(tmp_path / "ck"))
    emitted = sorted((int(r.window_start.timestamp() * 1000), r.channel, r.edits) for _, rows in batches for r in rows)
    assert emitted == [(0, "a", 2), (0, "b", 1), (0, "c", 1), (10000, "a", 2)]
    assert jobs.dropped_by_watermark(query) >= 1


def test_page_log_landing_is_exactly_once(spark, odd, tmp_path):
    views_path, rejects_path, checkpoint = (str(tmp_path / n) for n in ("views", "rejects", "ck"))
    for _ in range(2):
        writer = jobs.page_log_landing_writer(table_stream(spark, odd, "page_log_msgs"), views_path, rejects_path)
        run_available(writer, checkpoint)
    views = spark.read.parquet(views_path).drop("batch_id")
    rejects = spark.read.parquet(rejects_path).drop("batch_id")
    assert rows_of(views.select(*pagelog.PAGE_VIEW_COLUMNS)) == rows_of(pagelog.page_log_ingest(spark, odd))
    assert rows_of(rejects.select(*pagelog.REJECT_COLUMNS)) == rows_of(pagelog.page_log_rejects(spark, odd))


def test_edit_landing_merges_by_id(spark, odd, tmp_path):
    table = str(tmp_path / "edits")
    for attempt in range(2):
        writer = jobs.edit_landing_writer(table_stream(spark, odd, "edit_events", max_files_per_trigger=1), table)
        run_available(writer, str(tmp_path / f"ck{attempt}"))
    landed = spark.read.parquet(table).select(*edits.EDIT_COLUMNS)
    assert rows_of(landed) == rows_of(edits.edit_event_ingest(spark, odd))


def test_late_rule_of_a_stream_equals_the_batch(spark, odd, tmp_path):
    rows = read_table(spark, odd, "edit_events").persist()
    landing = tmp_path / "edits"
    landing.mkdir()
    cuts = [0, *rows.selectExpr("percentile(unix_micros(arrival_ts), array(0.1, 0.5)) AS c").first().c, 2**62]
    labelled, newest, checkpoint = (str(tmp_path / n) for n in ("labelled", "newest", "ck"))
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):  # restarts after every micro-batch
        part = rows.where((F.unix_micros("arrival_ts") >= low) & (F.unix_micros("arrival_ts") < high))
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in os.listdir(tmp_path / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"part{i}" / f, landing / f"b{i}-{f}")
        run_available(jobs.late_edits_writer(folder_stream(spark, str(landing), rows.schema), labelled, newest), checkpoint)
    found = spark.read.parquet(labelled).select("edit_id", "channel", "ts_ms", "watermark_ms", "status")
    assert rows_of(found) == rows_of(edits.channel_edit_late_rows(spark, odd))


def test_sliding_stream_equals_batch(spark, odd, tmp_path):
    from tidewater.plans import keyed

    folder = tmp_path / "values"
    values = read_table(spark, odd, "keyed_values")
    values.coalesce(1).write.parquet(str(folder))
    last = spark.sql("SELECT -1L AS key, 0L AS value, timestamp'2026-03-03 00:00:00' AS arrival_ts").select(values.columns)
    found = []
    for _ in range(3):
        frame = jobs.sliding_key_sum_stream(folder_stream(spark, str(folder), values.schema))
        found += [r for _, rows in collect_batches(frame, "append", str(tmp_path / "ck"))[1] for r in rows]
        last.coalesce(1).write.mode("append").parquet(str(folder))
    plan = frame._jdf.queryExecution().analyzed().toString()
    assert plan.index("Expand") < plan.rindex("Aggregate")  # rows reach the panes before windows multiply them
    assert rows_from(r for r in found if r.key != -1) == rows_of(keyed.sliding_key_sum(spark, odd))


def test_late_records_correct_windows_already_written(spark, odd, tmp_path):
    from tidewater.sources.tables import SCHEMAS

    jobs_of = {
        "late_words": (jobs.message_word_count_writer, "line_msgs", text.message_word_count),
        "late_totals": (jobs.windowed_token_total_writer, "line_msgs", text.windowed_token_total),
        "late_bytes": (jobs.user_byte_change_writer, "edit_events", edits.user_byte_change),
        "late_pages": (jobs.most_edited_pages_writer, "edit_events", edits.most_edited_pages),
    }
    for name in ("line_msgs", "edit_events"):
        rows, landing = read_table(spark, odd, name).persist(), tmp_path / name
        landing.mkdir()
        early = (F.minute("arrival_ts") < 10) & (F.crc32(F.col("arrival_ts").cast("string").cast("binary")) % 3 == 0)
        for i, part in enumerate([rows.where(~early), rows.where(early)]):  # a third of the first minutes comes last
            part.coalesce(1).write.parquet(str(tmp_path / f"{name}{i}"))
            for f in os.listdir(tmp_path / f"{name}{i}"):
                if f.endswith(".parquet"):
                    os.link(tmp_path / f"{name}{i}" / f, landing / f"b{i}-{f}")
    for view, (writer, name, batch) in jobs_of.items():
        paths = [str(tmp_path / view / part) for part in ("landed", "table", "ck")]
        stream = folder_stream(spark, str(tmp_path / name), SCHEMAS[name], max_files_per_trigger=1)
        run_available(writer(stream, paths[0], view, paths[1]), paths[2])
        assert rows_of(spark.table(view)) == rows_of(batch(spark, odd)), view
        spark.sql(f"DROP VIEW {view}")


def test_tick_landing_splits_parsed_and_rejected(spark, odd, tmp_path):
    from tidewater.plans import ticks

    ticks_path, rejects_path = str(tmp_path / "ticks"), str(tmp_path / "rejects")
    writer = jobs.tick_landing_writer(table_stream(spark, odd, "tick_msgs"), ticks_path, rejects_path)
    run_available(writer, str(tmp_path / "ck"))
    landed = spark.read.parquet(ticks_path).drop("batch_id")
    rejects = spark.read.parquet(rejects_path).drop("batch_id")
    want = ticks.distinct_ticks(spark, odd)
    assert rows_of(landed.select(*want.columns)) == rows_of(want)
    assert rows_of(rejects.select(*pagelog.REJECT_COLUMNS)) == rows_of(ticks.tick_line_rejects(spark, odd))

    counts = jobs.tick_window_count_stream(folder_stream(spark, ticks_path, spark.read.parquet(ticks_path).schema))
    _, batches = collect_batches(counts, "complete", str(tmp_path / "ck2"))
    streamed = {(int(r.window_start.timestamp() * 1000), r.key): r.records for r in batches[-1][1]}
    every = Counter((r.ts_ms - r.ts_ms % 10_000, r.key) for r in want.collect())
    assert streamed == dict(every)


def test_province_counts_from_landed_views(spark, odd, tmp_path):
    views_path, rejects_path = str(tmp_path / "views"), str(tmp_path / "rejects")
    run_available(jobs.page_log_landing_writer(table_stream(spark, odd, "page_log_msgs"), views_path, rejects_path), str(tmp_path / "ck1"))
    landed_schema = spark.read.parquet(views_path).schema
    views = folder_stream(spark, views_path, landed_schema)
    _, batches = collect_batches(jobs.province_window_count_stream(views), "complete", str(tmp_path / "ck2"))
    streamed = {(r.window_start, r.province): r.views for r in batches[-1][1]}
    all_views = pagelog.page_log_ingest(spark, odd)
    want = Counter(
        (r.event_ts.replace(microsecond=0, second=r.event_ts.second - r.event_ts.second % 10), r.province)
        for r in all_views.collect()
    )
    assert streamed == dict(want)
    snapshots = []
    writer = jobs.province_snapshot_writer(folder_stream(spark, views_path, landed_schema), lambda i, rows: snapshots.append(rows.collect()))
    run_available(writer, str(tmp_path / "ck3"))
    final = {r.province: (r.views, r.total_views) for r in snapshots[-1]}
    assert final == {r.province: (r.views, r.total_views) for r in pagelog.province_running_count(spark, odd).collect()}


def test_message_and_edit_streams_equal_batch(spark, odd, tmp_path):
    from tidewater.functions.tokenize import space_split

    messages = jobs.distinct_messages_stream(table_stream(spark, odd, "line_msgs"))
    _, batches = collect_batches(jobs.windowed_token_counts_stream(messages, space_split, 10_000, delay=None), "complete", str(tmp_path / "ck1"))
    assert rows_from(batches[-1][1]) == rows_of(text.message_word_count(spark, odd))

    messages = jobs.distinct_messages_stream(table_stream(spark, odd, "line_msgs"))
    _, batches = collect_batches(jobs.token_total_stream(messages, space_split, 10_000), "complete", str(tmp_path / "ck2"))
    assert rows_from(r for r in batches[-1][1] if r.tokens > 0) == rows_of(text.windowed_token_total(spark, odd))

    _, batches = collect_batches(jobs.user_byte_change_stream(table_stream(spark, odd, "edit_events")), "complete", str(tmp_path / "ck3"))
    assert rows_from(batches[-1][1]) == rows_of(edits.user_byte_change(spark, odd))

    messages = jobs.user_byte_change_messages_stream(table_stream(spark, odd, "edit_events"))
    _, batches = collect_batches(messages, "complete", str(tmp_path / "ck4"))
    assert rows_from(batches[-1][1]) == rows_of(edits.user_byte_change_messages(spark, odd))


def test_publish_to_folder_round_trips(spark, odd, tmp_path):
    from tidewater.sinks import publish_to_folder

    published = pagelog.page_log_publish(spark, odd)
    publish_to_folder(published, str(tmp_path / "topic"))
    lines = Counter(r.value for r in spark.read.text(str(tmp_path / "topic")).collect())
    assert lines == Counter(r.message for r in published.collect())


def test_text_folder_stream_counts_every_token(spark, odd, tmp_path):
    from tidewater.streaming.sources import text_stream

    lines = read_table(spark, odd, "text_lines").select("value").where("value NOT LIKE '%\\r%' AND value NOT LIKE '%\\n%'")
    folder = str(tmp_path / "incoming")
    lines.write.text(folder)
    frame = jobs.windowed_token_counts_stream(text_stream(spark, folder), whitespace_split, 5000)
    _, batches = collect_batches(frame, "complete", str(tmp_path / "ck"))
    streamed = Counter()
    for r in batches[-1][1]:
        streamed[r.word] += r["count"]
    batch = text.count_tokens(lines, whitespace_split)
    assert streamed == Counter({r.word: r["count"] for r in batch.collect()})


def test_edits_landed_as_json_stream_into_the_table(spark, odd, tmp_path):
    from tidewater.streaming.sources import edit_folder_stream

    raw = read_table(spark, odd, "edit_events")
    folder = str(tmp_path / "edits_json")
    raw.write.json(folder)
    table = str(tmp_path / "edits")
    run_available(jobs.edit_landing_writer(edit_folder_stream(spark, folder), table), str(tmp_path / "ck"))
    landed = spark.read.parquet(table).select(*edits.EDIT_COLUMNS)
    assert rows_of(landed) == rows_of(edits.edit_event_ingest(spark, odd))


def test_changed_rows_replace_those_with_their_key(spark, tmp_path):
    from tidewater.sinks import upsert_rows

    # stock levels made up for the test, with a null in the key
    stock = lambda rows: spark.createDataFrame(rows, "shop string, item string, pieces long")
    first = {(s, f"i{n}"): n for s in ("a", None) for n in range(20)}
    upsert_rows(stock([(*k, v) for k, v in first.items()]), "stock_levels", str(tmp_path), ["shop", "item"], buckets=5)
    for _ in range(2):
        upsert_rows(stock([(None, "i3", -1), ("b", "i3", 7)]), "stock_levels", str(tmp_path), ["shop", "item"], buckets=5)
    upsert_rows(stock([]), "stock_levels", str(tmp_path), ["shop", "item"], buckets=5)
    rows = spark.table("stock_levels").collect()
    assert {(r.shop, r.item): r.pieces for r in rows} == first | {(None, "i3"): -1, ("b", "i3"): 7} and len(rows) == 41
    spark.sql("DROP VIEW stock_levels")


def test_totals_continue_after_a_restart(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("category", T.StringType()), T.StructField("amount", T.IntegerType())])
    landing = tmp_path / "landing"
    landing.mkdir()

    def land(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
        for f in os.listdir(tmp_path / f"stage{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"stage{i}" / f, landing / f"b{i}-{f}")

    snapshots, updates = [], []

    def run():
        stream = folder_stream(spark, str(landing), schema, max_files_per_trigger=1)
        writer = jobs.category_snapshot_writer(
            stream, lambda i, row: snapshots.append((row.snapshot, row.grand_total)), "category_totals", str(tmp_path / "totals")
        )
        run_available(writer, str(tmp_path / "ck_snapshot"))
        stream = folder_stream(spark, str(landing), schema, max_files_per_trigger=1)
        _, batches = collect_batches(jobs.category_totals_stream(stream), "update", str(tmp_path / "ck_update"))
        updates.extend({r.category: r.running_total for r in rows} for _, rows in batches if rows)

    land(0, [("A", 3), ("B", 5), ("A", 4)])
    run()
    land(1, [("C", 1), ("B", 2), (None, 4)])
    run()
    assert rows_of(spark.table("category_totals")) == Counter([("A", 7), ("B", 7), ("C", 1), (None, 4)])
    spark.sql("DROP VIEW category_totals")
    assert snapshots == [({"A": 7, "B": 5}, 12), ({"A": 7, "B": 7, "C": 1}, 15)]
    assert updates == [{"A": 7, "B": 5}, {"B": 7, "C": 1, None: 4}]


def test_sliding_sums_can_be_discarded(spark, odd, tmp_path):
    query = run_available(jobs.discard_writer(jobs.sliding_key_sum_stream(table_stream(spark, odd, "keyed_values"))), str(tmp_path / "ck"))
    rows = sum(p.numInputRows if not isinstance(p, dict) else p["numInputRows"] for p in query.recentProgress)
    assert rows == read_table(spark, odd, "keyed_values").count()


def test_landing_keeps_late_records_and_completes_partial_batches(spark, tmp_path):
    # page views made up for the test; the third arrives ten minutes behind the others
    from tidewater.sources.tables import SCHEMAS

    start, landing = dt.datetime(2026, 3, 2, 8, 30), tmp_path / "topic"
    landing.mkdir()
    for i, minutes in enumerate([0, 1, -10]):
        rows = [("page-views", 0, i, start + dt.timedelta(minutes=minutes), f'{{"time":{i}}}')]
        spark.createDataFrame(rows, SCHEMAS["page_log_msgs"]).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in os.listdir(tmp_path / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"part{i}" / f, landing / f"b{i}-{f}")
    views = str(tmp_path / "views")
    for attempt in range(2):  # a new checkpoint replays every batch over what is already visible
        stream = folder_stream(spark, str(landing), SCHEMAS["page_log_msgs"], max_files_per_trigger=1)
        run_available(jobs.page_log_landing_writer(stream, views, str(tmp_path / "rejects")), str(tmp_path / f"ck{attempt}"))
        assert sorted(r.event_time_ms for r in spark.read.parquet(views).collect()) == [0, 1, 2]
