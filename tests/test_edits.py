"""Edit jobs against SQL, and the edit landing table."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from tidewater.plans import edits
from tidewater.sinks import insert_new_rows
from tidewater.sources.tables import read_table

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job, sql",
    [
        (edits.edit_event_ingest, edits.EDIT_EVENT_INGEST_SQL),
        (edits.user_byte_change, edits.NET_BYTES_PER_USER_SQL),
        (edits.user_byte_change_messages, edits.NET_BYTES_MESSAGES_SQL),
        (edits.custom_window_fold, edits.NET_BYTES_PER_USER_SQL),
        (edits.channel_edit_late_rows, edits.EDIT_LATE_ROWS_SQL),
        (edits.channel_edit_count, edits.CHANNEL_EDIT_COUNT_SQL),
        (edits.watermark_drop_count, edits.WATERMARK_DROP_COUNT_SQL),
    ],
)
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_small_edits(spark):
    # edits made up for the test; the last one is delivered twice
    rows = [
        (1, 1000, "u1", 120, "#en"),
        (2, 4999, "u1", -150, "#en"),
        (3, 5000, "u2", 7, "#de"),
        (4, 10000, "u1", 5, "#en"),
        (4, 10000, "u1", 5, "#en"),
    ]
    df = spark.createDataFrame(rows, "edit_id long, ms long, user_name string, byte_diff int, channel string")
    df = df.selectExpr("edit_id", "ms AS ts_ms", "timestamp_millis(ms) AS arrival_ts", "user_name", "byte_diff", "channel")
    from tidewater.operators.records import distinct_records

    sums = edits.net_bytes_per_user(distinct_records(df, ["edit_id"]))
    got = sorted((r.window_start.timestamp(), r.user_name, r.bytes) for r in sums.collect())
    assert [(int(s) % 100, u, b) for s, u, b in got] == [(0, "u1", -30), (5, "u2", 7), (10, "u1", 5)]
    from tidewater.operators.lateness import count_per_event_window

    counts = count_per_event_window(
        edits.label_edit_lateness(distinct_records(df, ["edit_id"])), "channel", "ts_ms", 10_000, "edits"
    )
    assert sorted((int(r.window_start.timestamp()), r.channel, r.edits) for r in counts.collect()) == [
        (0, "#de", 1),
        (0, "#en", 2),
        (10, "#en", 1),
    ]


def test_landing_is_rerunnable(spark, odd, tmp_path):
    target = str(tmp_path / "edits")
    landed = edits.land_edits(read_table(spark, odd, "edit_events"))
    half = landed.where("edit_id % 2 = 0")
    insert_new_rows(half, target, ["edit_id"])
    insert_new_rows(landed, target, ["edit_id"])
    insert_new_rows(landed, target, ["edit_id"])
    table = spark.read.parquet(target).select(*landed.columns)
    assert rows_of(table) == rows_of(landed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bot_edit_share_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(edits.bot_edit_share(spark, tables), duck(tables), edits.BOT_EDIT_SHARE_SQL)
