"""Parsing key,millis lines and the tick watermark jobs."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tidewater.functions.ticks import parse_tick
from tidewater.plans import ticks


@pytest.mark.parametrize(
    "value, key, ts_ms",
    [
        ("k,5", "k", 5),
        ("k,5,extra", "k", 5),
        (",5", "", 5),
        ("K07,-12", "K07", -12),
        ("k,+7", "k", 7),
        ("k", None, None),
        ("k,x", None, None),
        ("(k,12)", None, None),
        ("k, 5", None, None),
        ("k,5.0", None, None),
        ("k,", None, None),
        ("", None, None),
        (None, None, None),
        ("k,99999999999999999999", None, None),
    ],
)
def test_parse(spark, value, key, ts_ms):
    # the lines above are made up for the test, most of them deliberately malformed
    row = spark.createDataFrame([(value,)], "value string").select(parse_tick("value").alias("p")).first().p
    if ts_ms is None:
        assert row.reject_reason is not None
    else:
        assert (row.key, row.ts_ms, row.reject_reason) == (key, ts_ms, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(ticks.watermark_trace, ticks.TICK_TRACE_SQL), (ticks.tick_window_count, ticks.TICK_WINDOW_COUNT_SQL)]
)
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rejects_and_trace_cover_every_record(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duck(tables)
    distinct = con.sql("SELECT count(*) FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM tick_msgs)").fetchall()[0][0]
    rejects = ticks.tick_line_rejects(spark, tables)
    trace = ticks.watermark_trace(spark, tables)
    assert rejects.count() + trace.count() == distinct
    keys = rejects.select("kafka_partition", "kafka_offset").union(trace.select("kafka_partition", "kafka_offset"))
    assert keys.distinct().count() == distinct


def test_line_ends_are_not_part_of_a_number(spark):
    lines = spark.createDataFrame([("k,5",), ("k,5\n",), ("k,5\r",)], "value string")
    assert [r[0] for r in lines.select(parse_tick("value")["ts_ms"]).collect()] == [5, None, None]
