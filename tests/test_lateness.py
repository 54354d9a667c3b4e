"""The record-by-record late rule, against a plain running maximum."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.lateness import count_per_event_window, label_late_records


def brute_force(rows, bound=3000, window=10_000):
    """rows: (seq, event_ms) in arrival order -> {seq: (watermark, status)}."""
    out, best = {}, None
    for seq, event in rows:
        wm = None if best is None else best - bound
        last = event - event % window + window - 1
        status = "dropped" if wm is not None and last <= wm else "late_kept" if wm is not None and event <= wm else "on_time"
        out[seq] = (wm, status)
        best = event if best is None else max(best, event)
    return out


def label(spark, rows, chunks):
    df = spark.createDataFrame(rows, "seq long, event_ms long").withColumn("arrival", F.col("seq"))
    got = label_late_records(df, ["arrival", "seq"], "event_ms", chunks=chunks).collect()
    return {r.seq: (r.watermark_ms, r.status) for r in got}


def test_scripted_arrivals(spark):
    # key,millis lines in arrival order: a,1000 a,9999 a,12000 b,2000 a,13000 c,3000 d,4000 z,60000
    events = [1000, 9999, 12000, 2000, 13000, 3000, 4000, 60000]
    got = label(spark, list(enumerate(events)), chunks=3)
    assert [got[i][0] for i in range(8)] == [None, -2000, 6999, 9000, 9000, 10000, 10000, 10000]
    assert [got[i][1] for i in range(8)] == [
        "on_time", "on_time", "on_time", "late_kept", "on_time", "dropped", "dropped", "on_time"
    ]


@pytest.mark.parametrize("chunks", [1, 2, 7, 50])
def test_random_disorder_matches_running_maximum(spark, chunks):
    rng = random.Random(chunks)
    rows, t = [], 1_700_000_000_000
    for seq in range(3000):
        t += rng.randint(0, 400)
        lag = rng.choice([0, 0, 0, rng.randint(0, 900), rng.randint(2000, 9000), rng.randint(15_000, 240_000)])
        rows.append((seq, t - lag))
    assert label(spark, rows, chunks) == brute_force(rows)


def test_many_rows_at_one_instant(spark):
    # a third of the rows share one arrival instant; ties are broken by the second order column
    rows = [(seq, 5000 + (seq * 7919) % 20_000) for seq in range(900)]
    df = spark.createDataFrame(rows, "seq long, event_ms long").withColumn(
        "arrival", F.when(F.col("seq").between(300, 599), F.lit(300)).otherwise(F.col("seq"))
    )
    got = {r.seq: (r.watermark_ms, r.status) for r in label_late_records(df, ["arrival", "seq"], "event_ms", chunks=16).collect()}
    assert got == brute_force(rows)


def test_rows_without_event_time_or_order_value(spark):
    """Nulls come first in the order; a row without event time is on time and moves no watermark."""
    ordered = [(None, 1, 50_000), (None, 2, None), (0, None, 20_000), (0, 1, 46_000), (0, 2, 48_000), (3, None, None), (3, 0, 90_000), (4, 0, 10)]
    rows = [(seq, *row) for seq, row in enumerate(ordered)]
    df = spark.createDataFrame(rows[::-1], "seq long, arrival long, offset long, event_ms long")
    for chunks in (1, 3, 20):
        got = {r.seq: (r.watermark_ms, r.status) for r in label_late_records(df, ["arrival", "offset"], "event_ms", chunks=chunks).collect()}
        assert [got[i][0] for i in range(8)] == [None, 47_000, 47_000, 47_000, 47_000, 47_000, 47_000, 87_000]
        assert [got[i][1] for i in range(8)] == ["on_time", "on_time", "dropped", "late_kept", "on_time", "on_time", "on_time", "dropped"]


def test_order_columns_are_not_shuffled_for_the_scan(spark):
    rows = spark.range(100).selectExpr("id AS arrival", "id AS offset", "id * 100 AS event_ms", "id % 3 AS kind")
    counts = label_late_records(rows, ["arrival", "offset"], "event_ms", chunks=4).groupBy("kind", "status").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    scans = [part.split("\n")[1] for part in plan.split("Exchange hashpartitioning(_chunk")[1:]]
    shuffled = [line for line in scans if "kind" in line]
    assert shuffled and not any("arrival" in line or "offset" in line for line in shuffled)


def test_chunks_follow_the_order_and_split_a_burst(spark):
    from tidewater.operators.chunking import CHUNK, with_order_chunk

    # a third of the rows arrive at one instant, spread over two partitions; one partition has a null offset
    rows = [(t, t % 2, t) for t in range(0, 1200)]
    rows += [(5000, p, o) for p in (0, 1) for o in range(300)] + [(5000, None, 7), (5000, 1, None)]
    df = spark.createDataFrame(rows, "arrival long, part int, offset long")
    got = with_order_chunk(df, ["arrival", "part", "offset"], chunks=12).collect()
    ordered = sorted(got, key=lambda r: (r.arrival, -1 if r.part is None else r.part, -1 if r.offset is None else r.offset))
    ids = [r[CHUNK] for r in ordered]
    assert ids == sorted(ids)
    burst = [r[CHUNK] for r in got if r.arrival == 5000]
    assert len(set(burst)) >= 3
    assert max(Counter(burst).values()) <= 300


def test_chunks_are_as_many_as_asked_for(spark):
    from tidewater.operators.chunking import CHUNK, with_order_chunk

    # half of the rows arrive at one instant
    rows = spark.range(40_000).selectExpr("if(id % 2 = 0, 7, id) AS arrival", "id")
    sizes = [r["count"] for r in with_order_chunk(rows, ["arrival", "id"], chunks=200).groupBy(CHUNK).count().collect()]
    assert len(sizes) > 190 and max(sizes) < 1000


def test_burst_is_labelled_exactly(spark):
    rows = [(seq, 5000 + (seq * 7919) % 20_000) for seq in range(1500)]
    df = spark.createDataFrame(rows, "seq long, event_ms long").withColumn(
        "arrival", F.when(F.col("seq").between(500, 999), F.lit(500)).otherwise(F.col("seq"))
    )
    got = {r.seq: (r.watermark_ms, r.status) for r in label_late_records(df, ["arrival", "seq"], "event_ms", chunks=9).collect()}
    assert got == brute_force(rows)


def test_extreme_event_times_do_not_stop_the_rule(spark):
    times = [5_000, -(2**63), 20_000, 9_000, 2**63 - 1, 30_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq long, t long")
    status = {r.seq: r.status for r in label_late_records(rows, ["seq"], "t").collect()}
    assert status == {0: "on_time", 1: "dropped", 2: "on_time", 3: "dropped", 4: "on_time", 5: "dropped"}
    assert count_per_event_window(label_late_records(rows, ["seq"], "t"), "seq", "t", 10_000, "n").count() == 3
