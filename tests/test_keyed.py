"""Sliding-window sums: built in, user combiner, and the window function."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of
from tidewater.operators.windows import WINDOW_START_US, apply_to_windows, reduce_windows, sliding_sum
from tidewater.plans import keyed
from tidewater.sources.tables import read_table

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job, sql",
    [
        (keyed.sliding_key_sum, keyed.SLIDING_KEY_SUM_SQL),
        (keyed.custom_window_reduce, keyed.SLIDING_KEY_SUM_SQL),
        (keyed.window_apply_sum, keyed.WINDOW_SUM_AND_ROWS_SQL),
    ],
)
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_value_counts_five_times(spark, request, folder):
    tables = request.getfixturevalue(folder)
    totals = read_table(spark, tables, "keyed_values").groupBy("key").agg(F.sum("value").alias("t"))
    windowed = keyed.sliding_key_sum(spark, tables).groupBy("key").agg(F.sum("value_sum").alias("w"))
    bad = windowed.join(totals, "key", "full").where(~F.col("w").eqNullSafe(F.col("t") * 5))
    assert bad.count() == 0


def test_row_at_ten_seconds_lies_in_five_windows(spark):
    df = spark.createDataFrame([(1, 1, 10_000)], "key long, value long, ms long").selectExpr(
        "key", "value", "timestamp_millis(ms) AS arrival_ts"
    )
    starts = sorted(int(r.window_start.timestamp() * 1000) for r in sliding_sum(df, ["key"], "arrival_ts", "value", 2500, 500).collect())
    assert starts == [8000, 8500, 9000, 9500, 10000]


def test_sliding_sums_shuffle_panes_and_not_windows(spark, sf001):
    plan = keyed.sliding_key_sum(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above_last_shuffle, shuffled = plan.split("Exchange hashpartitioning", 1)
    assert "posexplode" in above_last_shuffle and "HashAggregate" not in above_last_shuffle
    assert WINDOW_START_US not in shuffled and "array(" not in shuffled.split("\n")[1]


@pytest.mark.parametrize("size_ms, slide_ms", [(2500, 500), (500, 500), (30_000, 500)])
def test_sliding_sums_of_odd_rows(spark, size_ms, slide_ms):
    """Repeated rows, gaps, times before 1970 and at range borders, and rows without key, value or time."""
    times = [None, None, -61_000, -1, 0, 0, 499, 500, 2600, 57_500, 59_999, 60_000, 62_400, 119_900, 3_600_000]
    rows = [(key, value, ms) for key in (1, None) for ms in times for value in (None, 3, -8)] + [(2, None, 60_100), (3, 5, None)]
    df = spark.createDataFrame(rows, "key long, value long, ms long").selectExpr("key", "value", "timestamp_millis(ms) AS arrival_ts")
    want = {}
    for key, value, ms in rows:
        for k in range(size_ms // slide_ms):
            at = (key, None if ms is None else ms - ms % slide_ms - k * slide_ms)
            total, count = want.get(at, (None, 0))
            want[at] = (total if value is None else (total or 0) + value, count + 1)
    sums = sliding_sum(df, ["key"], "arrival_ts", "value", size_ms, slide_ms).selectExpr("key", "unix_millis(window_start) AS ms", "value_sum", "rows", "window_end - window_start AS length")
    found = sums.collect()
    assert len(found) == len(want) and {(r.key, r.ms): (r.value_sum, r.rows) for r in found} == want
    assert {r.length.total_seconds() * 1000 for r in found if r.ms is not None} == {size_ms}


def test_window_function_rows_are_shuffled_with_their_slide_only(spark, tmp_path, monkeypatch):
    """Rows without key or value, repeated ones and ones at the edges of slides and ranges keep their sums."""
    times = [-1, 0, 1, 499_999, 500_000, 2_499_999, 9_999_999, 10_000_000, 10_000_001, 12_000_000, 59_999_999]
    rows = [(key, value, us) for key in (1, 2, None) for us in times for value in (None, 3, 3, -8)] + [(4, None, 7)]
    values = spark.createDataFrame(rows, "key long, value long, us long").selectExpr("key", "value", "timestamp_micros(us) AS arrival_ts")
    values.write.parquet(str(tmp_path / "keyed_values.parquet"))
    given = []
    monkeypatch.setattr(keyed, "apply_to_windows", lambda df, *args, **named: given.append(df) or apply_to_windows(df, *args, **named))
    found = keyed.window_apply_sum(spark, str(tmp_path))
    want = sliding_sum(values, ["key"], "arrival_ts", "value", 2500, 500)
    assert rows_of(found) == rows_of(want.select(*found.columns))
    assert given[0].count() == len(rows)
    assert given[0].where("unix_micros(arrival_ts) % 500000 != 0").count() == 0


def test_null_values_and_other_combiners(spark):
    rows = [(1, None, 0), (1, None, 100), (2, 5, 0), (2, None, 600), (2, -3, 2600), (3, 7, 0), (3, 9, 0)]
    df = spark.createDataFrame(rows, "key long, value long, ms long").selectExpr("key", "value", "timestamp_millis(ms) AS arrival_ts")
    sums = {(r.key, int(r.window_start.timestamp() * 1000)): r.value_sum for r in sliding_sum(df, ["key"], "arrival_ts", "value", 2500, 500).collect()}
    assert sums[(1, 0)] is None and sums[(2, 0)] == 5 and sums[(2, 500)] == -3 and sums[(2, 2500)] == -3
    biggest = reduce_windows(df, ["key"], "arrival_ts", "value", 2500, 500, np.maximum, "top")
    got = {(r.key, int(r.window_start.timestamp() * 1000)): r.top for r in biggest.collect()}
    assert got[(3, 0)] == 9 and got[(1, 0)] is None and got[(2, 500)] == -3 and got[(2, 0)] == 5


def test_fold_without_merge_is_strictly_ordered(spark):
    from tidewater.operators.windows import fold_windows

    # rows made up for the test, deliberately given out of order
    rows = [(1, 3, 0, 30), (1, 1, 0, 10), (1, 2, 0, 20), (1, 4, 6000, 40), (2, 1, 100, 5)]
    df = spark.createDataFrame(rows, "key long, seq long, ms long, value long").selectExpr(
        "key", "seq", "value", "timestamp_millis(ms) AS arrival_ts"
    ).repartition(3)
    folded = fold_windows(
        df, ["key"], "arrival_ts", "seq", 5000, ["value"], F.lit(0).cast("bigint"), lambda acc, r: acc * 10 + r["value"]
    )
    got = {(r.key, int(r.window_start.timestamp())): r.folded for r in folded.collect()}
    assert got == {(1, 0): (10 * 10 + 20) * 10 + 30, (1, 5): 40, (2, 0): 5}


def test_stream_windows_matches_brute_force():
    import random

    import pandas as pd

    from tidewater.operators.windows import WINDOW_START_US, stream_windows

    size_us, slide_us, range_us = 2_500_000, 500_000, 6_000_000
    rng = random.Random(7)
    rows = []
    for key in [1, 2, None, 4]:
        t = -3_000_000 if key == 2 else 0
        for _ in range(400 if key == 1 else 40):
            t += rng.choice([0, 1, 50_000, 300_000, 2_000_000, 7_000_000])
            rows.append((key, t, rng.randint(-5, 9)))
    # rows made up for the test; each goes to the ranges its windows start in, as the operator's shuffle does
    placed = []
    for key, t, v in rows:
        pane = t - t % slide_us
        ranges = {(pane - k * slide_us) // range_us for k in range(size_us // slide_us)}
        placed += [(key, r, t, v) for r in ranges]
    frame = pd.DataFrame(placed, columns=["key", "_range", "_ts_us", "value"])
    frame["key"] = frame["key"].astype("Int64")
    frame = frame.sort_values(["key", "_range", "_ts_us"], na_position="first", kind="stable").reset_index(drop=True)
    for batch_size in (1, 3, 17, 10_000):
        batches = [frame.iloc[i : i + batch_size] for i in range(0, len(frame), batch_size)]
        out = pd.concat(list(stream_windows(iter(batches), ["key", "_range"], ["key", "value"], size_us, slide_us, range_us)))
        got = sorted(
            (-1 if pd.isna(k) else int(k), int(s), int(v))
            for k, s, v in zip(out["key"], out[WINDOW_START_US], out["value"])
        )
        want = sorted(
            (-1 if key is None else key, pane - k * slide_us, v)
            for key, t, v in rows
            for pane in [t - t % slide_us]
            for k in range(size_us // slide_us)
        )
        assert got == want, batch_size


def test_window_function_sums_large_values_beside_nulls(spark):
    from tidewater.plans.keyed import WINDOW_SUM_SCHEMA, make_window_sum

    large = 2**53 + 1
    values = spark.createDataFrame([(1, large, 0), (1, None, 100), (None, 4, 0), (2**60 + 1, None, 0)], "key long, value long, ms long")
    values = values.selectExpr("key", "value", "timestamp_millis(ms) AS arrival_ts")
    sums = apply_to_windows(values, ["key"], "arrival_ts", 2500, 500, make_window_sum(2500), WINDOW_SUM_SCHEMA, ["value"])
    assert {(r.key, r.value_sum, r.rows) for r in sums.collect()} == {(1, large, 2), (None, 4, 1), (2**60 + 1, None, 1)}


def test_range_length_does_not_change_results(spark, odd):
    from tidewater.plans.keyed import WINDOW_SUM_SCHEMA, make_window_sum
    from tidewater.sources.tables import read_table

    values = read_table(spark, odd, "keyed_values")
    base = rows_of(sliding_sum(values, ["key"], "arrival_ts", "value", 2500, 500).select("window_start", "key", "value_sum"))
    for range_ms in (2500, 7000):
        reduced = reduce_windows(values, ["key"], "arrival_ts", "value", 2500, 500, lambda a, b: a + b, "value_sum", range_ms)
        assert rows_of(reduced.select("window_start", "key", "value_sum")) == base
        applied = apply_to_windows(
            values, ["key"], "arrival_ts", 2500, 500, make_window_sum(2500), WINDOW_SUM_SCHEMA, ["value"], range_ms
        )
        assert rows_of(applied.select("window_start", "key", "value_sum")) == base


def test_window_function_tasks_are_not_merged(spark, sf001):
    values = read_table(spark, sf001, "keyed_values")
    rows = apply_to_windows(values, ["key"], "arrival_ts", 2500, 500, keyed.make_window_sum(2500), keyed.WINDOW_SUM_SCHEMA, ["value"])
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_values_are_combined_before_the_shuffle(spark, odd):
    plan = keyed.custom_window_reduce(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan
    below = plan[plan.index("Exchange hashpartitioning") :]
    assert "MapInArrow" in below
