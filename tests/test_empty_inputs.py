"""Every operator accepts an empty input and returns an empty result."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators.iterate import iterate_rows
from tidewater.operators.lateness import label_late_records
from tidewater.operators.running import running_sum
from tidewater.operators.windows import apply_to_windows, fold_windows, reduce_windows, sliding_sum
from tidewater.plans.countdown import rounds_of
from tidewater.plans.keyed import WINDOW_SUM_SCHEMA, make_window_sum
from tidewater.plans.sales import category_totals, snapshot_of


def test_operators_on_empty_input(spark):
    values = spark.createDataFrame([], "key long, value long, arrival_ts timestamp, seq long")
    assert label_late_records(values, ["arrival_ts", "seq"], "value").count() == 0
    assert running_sum(values, ["key"], "seq", "value").count() == 0
    assert sliding_sum(values, ["key"], "arrival_ts", "value", 2500, 500).count() == 0
    assert reduce_windows(values, ["key"], "arrival_ts", "value", 2500, 500, lambda a, b: a + b).count() == 0
    folded = fold_windows(
        values, ["key"], "arrival_ts", "seq", 5000, ["value"], F.lit(0).cast("bigint"), lambda acc, r: acc + r["value"], lambda a, b: a + b
    )
    assert folded.count() == 0
    applied = apply_to_windows(values, ["key"], "arrival_ts", 2500, 500, make_window_sum(2500), WINDOW_SUM_SCHEMA, ["value"])
    assert applied.count() == 0
    starts = spark.createDataFrame([], "start_id long, value long")
    done = iterate_rows(starts, "value", lambda v: v - 1, lambda v: v > 0, max_rounds=10)
    assert done.count() == 0
    assert rounds_of(done.withColumnRenamed("n", "steps")).count() == 0
    sales = spark.createDataFrame([], "category string, amount int")
    snap = snapshot_of(category_totals(sales)).first()
    assert snap.snapshot == {} and snap.snapshot_text == "{}" and snap.grand_total == 0
