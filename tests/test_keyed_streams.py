"""Stateful stream operators give the batch results, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import rows_from, rows_of
from tidewater.plans import keyed, pagelog
from tidewater.plans.keyed import WINDOW_SUM_SCHEMA, make_window_sum
from tidewater.streaming import keyed as streams
from tidewater.streaming.sources import folder_stream

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(autouse=True)
def rocksdb(spark):
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, streams.ROCKSDB)
    yield
    spark.conf.set(PROVIDER, before)


class Feed:
    """A folder whose files arrive one per micro-batch."""

    def __init__(self, spark, tmp_path, schema):
        self.spark, self.tmp, self.schema, self.files = spark, tmp_path, schema, 0
        (tmp_path / "feed").mkdir()

    def land(self, rows):
        part = self.tmp / f"part{self.files}"
        rows.select(*self.schema.fieldNames()).coalesce(1).write.parquet(str(part))
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(part / name, self.tmp / "feed" / f"b{self.files:03}-{name}")
        self.files += 1

    def run(self, build):
        """All rows that ``build`` emits for what landed since the last run, under one checkpoint."""
        found = []
        frame = build(folder_stream(self.spark, str(self.tmp / "feed"), self.schema, max_files_per_trigger=1))
        writer = frame.writeStream.foreachBatch(lambda batch, _: found.extend(batch.collect())).option("checkpointLocation", str(self.tmp / "ck"))
        writer.trigger(availableNow=True).start().awaitTermination(300)
        return found


def test_views_per_province_continue_after_a_restart(spark, odd, tmp_path):
    views = pagelog.page_log_ingest(spark, odd).persist()
    feed = Feed(spark, tmp_path, T.StructType([views.schema[c] for c in [*pagelog.MESSAGE_ARRIVAL_ORDER, "province"]] + [T.StructField("view", T.IntegerType())]))
    cuts = views.selectExpr("percentile(unix_micros(arrival_ts), array(0.3, 0.6)) AS c").first().c
    arrival, one = F.unix_micros("arrival_ts"), views.withColumn("view", F.lit(1))
    build = lambda rows: streams.running_total_stream(rows, ["province"], pagelog.MESSAGE_ARRIVAL_ORDER, "view", "views_so_far")
    feed.land(one.where(arrival <= cuts[0]))
    feed.land(one.where((arrival > cuts[0]) & (arrival <= cuts[1])))
    found = feed.run(build)
    feed.land(one.where(arrival > cuts[1]))
    found += feed.run(build)
    got = rows_from((r.kafka_partition, r.kafka_offset, r.province, r.views_so_far) for r in found)
    assert got == rows_of(pagelog.province_views_per_record(spark, odd))


def _keyed_values(spark, rows):
    values = spark.createDataFrame(rows, "key long, value long, ms long")
    return values.selectExpr("key", "value", "timestamp_millis(ms) AS arrival_ts")


#: Made-up values: a key without values, one that pauses, large numbers, and rows out of order.
FIRST = [(1, 3, 200), (1, None, 100), (2, None, 900), (1, 2**60 + 1, 700), (None, 4, 1300), (3, 5, 2600)]
SECOND = [(1, -1, 2400), (3, 6, 5200), (1, 8, 2900), (2, 1, 5100)]
LAST = [(9, 0, 120_000)]


@pytest.mark.parametrize("kind", ["apply", "reduce"])
def test_windows_of_a_stream_equal_the_batch(spark, tmp_path, kind):
    feed = Feed(spark, tmp_path, _keyed_values(spark, FIRST).schema)

    def build(rows):
        if kind == "reduce":
            return streams.reduce_windows_stream(rows, ["key"], "arrival_ts", "value", 2500, 500, np.maximum, "top", delay_ms=1000)
        return streams.apply_to_windows_stream(rows, ["key"], "arrival_ts", 2500, 500, make_window_sum(2500), WINDOW_SUM_SCHEMA, ["value"], delay_ms=1000)

    feed.land(_keyed_values(spark, FIRST))
    found = feed.run(build)
    for rows in (SECOND, LAST):
        feed.land(_keyed_values(spark, rows))
    found += feed.run(build)
    values = _keyed_values(spark, FIRST + SECOND)
    if kind == "reduce":
        want = keyed.reduce_windows(values, ["key"], "arrival_ts", "value", 2500, 500, np.maximum, "top")
    else:
        want = keyed.apply_to_windows(values, ["key"], "arrival_ts", 2500, 500, make_window_sum(2500), WINDOW_SUM_SCHEMA, ["value"])
    assert rows_from(found) == rows_of(want)


def test_fold_restores_the_order_of_arrival(spark, tmp_path):
    # edits made up for the test: the fold appends digits, so any other order shows
    feed = Feed(spark, tmp_path, _keyed_values(spark, FIRST).schema)
    build = lambda rows: streams.fold_windows_stream(
        rows, ["key"], "arrival_ts", ["value"], [], 5000, 0, lambda total, row: total * 10 + row.value, T.LongType(), "digits", delay_ms=2000
    )
    for rows in ([(1, 3, 4000), (1, 1, 300), (2, 7, 100)], [(1, 2, 1000), (1, 4, 5100)], [(1, 5, 6000)], LAST):
        feed.land(_keyed_values(spark, rows))
    start = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    got = {(r.key, int((r.window_start - start(0)).total_seconds())): r.digits for r in feed.run(build)}
    assert got == {(1, 0): 123, (1, 5): 45, (2, 0): 7}
