"""Arrival-delay profile against exact counts and ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import delays, edits, pagelog, ticks


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_exact_figures(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r.feed: r for r in delays.arrival_delay_profile(spark, tables).collect()}
    feeds = {
        "page_views": pagelog.distinct_page_views(spark, tables, ["arrival_ts", "event_time_ms"]).select(
            (F.unix_millis("arrival_ts") - F.col("event_time_ms")).alias("d")
        ),
        "edits": edits.distinct_edits(spark, tables, ["arrival_ts", "ts_ms"]).select((F.unix_millis("arrival_ts") - F.col("ts_ms")).alias("d")),
        "ticks": ticks.distinct_ticks(spark, tables).select((F.unix_millis("arrival_ts") - F.col("ts_ms")).alias("d")),
    }
    assert set(got) == set(feeds)
    for feed, frame in feeds.items():
        values = sorted(r.d for r in frame.collect())
        row = got[feed]
        assert row.records == len(values)
        assert row.delay_max_ms == values[-1]
        assert row.beyond_bound == sum(1 for v in values if v > 3000)
        for p, q in zip(delays.PERCENTILES, [row.delay_p50_ms, row.delay_p90_ms, row.delay_p99_ms]):
            below = sum(1 for v in values if v < q) / len(values)
            at_or_below = sum(1 for v in values if v <= q) / len(values)
            tolerance = 1.0 / delays.ACCURACY + 1.0 / len(values)
            assert below - tolerance <= p <= at_or_below + tolerance
