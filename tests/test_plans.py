"""Physical-plan properties: scans read only what a job uses, built-in paths evaluate no
Python, aggregates combine before the shuffle, and order-dependent scans never put raw rows
through a single-partition exchange."""

from __future__ import annotations

import re

import pytest

from tidewater.plans import edits, keyed, pagelog, relational, sales, text


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        text.word_count,
        text.windowed_word_count,
        text.message_word_count,
        relational.orders_union,
        edits.user_byte_change,
        keyed.sliding_key_sum,
        keyed.custom_window_reduce,
        sales.category_snapshot_rows,
        pagelog.page_log_publish,
    ],
)
def test_no_python_in_builtin_paths(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_are_pruned(spark, sf001):
    plan = physical(edits.user_byte_change(spark, sf001))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "summary" not in schema and "title" not in schema and "diff_url" not in schema
    plan = physical(text.word_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    for df in (text.word_count(spark, sf001), keyed.sliding_key_sum(spark, sf001), edits.user_byte_change(spark, sf001)):
        plan = physical(df)
        assert "partial_" in plan
        assert "SortAggregate" not in plan


def test_order_scans_avoid_single_partition_over_raw_rows(spark, sf001):
    running = physical(sales.running_total_per_record(spark, sf001))
    late = physical(edits.channel_edit_late_rows(spark, sf001))
    for plan in (running, late):
        # the only single-partition exchange allowed is the one feeding the per-chunk carry table
        for block in plan.split("Exchange SinglePartition")[1:]:
            assert "_chunk" in block.split("\n", 3)[1] or "_chunk" in block[:600]
    assert "BroadcastHashJoin" in late
