"""Word jobs: counts, positions, windows and the file layouts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_tokenize import SPACE_RULE, WHITESPACE_RULE, normalised_rule, split_rule
from tidewater.plans import text
from tidewater.sinks import write_delimited, write_lines
from tidewater.sources.tables import read_table

FOLDERS = ["sf001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_count_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(text.word_count(spark, tables), duck(tables), text.WORD_COUNT_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_positions_and_counts_agree(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = read_table(spark, tables, "text_lines").select("line_id", "value").collect()
    for job, rule in [
        (text.normalised_tokens, normalised_rule),
        (text.space_tokens, lambda v: split_rule(v, SPACE_RULE)),
        (text.whitespace_tokens, lambda v: split_rule(v, WHITESPACE_RULE)),
    ]:
        want = Counter((r.line_id, i + 1, w) for r in lines for i, w in enumerate(rule(r.value)))
        assert rows_of(job(spark, tables)) == want
    counts = text.word_count(spark, tables).agg(F.sum("count")).first()[0]
    assert counts == sum(len(normalised_rule(r.value)) for r in lines)
    verbatim = Counter(w for r in lines for w in split_rule(r.value, SPACE_RULE))
    assert rows_of(text.word_count_verbatim(spark, tables)) == Counter(verbatim.items())


def test_word_count_ignores_input_case(spark):
    # lines made up for the test
    lines = spark.createDataFrame([(1, "The the THE tHe"), (2, "a A")], "line_id long, value string")
    counts = text.count_tokens(lines, text.normalised_words)
    assert rows_of(counts) == Counter([("the", 4), ("a", 2)])


def test_file_lines_and_report(spark, sf001):
    counts = {r.word: r["count"] for r in text.word_count(spark, sf001).collect()}
    lines = {r.line for r in text.word_count_file_lines(spark, sf001).collect()}
    assert lines == {f"{w} {c}" for w, c in counts.items()}
    report = text.word_count_report(spark, sf001).collect()
    assert {r.word: r.frequency for r in report} == counts
    assert all(r.line == f"Word={r.word} freq={r.frequency}" for r in report)


def test_delimited_file_is_plain_and_refuses_overwrite(spark, tmp_path):
    counts = spark.createDataFrame([("the", 22), ("a,b", 1), ("", 3)], "word string, count long")
    out = str(tmp_path / "counts")
    write_delimited(counts, out)
    written = sorted(spark.read.text(out).collect(), key=lambda r: r.value)
    assert [r.value for r in written] == [" 3", "a,b 1", "the 22"]
    with pytest.raises(Exception):
        write_delimited(counts, out)


def test_report_replaces_earlier_output(spark, tmp_path):
    out = str(tmp_path / "report")
    first = spark.createDataFrame([("Word=a freq=1",)], "line string")
    second = spark.createDataFrame([("Word=b freq=2",)], "line string")
    write_lines(first, "line", out, replace=True)
    write_lines(second, "line", out, replace=True)
    assert [r.value for r in spark.read.text(out).collect()] == ["Word=b freq=2"]


def _window_start(ts: dt.datetime, size_ms: int) -> dt.datetime:
    us = int((ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts).timestamp() * 1_000_000)
    start = us - us % (size_ms * 1000)
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)


@pytest.mark.parametrize("folder", FOLDERS)
def test_windowed_word_count_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    lines = read_table(spark, tables, "text_lines").collect()
    want = Counter()
    for r in lines:
        start = _window_start(r.arrival_ts, 5000)
        for w in split_rule(r.value, WHITESPACE_RULE):
            want[(start, w)] += 1
    got = {(r.window_start, r.word): (r["count"], r.window_end) for r in text.windowed_word_count(spark, tables).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert all(end - start == dt.timedelta(seconds=5) for (start, _), (_, end) in got.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_jobs_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    msgs = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in read_table(spark, tables, "line_msgs").collect()}
    words, totals = Counter(), Counter()
    for r in msgs.values():
        if r.value is None:
            continue
        start = _window_start(r.arrival_ts, 10_000)
        tokens = split_rule(r.value, SPACE_RULE)
        for w in tokens:
            words[(start, w)] += 1
        totals[start] += len(tokens)
    got_words = {(r.window_start, r.word): r["count"] for r in text.message_word_count(spark, tables).collect()}
    assert got_words == dict(words)
    got_totals = {r.window_start: r.tokens for r in text.windowed_token_total(spark, tables).collect()}
    assert got_totals == {k: v for k, v in totals.items() if v > 0}


def test_text_files_count_like_the_table(spark, odd, tmp_path):
    from tidewater.sources.tables import read_text_file

    lines = read_table(spark, odd, "text_lines").select("value").where("value NOT LIKE '%\\r%' AND value NOT LIKE '%\\n%'")
    folder = str(tmp_path / "text")
    lines.write.text(folder)
    from_files = text.count_tokens(read_text_file(spark, folder), text.normalised_words)
    assert rows_of(from_files) == rows_of(text.count_tokens(lines, text.normalised_words))
