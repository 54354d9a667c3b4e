"""Editor sessions, products ordered together and word relevance against plain statements of them."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.conftest import assert_same_rows, duck
from tidewater.plans import edits, relational, text


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_and_product_pairs_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_rows(edits.editor_sessions(spark, tables), duck(tables), edits.EDITOR_SESSIONS_SQL)
    assert_same_rows(edits.editor_reverts(spark, tables), duck(tables), edits.EDITOR_REVERTS_SQL)
    assert_same_rows(text.word_collocations(spark, tables), duck(tables), text.WORD_COLLOCATIONS_SQL)
    assert_same_rows(text.trending_words(spark, tables), duck(tables), text.TRENDING_WORDS_SQL)
    assert_same_rows(edits.most_edited_pages(spark, tables), duck(tables), edits.MOST_EDITED_PAGES_SQL)
    assert_same_rows(relational.products_ordered_together(spark, tables), duck(tables), relational.PRODUCTS_ORDERED_TOGETHER_SQL)


def test_word_relevance(spark, odd):
    from tidewater.sources.tables import read_table

    counts = {(r.file_name, r.word): r for r in text.file_word_relevance(spark, odd).collect()}
    totals: Counter = Counter()
    spread = Counter(word for _, word in counts)
    files = read_table(spark, odd, "text_lines").select("file_name").distinct().count()
    for (_, word), r in counts.items():
        totals[word] += r["count"]
        assert r.files_with_word == spread[word] and math.isclose(r.score, r["count"] * math.log(files / spread[word]), abs_tol=1e-12)
    assert totals == {r.word: r["count"] for r in text.word_count(spark, odd).collect()}


def test_core_editors_by_peeling(spark, odd):
    from tidewater.sources.tables import read_table

    links = {((r.user_name,), (r.channel, r.title)) for r in read_table(spark, odd, "edit_events").collect() if r.user_name is not None}
    around: dict = {}
    for editor, page in links:
        around.setdefault(editor, set()).add(page)
        around.setdefault(page, set()).add(editor)
    pages, core, k = {e: len(around[e]) for e, _ in links}, {}, 0
    while around:  # take away whoever has the fewest links left
        least = min(around, key=lambda node: len(around[node]))
        k = core[least] = max(k, len(around[least]))
        for other in around.pop(least):
            around[other].discard(least)
    rows = edits.core_editors(spark, odd).collect()
    assert {(r.user_name, r.pages, r.core) for r in rows} == {(*e, n, core[e]) for e, n in pages.items()} and len(rows) == len(pages)


def test_core_editors_of_a_chain_settle_early(spark, tmp_path):
    import datetime as dt

    from tidewater.sources.tables import SCHEMAS

    # Edits made up for the test: each page has two editors in a row, so what the ends lack travels to the middle.
    edit = {"ts_ms": 0, "arrival_ts": dt.datetime(2026, 1, 1), "channel": "#c", "diff_url": "", "is_minor": False, "is_bot": False, "is_new": False}
    rows = [edit | {"edit_id": i, "title": f"page {i // 2}", "user_name": f"editor {(i + 1) // 2}"} for i in range(40)]
    columns = SCHEMAS["edit_events"].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["edit_events"]).write.parquet(f"{tmp_path}/edit_events.parquet")
    cores = edits.core_editors(spark, str(tmp_path), max_rounds=12).collect()
    assert {(r.user_name, r.pages, r.core) for r in cores} == {(f"editor {i}", 2 if 0 < i < 20 else 1, 1) for i in range(21)}


def test_loops_over_a_table_stop_or_fail(spark):
    from pyspark.sql import functions as F

    from tidewater.operators.iterate import RoundLimitExceeded, iterate_table

    # a chain made up for the test: every round hands the smallest number one place further
    chain = spark.createDataFrame([(i, i + 5) for i in range(6)], "place long, low long")

    def step(rows):
        before = rows.select((F.col("place") + 1).alias("place"), F.col("low").alias("other"))
        return rows.join(before, "place", "left").select("place", F.least("low", "other").alias("low"), F.coalesce(F.col("other") < F.col("low"), F.lit(False)).alias("changed"))

    assert {r.low for r in iterate_table(chain, step, 6).collect()} == {5}
    with pytest.raises(RoundLimitExceeded):
        iterate_table(chain, step, 5)
