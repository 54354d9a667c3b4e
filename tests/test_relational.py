"""Grouped sums, a filter on the sum, and the order union."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import assert_same_rows, duck, rows_of
from tidewater.plans import relational


def test_words_total_apart_by_case_and_blanks(spark):
    # tallies made up for the test: sums beyond 32 bits, a word that cancels out, and spellings that must stay apart
    rows = [("fern", 2**31), ("fern", 2**31), ("Fern", -4), ("fern ", 9), ("moss", 6), ("moss", -6), (None, 1), (None, 1), ("", 2)]
    tallies = spark.createDataFrame(rows, "word string, frequency long")
    totals = spark.sql("SELECT word, SUM(frequency) AS frequency FROM {t} GROUP BY word", t=tallies)
    assert rows_of(totals) == Counter([("fern", 2**32), ("Fern", -4), ("fern ", 9), ("moss", 0), (None, 2), ("", 2)])


def test_union_filters_each_feed_by_its_own_bound(spark):
    # orders made up for the test: every amount around both bounds in both feeds, and the same order in both
    schema = "seq long, feed string, user_id long, product string, amount int"

    def feed(name, first):
        return spark.createDataFrame([(first + n, name, 70 + n, f"p{n}", n) for n in range(-1, 5)] + [(first + 9, name, None, None, None)], schema)

    got = relational.union_orders(feed("A", 0), feed("B", 100)).select("seq", "line").collect()
    assert {r.seq for r in got} == {3, 4, 99, 100, 101} and len(got) == 5
    assert {r.line for r in got if r.seq in (4, 99)} == {"Order{user=74, product='p4', amount=4}", "Order{user=69, product='p-1', amount=-1}"}
    same = feed("A", 0)
    assert relational.union_orders(same, same).where("amount = 3").count() == 1
    assert relational.union_orders(same.union(same), same).where("amount = 3").count() == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (relational.word_frequency_sql, relational.WORD_FREQUENCY_TOTALS_SQL),
        (relational.word_frequency_having, relational.WORDS_TOTALLING_TWO_SQL),
        (relational.orders_union, relational.ORDERS_UNION_SQL),
    ],
)
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables), sql)
