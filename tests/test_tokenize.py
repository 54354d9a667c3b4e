"""Tokenizers against a plain-Python statement of the splitting rules."""

from __future__ import annotations

import itertools
import re

import pytest

from tidewater.functions.tokenize import normalised_words, space_split, whitespace_split
from tidewater.sources.tables import read_table


def split_rule(text: str, separator: str) -> list[str]:
    """Split at every separator, drop trailing empty tokens; an empty text gives one empty token."""
    if text == "":
        return [""]
    parts = re.split(separator, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def normalised_rule(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


SPACE_RULE = " "
WHITESPACE_RULE = "[ \t\n\x0b\f\r]"


@pytest.mark.parametrize(
    "text, normalised, by_space, by_whitespace",
    [
        ("", [], [""], [""]),
        ("  ", [], [], []),
        (" a  b ", ["a", "b"], ["", "a", "", "b"], ["", "a", "", "b"]),
        ("a\tB", ["a", "b"], ["a\tB"], ["a", "B"]),
        ("Café it's x_1", ["caf", "it", "s", "x_1"], ["Café", "it's", "x_1"], ["Café", "it's", "x_1"]),
        ("山东", [], ["山东"], ["山东"]),
        ("a　b\r", ["a", "b"], ["a　b\r"], ["a　b"]),
    ],
)
def test_edge_cases(spark, text, normalised, by_space, by_whitespace):
    row = spark.createDataFrame([(text,)], "value string").select(
        normalised_words("value").alias("n"), space_split("value").alias("s"), whitespace_split("value").alias("w")
    ).first()
    assert (row.n, row.s, row.w) == (normalised, by_space, by_whitespace)


def test_null_gives_no_tokens(spark):
    row = spark.createDataFrame([(None,)], "value string").select(
        normalised_words("value").alias("n"), space_split("value").alias("s")
    ).first()
    assert row.n is None and row.s is None


def test_all_short_strings_match_the_rule(spark):
    alphabet = ["a", "B", " ", "\t", "\n", "\x0b", "\r", "　", "é"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(
        "value", normalised_words("value").alias("n"), space_split("value").alias("s"), whitespace_split("value").alias("w")
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.s == split_rule(r.value, SPACE_RULE), repr(r.value)
        assert r.w == split_rule(r.value, WHITESPACE_RULE), repr(r.value)
        assert r.n == normalised_rule(r.value), repr(r.value)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_text_table_matches_the_rule(spark, request, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "text_lines")
    rows = lines.select(
        "value", normalised_words("value").alias("n"), space_split("value").alias("s"), whitespace_split("value").alias("w")
    ).collect()
    for r in rows:
        assert r.s == split_rule(r.value, SPACE_RULE)
        assert r.w == split_rule(r.value, WHITESPACE_RULE)
        assert r.n == normalised_rule(r.value)


def test_random_texts_match_the_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("aZ_9 \t\n\x0b\x0c\r　'.,!-éÉßДжΣς山东​😀ﬁİK"))
    texts: list[str] = []

    @settings(max_examples=400, derandomize=True, suppress_health_check=list(HealthCheck))
    @given(st.text(alphabet=alphabet, max_size=30))
    def gather(text):
        texts.append(text)

    gather()
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select(
        "value", normalised_words("value").alias("n"), space_split("value").alias("s"), whitespace_split("value").alias("w")
    ).collect()
    for r in rows:
        assert r.s == split_rule(r.value, SPACE_RULE), repr(r.value)
        assert r.w == split_rule(r.value, WHITESPACE_RULE), repr(r.value)
        assert r.n == normalised_rule(r.value), repr(r.value)
