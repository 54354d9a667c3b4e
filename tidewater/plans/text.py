"""Word jobs over text lines and chat messages: tokens, word counts, windowed word counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.formats import delimited_line, word_report_line
from ..functions.tokenize import normalised_words, space_split, whitespace_split
from ..operators.records import MESSAGE_KEY, distinct_records
from ..operators.windows import WINDOW_START_US, tumbling_window_start, with_window_bounds
from ..sources.tables import read_table


def tokens_with_position(lines: DataFrame, splitter: Callable[[Column], Column], id_col: str = "line_id") -> DataFrame:
    """One row per token: ``id_col``, ``pos`` (1-based among the line's tokens), ``word``."""
    exploded = lines.select(id_col, F.posexplode(splitter(F.col("value"))).alias("_pos0", "word"))
    return exploded.select(id_col, (F.col("_pos0") + F.lit(1)).cast("int").alias("pos"), "word")


def count_tokens(lines: DataFrame, splitter: Callable[[Column], Column], count_col: str = "count") -> DataFrame:
    """``word``, ``count_col``: occurrences of each distinct token over all lines."""
    words = lines.select(F.explode(splitter(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias(count_col))


def windowed_token_counts(
    lines: DataFrame, splitter: Callable[[Column], Column], size_ms: int, ts_col: str = "arrival_ts"
) -> DataFrame:
    """``window_start``, ``window_end``, ``word``, ``count`` per tumbling window of ``ts_col``."""
    tokens = tumbling_window_start(lines, ts_col, size_ms).select(
        WINDOW_START_US, F.explode(splitter(F.col("value"))).alias("word")
    )
    counts = tokens.groupBy(WINDOW_START_US, "word").agg(F.count(F.lit(1)).alias("count"))
    return with_window_bounds(counts, size_ms)


def normalised_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case ASCII word tokens of every text line, with their position in the line."""
    return tokens_with_position(read_table(spark, tables_dir, "text_lines"), normalised_words)


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens between single spaces of every text line, case and punctuation kept."""
    return tokens_with_position(read_table(spark, tables_dir, "text_lines"), space_split)


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens between single ASCII whitespace characters of every text line."""
    return tokens_with_position(read_table(spark, tables_dir, "text_lines"), whitespace_split)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts over all text lines (``word``, ``count``)."""
    return count_tokens(read_table(spark, tables_dir, "text_lines"), normalised_words)


def word_count_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the delimited word-count file: ``word count``."""
    counts = word_count(spark, tables_dir)
    return counts.select(delimited_line("word", "count").alias("line"))


def word_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts with their report line ``Word=<word> freq=<n>``."""
    counts = count_tokens(read_table(spark, tables_dir, "text_lines"), normalised_words, "frequency")
    return counts.select("word", "frequency", word_report_line("word", "frequency").alias("line"))


def word_count_verbatim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw space-separated tokens, case and punctuation kept."""
    return count_tokens(read_table(spark, tables_dir, "text_lines"), space_split)


def windowed_word_count(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Whitespace-token counts per word in tumbling windows of line arrival time."""
    return windowed_token_counts(read_table(spark, tables_dir, "text_lines"), whitespace_split, size_ms)


def distinct_messages(spark: SparkSession, tables_dir: str, topic_table: str) -> DataFrame:
    """A topic's records, each once."""
    return distinct_records(read_table(spark, tables_dir, topic_table), MESSAGE_KEY)


def message_word_count(spark: SparkSession, tables_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Space-token counts per word in tumbling windows of message arrival time."""
    return windowed_token_counts(distinct_messages(spark, tables_dir, "line_msgs"), space_split, size_ms)


def token_totals(messages: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """``window_start``, ``window_end``, ``tokens``: space tokens per tumbling window of arrival, where there are any."""
    totals = (
        tumbling_window_start(messages, "arrival_ts", size_ms)
        .where(F.col("value").isNotNull())
        .groupBy(WINDOW_START_US)
        .agg(F.sum(F.size(space_split(F.col("value"))).cast("bigint")).alias("tokens"))
        .where(F.col("tokens") > F.lit(0))
    )
    return with_window_bounds(totals, size_ms)


def windowed_token_total(spark: SparkSession, tables_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Number of space tokens per tumbling window of message arrival time."""
    return token_totals(distinct_messages(spark, tables_dir, "line_msgs"), size_ms)


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring words in a line, with how far their count exceeds chance: ``score`` is that excess over its spread."""
    words = read_table(spark, tables_dir, "text_lines").select(normalised_words(F.col("value")).alias("words"))
    places = F.sequence(F.lit(1), F.size("words") - 1)
    neighbours = F.transform(places, lambda i: F.struct(F.get("words", i - 1).alias("first_word"), F.get("words", i).alias("second_word")))
    pairs = words.where(F.size("words") > 1).select(F.inline(neighbours)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    first = pairs.groupBy("first_word").agg(F.sum("count").alias("first_count"))
    second = pairs.groupBy("second_word").agg(F.sum("count").alias("second_count"))
    every = pairs.select(F.sum("count")).scalar()
    excess = F.col("count") - F.col("first_count").cast("double") * F.col("second_count") / every
    joined = pairs.join(first, "first_word").join(second, "second_word")
    return joined.select("first_word", "second_word", "count", "first_count", "second_count", (excess / F.sqrt("count")).alias("score"))


def rising_words(messages: DataFrame, size_ms: int = 300_000, most: int = 10) -> DataFrame:
    """Per tumbling window of arrival, the ``most`` words whose count exceeds what all messages before it lead one to expect.

    ``now`` and ``before`` are a word's occurrences in the window and in all earlier ones.
    """
    words = tumbling_window_start(messages, "arrival_ts", size_ms).select(WINDOW_START_US, F.explode(normalised_words(F.col("value"))).alias("word"))
    counts = words.groupBy(WINDOW_START_US, "word").agg(F.count(F.lit(1)).alias("now"))

    def earlier(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(WINDOW_START_US).rowsBetween(Window.unboundedPreceding, -1)

    totals = counts.groupBy(WINDOW_START_US).agg(F.sum("now").alias("n"))
    totals = totals.select("*", F.sum("n").over(earlier()).alias("m")).where("m > 0")
    known = counts.select("*", F.coalesce(F.sum("now").over(earlier("word")), F.lit(0)).alias("before")).join(totals, WINDOW_START_US)
    expected = F.col("n").cast("double") * (F.col("now") + F.col("before")) / (F.col("n") + F.col("m"))
    scored = known.withColumn("expected", expected).where("now > expected")
    scored = scored.withColumn("score", (F.col("now") - F.col("expected")) / F.sqrt("expected"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(WINDOW_START_US).orderBy(F.desc("score"), "word")))
    return with_window_bounds(ranked.where(F.col("rank") <= most).select(WINDOW_START_US, "rank", "word", "now", "before", "score"), size_ms)


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that rise most in each five-minute window of chat messages."""
    return rising_words(distinct_messages(spark, tables_dir, "line_msgs"))


# Normalised word counts in SQL: lower-case, split on runs of non-[A-Za-z0-9_], drop empties.
# Full Unicode lower-casing turns U+0130 into "i" and a combining dot (U+0307), which splits the
# word; the replace spells that mapping out for engines that use the simple one.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS word
      FROM text_lines)
WHERE word <> ''
GROUP BY word
"""


def file_word_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and word: occurrences, files with the word, and occurrences times the log of its rarity among files."""
    lines = read_table(spark, tables_dir, "text_lines").select("file_name", "value")
    files = lines.select(F.count_distinct("file_name")).scalar()
    words = lines.select("file_name", F.explode(normalised_words(F.col("value"))).alias("word"))
    counts = words.groupBy("file_name", "word").agg(F.count("*").alias("count"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files_with_word"))
    score = F.col("count") * F.ln(files / F.col("files_with_word"))
    return counts.join(spread, "word").select("file_name", "word", "count", "files_with_word", score.alias("score"))

# Neighbouring words per line and how far each pair exceeds chance.
WORD_COLLOCATIONS_SQL = """
WITH l AS (SELECT list_filter(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda w: w <> '') AS words
           FROM text_lines),
n AS (SELECT words[i] AS first_word, words[i + 1] AS second_word FROM (SELECT words, unnest(range(1, len(words))) AS i FROM l)),
p AS (SELECT first_word, second_word, count(*)::BIGINT AS count FROM n GROUP BY ALL),
c AS (SELECT *, (sum(count) OVER (PARTITION BY first_word))::BIGINT AS first_count,
             (sum(count) OVER (PARTITION BY second_word))::BIGINT AS second_count, sum(count) OVER () AS every FROM p)
SELECT first_word, second_word, count, first_count, second_count,
       (count - first_count::DOUBLE * second_count / every) / sqrt(count) AS score
FROM c
"""

# The ten words per five-minute window that exceed by most what earlier messages lead one to expect.
TRENDING_WORDS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, arrival_ts, value FROM line_msgs),
t AS (SELECT (epoch_us(arrival_ts) // 300000000) * 300000000 AS s,
             unnest(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS word FROM m),
w AS (SELECT s, word, count(*)::BIGINT AS now FROM t WHERE word <> '' GROUP BY ALL),
b AS (SELECT a.s, a.word, a.now, coalesce(sum(o.now), 0)::BIGINT AS before FROM w a LEFT JOIN w o ON o.word = a.word AND o.s < a.s GROUP BY ALL),
n AS (SELECT s, sum(now) AS n, coalesce((SELECT sum(now) FROM w o WHERE o.s < w.s), 0) AS m FROM w GROUP BY s),
e AS (SELECT b.*, n.n::DOUBLE * (now + before) / (n.n + n.m) AS expected FROM b JOIN n USING (s) WHERE n.m > 0),
r AS (SELECT *, (now - expected) / sqrt(expected) AS score FROM e WHERE now > expected),
k AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY score DESC, word)::INT AS rank FROM r)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end, rank, word, now, before, score FROM k WHERE rank <= 10
"""
