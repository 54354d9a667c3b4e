"""Fixed schemas of the feeds the jobs consume, and readers that apply them.

Every reader passes an explicit schema, so nothing is inferred and a column of an unexpected
type fails at read time instead of deep inside a job. Readers select only what the schema names;
Catalyst prunes further to the columns a job actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

EDIT_EVENT = T.StructType(
    [
        T.StructField("edit_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("byte_diff", T.IntegerType()),
        T.StructField("summary", T.StringType()),
        T.StructField("diff_url", T.StringType()),
        T.StructField("is_minor", T.BooleanType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("is_new", T.BooleanType()),
    ]
)

TEXT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CATEGORY_AMOUNT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

SHOP_ORDER = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.IntegerType()),
    ]
)

WORD_TALLY = T.StructType([T.StructField("word", T.StringType()), T.StructField("frequency", T.LongType())])

KEYED_VALUE = T.StructType(
    [
        T.StructField("key", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

COUNTDOWN_START = T.StructType([T.StructField("start_id", T.LongType()), T.StructField("value", T.LongType())])

SCHEMAS: dict[str, T.StructType] = {
    "page_log_msgs": MESSAGE,
    "line_msgs": MESSAGE,
    "tick_msgs": MESSAGE,
    "edit_events": EDIT_EVENT,
    "text_lines": TEXT_LINE,
    "category_amounts": CATEGORY_AMOUNT,
    "shop_orders": SHOP_ORDER,
    "word_tallies": WORD_TALLY,
    "keyed_values": KEYED_VALUE,
    "countdown_starts": COUNTDOWN_START,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet file or folder per table)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its fixed schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(*schema.fieldNames())


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line (no other column is inferred)."""
    return spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(path)
