"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import encoder_for, in_byte_batches, read_tokenizer


def token_count(text: Column, tokenizer_path: str) -> Column:
    """How many tokens the tokenizer file makes of a text, as a column.

    No begin, end or other special token is added; special strings inside a text are handled as
    the tokenizer does by default. Null counts as the empty text: 0. Only the counts return from
    the Arrow function; texts are encoded in batches of similar size in characters, and long
    texts in pieces whose ends the tokenizer would cut at anyway.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(tokenizer_json)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch)
            yield pa.array([n for own in in_byte_batches(texts) for n in encoder.totals(own)], pa.int64())

    return F.arrow_udf(count, "long")(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit``.

    Every row gives one row, repeated rows too; an empty table gives an empty result.
    """
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
