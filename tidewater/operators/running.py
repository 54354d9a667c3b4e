"""Running totals per key in a given order, one updated total for every input row.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts each key's whole history in one task, so a
key that holds a large share of the rows becomes one huge task. Instead the order is cut into
chunks: each (chunk, key) runs its own cumulative sum, which starts from a row holding the total
of the key's earlier chunks. There is at most one such row per (chunk, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .chunking import CHUNK, with_order_chunk


def running_sum(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str = "running_total",
    chunks: int | None = None,
) -> DataFrame:
    """Add ``out_col``: 64-bit sum of ``value_col`` over rows of the same key up to this row.

    ``order_col`` must be unique within a key. Null keys form one group. Null values add nothing.
    """
    key_cols = list(key_cols)
    chunked = with_order_chunk(df, order_col, chunks)
    rows = chunked.withColumns({"_amount": F.coalesce(F.col(value_col).cast("bigint"), F.lit(0)), "_carried": F.lit(False)})

    per_chunk = rows.groupBy(CHUNK, *key_cols).agg(F.sum("_amount").alias("_total"))
    earlier = Window.partitionBy(*key_cols).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(CHUNK, *key_cols, F.sum("_total").over(earlier).alias("_amount"), F.lit(True).alias("_carried"))

    up_to_row = Window.partitionBy(CHUNK, *key_cols).orderBy(F.desc("_carried"), order_col).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.unionByName(carry, allowMissingColumns=True).withColumn("_sum", F.coalesce(F.sum("_amount").over(up_to_row), F.lit(0)))
    return summed.where(~F.col("_carried")).select(*df.columns, F.col("_sum").alias(out_col))
