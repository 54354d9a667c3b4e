"""Packing of tokenised documents into fixed-length training sequences.

Harmonic packing: a document's tokens are cut into full sequences, then into power-of-two
lengths, then one short tail. Pieces of length ``n`` belong to the class whose sequences take
exactly ``capacity // n`` of them, so a piece's place follows from its number within its class
alone. Tasks number their own pieces; only counts per task and class are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tokenizing import encoder_for, in_byte_batches, read_tokenizer
from tidewater.session import checkpoint_dir

#: A tail is shorter than this; longer rests are cut at powers of two.
SHORTEST_CUT = 64


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Lengths, longest first, into which a document of ``n_tokens`` is cut."""
    full, rest = divmod(n_tokens, capacity)
    lengths = [capacity] * full
    cut = 1 << (capacity - 1).bit_length()
    while cut > SHORTEST_CUT:
        cut //= 2
        if rest >= cut:
            lengths.append(cut)
            rest -= cut
    return lengths + [rest] * (rest > 0)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece, with its token ids (little-endian unsigned 32-bit), task and number within task and length."""
    tokenizer_json = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, nth long"
    arrow = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()), ("doc_tokens", pa.int64())]
        + [("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json, ids=True)
        task, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for texts in in_byte_batches(t.as_py() or "" for t in batch.column(1)):
                rows = []
                for ids in encoder.totals(texts):
                    ids, doc_id, start = ids + end, next(doc_ids), 0
                    total = len(ids) // 4
                    for length in piece_lengths(total, capacity):
                        nth = seen[length] = seen.get(length, -1) + 1
                        rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)], task, nth))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens (a power of two).

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset`` in that sequence, gapless
    from 0. A document's tokens are its text's, then ``end_id``; null is the empty text. Repeated
    rows are packed as documents of their own. An empty table gives no rows.

    The pieces are written once to the shared checkpoint folder, so that the places computed from
    their numbers hold even if executors are lost later.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/packing-{uuid4().hex}"
    tokenised_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    # One row per task and length: at most (SHORTEST_CUT + log2(capacity)) rows for each task.
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    by_length = Window.partitionBy("length")
    before = by_length.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = F.floor(F.lit(capacity) / F.col("length")).cast("long")
    ranks = counts.select(
        "task",
        "length",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        per_bin.alias("per_bin"),
        F.floor(F.sum("n").over(by_length) / per_bin).cast("long").alias("full_bins"),
    )
    # Sequence ids of a length start where those of the shorter lengths end; one row per length.
    firsts = ranks.select("length", "full_bins").distinct()
    firsts = firsts.select(
        "length",
        F.coalesce(F.sum("full_bins").over(Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first_bin"),
        F.sum("full_bins").over(Window.partitionBy()).alias("all_bins"),
    )
    numbered = pieces.join(F.broadcast(ranks.join(firsts, "length")), ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    out = ["doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "ids"]
    bin_no = F.floor(F.col("rank") / F.col("per_bin")).cast("long")
    full = numbered.where(bin_no < F.col("full_bins")).select(
        *out, (F.col("first_bin") + bin_no).alias("sequence_id"), (F.col("rank") % F.col("per_bin") * F.col("length")).alias("offset")
    )
    # What fills no sequence of its class: under one sequence per length, so a bounded number of rows
    # whatever the input. Longest first, powers of two end exactly at the capacity; a sequence of
    # tails is closed before its last tail could cross it.
    tail = F.col("length") < SHORTEST_CUT
    room = F.when(tail, capacity - SHORTEST_CUT + 2).otherwise(capacity)
    order = [F.col("length").desc(), "task", "nth"]
    rest = numbered.where(bin_no >= F.col("full_bins")).withColumn("tail", tail)
    rest = rest.withColumn("at", F.sum("length").over(Window.partitionBy("tail").orderBy(*order)) - F.col("length"))
    rest = rest.withColumn("bin", F.floor(F.col("at") / room).cast("long"))
    rest = rest.select(
        *out,
        (F.col("all_bins") + 2 * F.col("bin") + F.col("tail").cast("long")).alias("sequence_id"),
        (F.col("at") - F.min("at").over(Window.partitionBy("tail", "bin"))).alias("offset"),
    )
    return full.unionByName(rest)
