"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits also have similar numbers of set bits, in the whole and in
each quarter. Distinct fingerprints are therefore laid out in tiles by their four quarter
counts, and only tiles whose counts differ by no more than the allowed distance are compared,
exactly, by exclusive-or and bit counts over whole tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.session import checkpoint_dir

#: About how many fingerprints a tile holds.
TILE = 1024


def simhash(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """The 64-bit fingerprint of a text, as a signed long.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Each
    shingle of ``shingle_words`` words, repeats included, is hashed by XXH64; a bit is set if it is
    set in over half of the hashes. Texts with fewer words have one shingle, texts without a
    word (and null) the fingerprint 0.
    """

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            out = np.zeros(len(batch), "<i8")
            for row, text in enumerate(batch):
                words = (text.as_py() or "").encode().lower().split()
                if not words:
                    continue
                runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
                hashes = np.array([xxh64_intdigest(run, seed) for run in map(b" ".join, runs)], "<u8")
                ones = np.zeros(64, np.int64)
                for at in range(0, len(hashes), 65_536):
                    part = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones += part.sum(axis=0, dtype=np.int32)
                out[row] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0]
            yield pa.array(out)

    return F.arrow_udf(fingerprints, "long")(text)


def _quarter_counts(fingerprint: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(0xFFFF)).cast("int") for i in range(4)]


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the pairs ``i, j`` do, at most one per node."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            own = np.flatnonzero(label != np.arange(n))
            return own, label[own]
        label = new


def close_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``fp``) within ``distance`` bits of each other.

    Chains of links lead from a fingerprint to every close one; pairs that follow from others are
    left out, so a group of thousands of close fingerprints does not give millions of rows.
    """
    checkpoint_dir(fingerprints.sparkSession)
    cell = F.array(*_quarter_counts(F.col("fp")))
    placed = fingerprints.select("fp", cell.alias("cell"))
    # A crowded cell is split into tiles of about the same size, by a hash.
    crowds = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = placed.join(crowds, "cell").withColumn("tile", F.pmod(F.xxhash64("fp"), F.col("tiles")))
    tiles = placed.groupBy("cell", "tile").agg(F.collect_list("fp").alias("fps")).checkpoint()

    # Each pair of cells is met from one side only: offsets whose first non-zero part is positive, and zero.
    near = range(-distance, distance + 1)
    steps = [s for s in product(near, repeat=4) if sum(map(abs, s)) <= distance and s >= (0, 0, 0, 0)]
    steps = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    moved = F.zip_with("cell", "step", lambda c, s: c + s)
    left = tiles.withColumn("step", F.explode(steps)).select(
        moved.alias("cell"), F.col("tile").alias("left_tile"), F.col("fps").alias("left_fps"), (F.array_max(F.transform("step", F.abs)) == 0).alias("same")
    )
    pairs = left.join(tiles, "cell").where("not same or left_tile <= tile").select("left_fps", "fps")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in zip(frame.left_fps, frame.fps, strict=True):
                a, b = np.asarray(a, "i8"), np.asarray(b, "i8")
                found = [
                    (i + at, j)
                    for at in range(0, len(a), TILE)
                    for i, j in [np.nonzero(np.bitwise_count((a[at : at + TILE, None] ^ b[None, :]).view("u8")) <= distance)]
                ]
                i, j = (np.concatenate(x) for x in zip(*found, strict=True))
                if len(i):
                    both, place = np.unique(np.concatenate([a, b]), return_inverse=True)
                    i, j = _spanning(place[i], place[len(a) + j], len(both))
                    if len(i):
                        yield pd.DataFrame({"a": both[i], "b": both[j]})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document its ``fingerprint`` (signed long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; a component is
    everything reachable over such links, named by its smallest id. All documents without a
    word share the fingerprint 0 and are linked like any others. Repeated rows stay repeated; a
    null id takes part, but never names a component unless all ids in it are null.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col), simhash(F.col(text_col), shingle_words).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min(id_col).alias("first_id")).checkpoint()
    members = connected_components(close_fingerprints(distinct, distance)).withColumnRenamed("node", "fp")
    classes = distinct.join(members, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(id_col, F.col("fp").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id, directly or over others."""
    found = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    return docs.join(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
