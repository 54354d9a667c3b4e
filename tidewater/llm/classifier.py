"""Text quality classifier: logistic regression on hashed word n-grams.

Features are single words, pairs of neighbouring words and pairs of word shapes (``Xx`` for ``Word``),
hashed into a fixed number of buckets. A word equal to the one before it counts as "the same again", so
that repetition looks alike whatever is repeated. Features are built as column expressions; training takes
a bounded sample of the labelled rows through follow-the-regularised-leader updates in one task, and
scoring is a sparse dot product per document with the weights, whose number the buckets bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
_BLANKS = "\x20\t\n\x0b\f\r"


def with_features(rows: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Replace ``text_col`` by ``out_col``: the bucket of every n-gram, repeats included. A null text is empty."""
    text = F.btrim(F.coalesce(text_col, F.lit("")), F.lit(_BLANKS))
    shape = text
    for letters, sign in ((r"\p{Lu}+", "X"), (r"\p{Ll}+", "x"), (r"\p{N}+", "0")):
        shape = F.regexp_replace(shape, letters, sign)
    others = [c for c in rows.columns if c != text_col]
    rows = rows.select(*others, F.split(text, f"[{_BLANKS}]+").alias("_words"), F.split(shape, f"[{_BLANKS}]+").alias("_shapes"))

    def bucket(kind: int, *parts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(kind), *parts), F.lit(BUCKETS)).cast("int")

    def pairs(kind: int, values: str) -> Column:
        again = lambda i: F.get("_words", i) == F.get("_words", i + 1)
        following = lambda i: F.when(again(i), F.lit("")).otherwise(F.get(values, i + 1))
        first = lambda v, i: F.when(again(i), F.lit("")).otherwise(v)
        return F.transform(values, lambda v, i: bucket(kind, first(v, i), following(i)))

    single = F.transform("_words", lambda w: bucket(0, w))
    return rows.select(*others, F.concat(single, pairs(1, "_words"), pairs(2, "_shapes")).alias(out_col))


def _sparse(features: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of the non-zero entries: square roots of counts, each row of length one."""
    sizes = features.map(len).to_numpy()
    rows = np.repeat(np.arange(len(features), dtype=np.int64), sizes)
    entries, counts = np.unique(rows * BUCKETS + np.concatenate(features.to_list()), return_counts=True)
    rows, buckets = np.divmod(entries, BUCKETS)
    return rows, buckets, np.sqrt(counts / sizes[rows])


def _blocks(features: pd.Series, most: int = 2_000_000) -> Iterator[pd.Series]:
    """Consecutive parts of about ``most`` n-grams, so that memory follows the longest text, not the batch."""
    ends = features.map(len).cumsum() // most
    for _, part in features.groupby(ends.to_numpy(), sort=False):
        yield part


def train(labelled: DataFrame, rate: float = 0.5, l1: float = 0.1, l2: float = 0.1) -> np.ndarray:
    """Weights learned from ``features`` and ``label`` (0 or 1), taken in the order of ``turn``; the last one is the bias.

    All rows pass through one task as a stream, so give it a bounded sample. Without rows all weights are zero.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pull, seen = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

        def weights(at) -> np.ndarray:
            lead = pull[at]
            return -np.sign(lead) * np.maximum(np.abs(lead) - l1, 0) / ((1 + np.sqrt(seen[at])) / rate + l2)

        for batch in batches:
            for features, label in zip(batch["features"], batch["label"]):
                _, buckets, values = _sparse(pd.Series([features]))
                at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
                now = weights(at)
                slope = (1 / (1 + np.exp(-now @ x)) - label) * x
                grown = seen[at] + slope * slope
                pull[at] += slope - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * now
                seen[at] = grown
        final = weights(slice(None))
        used = np.flatnonzero(final)
        yield pd.DataFrame({"bucket": used, "weight": final[used]})

    ordered = labelled.select("turn", "features", "label").repartition(1).sortWithinPartitions("turn")
    learned = ordered.mapInPandas(learn, "bucket long, weight double").toPandas()
    model = np.zeros(BUCKETS + 1)
    model[learned["bucket"].to_numpy(np.int64)] = learned["weight"]
    return model


def score(features: Column, model: np.ndarray, spark) -> Column:
    """Probability of label 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(features: pd.Series) -> pd.Series:
        weights, found = shared.value, []
        for part in _blocks(features):
            rows, buckets, values = _sparse(part)
            found.append(np.bincount(rows, weights[buckets] * values, len(part)) + weights[-1])
        return pd.Series(1 / (1 + np.exp(-np.concatenate(found)))) if found else pd.Series([], dtype=float)

    return probability(features)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 10_000,
    passes: int = 2,
) -> DataFrame:
    """Per document: ``id_col``, ``held_out`` and ``score``, the probability that its label is 1.

    A fifth of the ids, by checksum, is held out: their labels are never read. Of the other labelled
    documents about ``sample_rows``, chosen by a hash of the id, train the model, each ``passes`` times.
    Ids labelled both ways, null ids and null labels teach nothing. Empty and null texts get a score too,
    repeated rows the same one. Without usable labels every score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
    one = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), held_out.alias("held")).where("not held and label in (0, 1)")
    one = one.groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("id is not null and label = other")
    share = min(1.0, sample_rows / max(1, one.count()))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = one.where(draw < int(share * 1_000_000)).select("id", "label")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = with_features(texts.join(F.broadcast(chosen), "id"), "text", "features")
    order = F.struct(F.col("pass"), F.xxhash64("id", "pass"), F.col("id"))
    repeated = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass")).withColumn("turn", order)
    model = train(repeated)
    known = with_features(docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text")), "text", "features")
    return known.select(F.col("id").alias(id_col), "held_out", score(F.col("features"), model, docs.sparkSession).alias("score"))
