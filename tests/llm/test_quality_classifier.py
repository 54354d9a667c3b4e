"""The quality classifier on made-up texts: accuracy on held-out documents, odd rows, empty tables."""

from __future__ import annotations

import random
import zlib

import numpy as np

from tidewater.llm import classifier

DOCS, LABELS = "doc_id long, text string, label string, features int", "doc_id long, quality int, score double"


def _sample(seed: int, rows: int = 400) -> tuple[list, list]:
    """Invented prose, of which every third text is junk: shouted, littered with signs, or one word again and again."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(rows):
        text = draw.choices(words, k=draw.randint(20, 60))
        if i % 3 == 0:
            text = [[w.upper() + "!!" for w in text], [w + "&&" for w in text], [draw.choice(words)] * 40][i // 3 % 3]
        docs.append((i, " ".join(text), "x", i))
        labels.append((i, int(i % 3 != 0), 0.5))
    return docs, labels


def test_held_out_documents_are_told_apart(spark):
    docs, labels = _sample(3)
    odd = [(1000, None, None, None), (1001, "", "", 0), (1002, " \n\t", "", 0), (1003, "word " * 200_000, "", 0), (None, "no id", "", 0), (5, docs[5][1], "x", 5)]
    marks = [*labels, (1000, None, None), (None, 1, None), (7, 1 - labels[7][1], None), (8, 9, None)]
    scored = classifier.score_quality(spark.createDataFrame(docs + odd, DOCS).repartition(3), spark.createDataFrame(marks, LABELS), "quality")
    rows = scored.collect()
    assert scored.columns == ["doc_id", "held_out", "score"] and len(rows) == len(docs + odd)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert len(held) > 50 and np.mean([(r.score >= 0.3) == (r.doc_id % 3 != 0) for r in held]) >= 0.95
    assert len({r.score for r in rows if r.doc_id == 5}) == 1


def test_held_out_labels_are_never_read(spark):
    docs, labels = _sample(4, 150)
    flipped = [(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q, s) for i, q, s in labels]
    first, second = (
        {r.doc_id: r.score for r in classifier.score_quality(spark.createDataFrame(docs, DOCS), spark.createDataFrame(x, LABELS), "quality").collect()}
        for x in (labels, flipped)
    )
    assert first == second


def test_without_labels_or_documents(spark):
    docs, none = spark.createDataFrame(_sample(5, 5)[0], DOCS), spark.createDataFrame([], LABELS)
    assert {r.score for r in classifier.score_quality(docs, none, "quality").collect()} == {0.5}
    assert classifier.score_quality(docs.limit(0), none, "quality").count() == 0
