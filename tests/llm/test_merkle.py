"""Merkle manifests against a plain construction over the same made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle

SCHEMA = "id long, source string, text string, proof string, node int, tree string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def _rows(sizes: dict[str | None, int]) -> list[tuple]:
    return [(100 * g + i, source, None if i % 9 == 0 else f"Text {i} é", "p", i, "t") for g, (source, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 5, "": 1, "b": 273, "é": 16, "z": 33}, {f"s{i:02}": 1 + i % 3 for i in range(20)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = _rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", merkle.record_digest("id", "source", "text"))
    proved = merkle.with_proofs(docs, "leaf", "source", "id")
    assert proved.columns == ["id", "source", "text", "node", "tree", "leaf", "subroot", "root", "proof"]
    other = merkle.record_digest("id", "source", F.lit("changed"))
    got = proved.select("id", "source", "leaf", "subroot", "root", merkle.fold("leaf", "proof").alias("folded"), merkle.fold(other, "proof").alias("wrong")).collect()
    tops = {s: _top([_leaf(*r[:3]) for r in rows if r[1] == s]) for s in sizes}
    root = _top([tops[s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((r.id, r.leaf) for r in got) == sorted((r[0], _leaf(*r[:3])) for r in rows)
    assert all(r.subroot == tops[r.source] and r.root == r.folded == root != r.wrong for r in got)


def test_repeated_rows_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, None, "", 0, "")] * 3 + [(1, "a", "x", "", 0, "")] * 40, SCHEMA)
    leaves = docs.withColumn("leaf", merkle.record_digest("id", "source", "text"))
    rows = merkle.with_proofs(leaves, "leaf", "source", "id").select("root", merkle.fold("leaf", "proof").alias("folded")).collect()
    root = _top([_top([_leaf(None, None, None)] * 3), _top([_leaf(1, "a", "x")] * 40)])
    assert [tuple(r) for r in rows] == [(root, root)] * 43
    assert merkle.with_proofs(leaves.limit(0), "leaf", "source", "id").count() == 0
