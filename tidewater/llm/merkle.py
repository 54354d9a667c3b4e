"""Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

The rows of a group are the leaves of a tree in which every 16 consecutive nodes hash to a parent, until
one node is left; the groups' top nodes are the leaves of a last tree, whose top is the root. Whoever
holds the root can check any row with that row's proof alone, and a changed group changes only its own
subtree.

Level by level, lag and lead columns of fixed offsets hold the siblings of a node. They look no further than
its run of up to 16 nodes, so its slot and the run's length mask them, and the first child of a run hashes
the parent. Runs are small whatever the size of a group, so no task holds a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.running import running_sum

FANOUT = 16
_PROOF = "array<struct<left:string,right:string>>"


def record_digest(*values: Column | str) -> Column:
    """Lower-case hex SHA-256 of a row's values: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest leads to with its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _placed(nodes: DataFrame) -> DataFrame:
    """Replace ``order`` by ``place``, the number of nodes before this one in its tree."""
    counted = running_sum(nodes.withColumn("one", F.lit(1)), ["tree"], "order", "one", "place")
    return counted.withColumn("place", F.col("place") - 1).drop("one", "order").checkpoint()


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the node's ``run``, the siblings ``left`` and ``right`` of it, and whether it is the ``top`` of its tree."""
    nodes = nodes.withColumn("run", F.floor(F.col("place") / FANOUT))
    run = Window.partitionBy("tree", "run").orderBy("place")
    left = [F.lag("node", k).over(run) for k in range(FANOUT - 1, 0, -1)]
    right = [F.lead("node", k).over(run) for k in range(1, FANOUT)]
    nodes = nodes.select("*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))
    return nodes.withColumn("top", (F.col("place") == 0) & (F.col("right") == ""))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (``tree, place, node``) of every level, from the leaves up to one node per tree."""
    levels, last = [leaves], leaves.agg(F.max("place")).first()[0] or 0
    while last > 0:
        first = _with_siblings(levels[-1]).where(F.col("place") % FANOUT == 0)
        parent = F.when(F.col("top"), F.col("node")).otherwise(F.sha2(F.concat("node", "right"), 256))
        levels.append(first.select("tree", F.col("run").alias("place"), parent.alias("node")).checkpoint())
        last //= FANOUT
    return levels


def _proved(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``proof``, ``subroot`` and ``root``; ``tops`` has the last two and what follows, per tree."""

    def below(above: DataFrame, level: DataFrame) -> DataFrame:
        above = above.select(F.col("tree"), F.col("place").alias("run"), F.col("proof").alias("upper"), "subroot", "root")
        own = F.when(F.col("top"), F.array().cast(_PROOF)).otherwise(F.array(F.struct("left", "right")))
        joined = _with_siblings(level).join(above, ["tree", "run"])
        return joined.select(*level.columns, F.concat(own, "upper").alias("proof"), "subroot", "root")

    return reduce(below, reversed(levels[:-1]), levels[-1].join(tops, "tree"))


def with_proofs(rows: DataFrame, leaf_col: str, group_col: str, order_col: str) -> DataFrame:
    """Add ``subroot`` (top of the row's group), ``root`` (of all groups) and ``proof`` to every row.

    ``leaf_col`` holds digests such as ``record_digest`` makes. Within a group rows are ordered by ``order_col``,
    rows that tie by their digest; groups are ordered by value; nulls come first and are a group of their
    own. A proof lists per level the concatenated digests left and right of the row's node. A group of one row has
    that row's digest as its top. Repeated rows are leaves of their own. Other columns stay as they are, but for
    those named like an added one, which are replaced. An empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    nodes = rows.select(
        F.struct(F.col(group_col).alias("group")).alias("tree"),
        F.struct(F.col(order_col).alias("by"), F.col(leaf_col).alias("leaf")).alias("order"),
        F.col(leaf_col).alias("node"),
        F.struct(*kept).alias("row"),
    )
    levels = _levels(_placed(nodes.checkpoint()))
    groups = levels[-1].select(F.struct(F.lit(0).alias("group")).alias("tree"), F.col("tree").alias("order"), "node", F.col("tree").alias("of"))
    upper = _levels(_placed(groups))
    root = upper[-1].select("tree", F.array().cast(_PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    tops = _proved(upper, root).select(F.col("of").alias("tree"), "proof", F.col("node").alias("subroot"), "root")
    return _proved(levels, tops).select("row.*", "subroot", "root", "proof")
