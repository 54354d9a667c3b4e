"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two rewrites that keep the components: every node hands its larger neighbours to
    its smallest one, then does the same with the smaller ones. The table turns into stars
    within logarithmically many rounds; each round is checkpointed. Smallest neighbours are
    found by a combining aggregate and joined back, so that a node with very many links is
    never gathered in one task. Null ends are left out, and so are links from a node to itself.
    """
    checkpoint_dir(links.sparkSession)
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ordered = ordered.checkpoint()
    state = None
    while True:
        both = ordered.union(ordered.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        handed = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        ordered = handed.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = ordered.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            break
        state = now
    stars = ordered.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(ordered.select(F.col("v"), F.col("v")).distinct())
