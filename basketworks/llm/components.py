"""Connected components of a large graph given as edges.

Alternates two steps until nothing changes: every node's larger neighbours, then its
smaller ones, are linked to the smallest node in its neighbourhood. The graph shrinks to
stars around each component's smallest node in a logarithmic number of rounds. The steps are
joins with a grouped minimum, so a node with very many edges is never gathered in one task,
and each round is checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.session import ensure_checkpoint_dir


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One step. ``edges`` holds (a, b) with a > b, and so does the result."""
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = pairs.join(smallest, "a")
    linked = near.where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("low")).select(
        F.col("b").alias("a"), F.col("low").alias("b")
    )
    if not larger:
        linked = linked.unionByName(smallest.select("a", F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two bigint columns, a and b. Edges with a null end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = current.where("a != b").distinct().checkpoint()
    state = None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
        current = _link_to_smallest(_link_to_smallest(current, larger=True), larger=False).checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
