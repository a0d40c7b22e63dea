"""Connected components of graphs that are too large for one machine.

Alternating star steps link every node to the smallest node in sight: first its
larger neighbours, then its smaller ones.  Paths shorten by a factor each time,
so a long chain takes few rounds, and the loop ends only when nothing changes.
Minima are combined before the shuffle, so a hub shared by a third of all rows
is no burden.  Edges are checkpointed each round to the shared checkpoint
folder, which keeps lineage flat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerscope.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour (or itself)."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a") \
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a") \
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")) \
        .where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one orderable type).

    A component is named by its smallest node.  Edges with a NULL end and loops
    link nothing; a node with loops only is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    nodes = edges.where("a = b").select("a", "b").distinct()
    links = edges.where("a != b") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = nodes.union(links).checkpoint()
    nodes, links = edges.where("a = b"), edges.where("a != b")
    state = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("a"), "b").union(nodes)
    return links.union(roots).groupBy("a").agg(F.min("b").alias("b")) \
        .select(F.col("a").alias("node"), F.col("b").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, group_id) for every left node that has an edge; both columns are text, and a
    group is named by its smallest left value."""
    pairs = edges.select(F.concat(F.lit("0"), left).alias("l"), F.concat(F.lit("1"), right).alias("r"))
    return connected_components(pairs).where(F.col("node").startswith("0")).select(
        F.substring("node", 2, 2**31 - 1).alias(left),
        F.substring("component", 2, 2**31 - 1).alias("group_id"))
