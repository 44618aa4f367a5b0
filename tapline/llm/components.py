"""Connected components of links, as repeated star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` that is not its component's smallest node.

    ``links`` has two columns of one type; their order and repeats do not matter, and
    rows with a null or with the same node twice link nothing.  Alternates the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): each step points nodes at the smallest neighbour they know, until
    every component is a star around its smallest node.  The smallest neighbours come from an
    aggregate that is combined before the shuffle, and the joins after it are plain ones that
    adaptive execution can split, so a hub with very many links does not land in one task.
    """
    one, other = links.columns
    edges = links.select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("root")
    ).where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
    edges = saved(edges.distinct(), "links")
    state = _state(edges)
    while state[0]:
        edges = saved(_small_star(_large_star(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges, to tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or itself."""
    both = edges.union(edges.select("root", "node"))
    smallest = both.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
    joined = both.join(smallest, F.col("node") == F.col("of")).where(F.col("root") > F.col("node"))
    return joined.select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
    moved = edges.join(smallest, F.col("node") == F.col("of")).select(
        F.col("root").alias("node"), F.col("least").alias("root")
    )
    kept = smallest.select(F.col("of").alias("node"), F.col("least").alias("root"))
    return moved.where(F.col("node") != F.col("root")).union(kept).distinct()
