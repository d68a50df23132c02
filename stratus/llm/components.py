"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it sees."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select("b", "least").union(least).toDF("a", "b").filter("a <> b")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``, root being the component's smallest node.

    Each round keeps at most as many edges as it got, and minima are taken before the shuffle, so
    a node with very many neighbours costs no more than others. It ends when a round changes
    nothing; the rounds grow with the logarithm of the graph. Loops and repeated edges are
    ignored; a node without an edge to another has no row.
    """
    edges = stored(edges.toDF("a", "b").filter("a <> b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
        state = now
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "edges")
