"""Connected components of a graph of any size, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, remove_scratch, scratch_folder, shuffle_partitions


def _beside_least(edges: DataFrame) -> DataFrame:
    """``a, b, least``: each edge with the smallest ``b`` of its ``a``.

    The edges of a node are dealt into parts, and each part meets the minimum on
    its own, so a node with a third of all edges is no burden to one task.
    """
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(shuffle_partitions(edges.sparkSession))))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("first"))
    nodes = parts.groupBy("a").agg(F.min("first").alias("least"), F.collect_list("part").alias("parts"))
    return dealt.join(nodes.select("a", "least", F.explode("parts").alias("part")), ["a", "part"]).drop("part")


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = _beside_least(edges.union(edges.select("b", "a"))).where("b > a")
    return both.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = _beside_least(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    moved = F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
    return down.select(moved).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and
    nulls don't matter.  The component is its smallest node.  Each round is
    written to the shared work folder, so a lost executor costs one round at most,
    and a node with very many edges only ever contributes a minimum.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    links = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    path = scratch_folder(spark, "components")
    links, before = materialize(links, path), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        new = scratch_folder(spark, "components")
        links, before = materialize(_small_star(_star(links)), new), state
        remove_scratch(spark, path)
        path = new
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
