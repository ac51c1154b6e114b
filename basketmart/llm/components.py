"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketmart.session import ensure_checkpoint_dir


def _towards_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among them and itself.

    One round links the larger neighbours, the other the smaller ones and the
    node; neither disconnects anything.  The minimum per node is aggregated
    before the join and stored, so that the join shuffles both sides anew and can
    split a node with very many neighbours.
    """
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    both = both.where("v < u").unionAll(both.select("u", F.col("u").alias("v")).distinct()) if keep_smaller else both
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    linked = both.join(least.select("u", F.least("u", "least").alias("least")).checkpoint(), "u")
    if not keep_smaller:
        linked = linked.where("v > u")
    return linked.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").distinct().checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``u, v`` for every node of ``edges`` (long columns ``u, v``): its component's smallest node.

    Smallest nodes themselves are not listed, nor are nodes without an edge to
    another node.  Rounds of star contraction, each written to the checkpoint
    folder, run until nothing changes: about log2 of the longest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, keep_smaller=False), keep_smaller=True)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges
        mark = now
