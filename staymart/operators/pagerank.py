"""Weighted PageRank as a chain of joins and aggregations.

Teleport and dangling-node mass is redistributed uniformly over all nodes. Summing that mass would
take a Spark action in every iteration. Instead one extra virtual node holds the sum: its incoming edges are
weighted to receive exactly what the other nodes are about to redistribute. An iteration is then one join and one
aggregation, and several iterations run as one query that shuffles the transition edges only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from staymart.operators.joins import broadcast_if_small, join_lookup
from staymart.storage.scratch import checkpoint, checkpoint_with_metrics

ITERATIONS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the ``id`` and ``score`` of all ``nodes``, given ``edges`` with ``source``, ``target`` and ``weight``.

    Scores start equal and sum to 1. In each iteration a node distributes the fraction ``damping`` of its score over
    its outgoing edges by weight, and the rest over all nodes. A dangling node distributes all of it over all nodes.
    """
    out_weights = edges.groupBy(col("source").alias("id")).agg(
        F.sum("weight").alias("total")
    )
    nodes, metrics = checkpoint_with_metrics(
        nodes.select("id").join(out_weights, "id", "left"), count=count("*")
    )
    transitions = checkpoint(
        _build_transition_edges(nodes, max(metrics["count"], 1), edges, damping)
    )
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS id", "share AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        scores = (
            transitions.join(
                broadcast_if_small(scores, metrics["count"] + 1), expr("source <=> id")
            )
            .groupBy(col("target").alias("id"))
            .agg(expr("sum(score * share) AS score"))
        )
    return scores.filter("id IS NOT NULL")


def _build_transition_edges(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score each ``source`` passes to each ``target``. The virtual node's id is null."""
    share = (damping * col("weight") / col("total")).alias("share")
    edge_shares = join_lookup(
        edges, nodes.withColumnRenamed("id", "source"), ["source"]
    ).select("source", "target", share)
    to_nodes = edge_shares.union(nodes.select(lit(None), "id", lit(1 / node_count)))
    teleport_share = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    to_virtual_node = (
        join_lookup(to_nodes, nodes.withColumnRenamed("id", "target"), ["target"])
        .groupBy("source")
        .agg(lit(None), F.sum(col("share") * teleport_share))
    )
    return to_nodes.union(to_virtual_node)
