"""Connected components of a graph that is given as an edge list.

Edges are rewired until every component is a star rooted at its minimum node id, by the alternating large-star
and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with the longest path. Between iterations, edges are also merged
locally within each partition, and converged components are excluded from further iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, least

from staymart.operators.joins import broadcast_if_small, join_lookup
from staymart.operators.sets import union_all
from staymart.storage.scratch import checkpoint, checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Given two columns of bigint node ids, return ``node`` and ``root``, the minimum node id in its component.

    Roots, including isolated nodes, are omitted from the result.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    links = links.filter("node != root")
    converged = []
    while True:
        links = checkpoint(_merge_within_partitions(links))
        unconverged_roots, metrics = checkpoint_with_metrics(
            _find_unconverged_roots(links), roots=count("*")
        )
        if not metrics["roots"]:
            return union_all([links, *converged])
        unconverged_roots = broadcast_if_small(unconverged_roots, metrics["roots"])
        converged.append(join_lookup(links, unconverged_roots, ["root"], "left_anti"))
        links = _small_star(
            _large_star(join_lookup(links, unconverged_roots, ["root"], "left_semi"))
        )


def _find_unconverged_roots(links: DataFrame) -> DataFrame:
    """Find the roots of stars that share a node with another star and so are not yet complete components."""
    node_roles = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    node_stats = node_roles.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("roles")
    )
    unconverged_links = join_lookup(
        links, node_stats.filter("is_leaf AND roles > 1"), ["node"], "left_semi"
    )
    return unconverged_links.select(
        explode(array("node", "root")).alias("root")
    ).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        join_lookup(links, min_roots, ["root"], "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("lowest"))
    return join_lookup(links, min_roots, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Replace each partition's edges with stars. Any partitioning is valid, so Spark may choose the partition sizes."""

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        # Nodes are indexed by ascending id, and each starts as its own root.
        ids, endpoints = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(ids))
        while endpoints.size:
            # Union-find: attach each root to its minimum neighbour, compress paths, and keep edges between trees.
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = ids != ids[roots]
        yield pa.record_batch({"node": ids[is_leaf], "root": ids[roots][is_leaf]})

    return links.hint("rebalance", "node").mapInArrow(
        build_stars, "node bigint, root bigint"
    )
