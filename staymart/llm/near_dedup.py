"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF word shingles.

1. Compute each shingle's document frequency across the corpus. Documents with too much weight on unique
   shingles cannot reach the similarity threshold, so they are pruned before signatures are computed.
2. Compute and band the remaining signatures. Documents that match in a band share a *bucket* and are candidates.
3. Verify candidates by exact weighted Jaccard similarity in size-bounded groups (*tiles*). Each document is first
   compared with its *home*, the most representative document in any of its buckets. This resolves a cluster of any
   size in linear time if it has a central document. Only buckets that still span several clusters are compared
   further, tile by tile, so no edge is lost; that pass is quadratic in the near misses that weight bounds cannot
   prune. Each tile returns a spanning forest rather than all matching pairs.
4. Compute the connected components of the similarity graph to get the clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.llm.census import DocumentBlocks, BlockLayout, count_occurrences
from staymart.llm.corpus import MAX_DOC_ID, document_key, to_keyed_docs, coalesce_empty
from staymart.llm.weighted_minhash import (
    SparseVectors,
    hash_bands,
    compute_minhash_signature,
)
from staymart.llm.words import WordBatch, find_run_starts
from staymart.operators.components import connected_components
from staymart.operators.joins import join_lookup
from staymart.storage.scratch import checkpoint, checkpoint_with_metrics

_SKETCH_TYPE = pa.struct(
    {
        "own_share": pa.float64(),
        "total": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "keys": pa.binary(),
        "weights": pa.binary(),
    }
)
_KEY_TYPE = pa.struct({"id": pa.int64(), "content": pa.int64()})
_SKETCH_ROW_SCHEMA = pa.schema(
    {
        "key": _KEY_TYPE,
        "node": pa.int64(),
        "tie_break": pa.int64(),
        "sketch": _SKETCH_TYPE,
    }
)
_SKETCH_OVERHEAD = 1024
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity, LSH and partition size settings for near-duplicate detection.

    In a corpus of N documents, a shingle's TF-IDF weight is (1 + ln tf)(1 + ln((N + s) / (df + s))), where
    s = ``idf_smoothing`` * N. Smoothing in proportion to corpus size down-weights boilerplate without letting
    duplicates down-weight the shingles they have in common. With the default banding, the false negative rate
    for a pair at the threshold is 1 in 20,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    idf_smoothing: float = 0.05
    bands: int = 25
    band_rows: int = 5
    layout: BlockLayout = BlockLayout()
    tile_bytes: int = 4 << 20

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, num_docs: int
    ) -> np.ndarray:
        smoothing = self.idf_smoothing * num_docs
        idf = 1 + np.log((num_docs + smoothing) / (doc_freqs + smoothing))
        return ((1 + np.log(term_freqs)) * idf).astype(np.float32)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``class_size`` for each row of ``docs``.

    Identical and similar texts are clustered transitively, ignoring case and punctuation. Only the ``doc_id``
    and ``text`` columns are used.

    Texts shorter than one shingle match only exact duplicates, and null text is treated as empty. Long texts are
    not truncated. Duplicate rows are counted separately. ``class_id`` is null only if every id in the cluster is
    null. Rows are not clustered just because they share an id. Empty input returns no rows.
    """
    members = _assign_clusters(docs, config)
    doc_id, class_id = (
        nullif(col(key).id, lit(MAX_DOC_ID)) for key in ("key", "first")
    )
    return members.select(
        doc_id.alias("doc_id"), class_id.alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`cluster_near_duplicates` cluster: the lowest-id row, with all its columns."""
    canonical_keys = _assign_clusters(docs, config).where("key = first").select("key")
    return (
        to_keyed_docs(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("doc.*")
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, the smallest key in its cluster (``first``) and ``class_size``."""
    sketched_docs = checkpoint(_sketch_documents(docs, config))
    sketches = checkpoint(
        sketched_docs.where("sketch IS NOT NULL")
        .select("node", "sketch")
        .dropDuplicates(["node"])
    )
    components = connected_components(_build_similarity_edges(sketches, config))
    # Documents without a sketch count as exact duplicates only if two independent hashes match.
    cluster_key = struct(
        coalesce("root", "node"), when(isnull("sketch"), col("tie_break")).otherwise(0)
    )
    members = checkpoint(
        join_lookup(sketched_docs, components, ["node"], "left").select(
            "key", cluster_key.alias("group")
        )
    )
    clusters = members.groupBy("group").agg(
        F.min("key").alias("first"), count("*").alias("class_size")
    )
    return join_lookup(members, clusters, ["group"])


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its text hash (``node``) and a ``sketch`` if it could have a near duplicate."""
    text = coalesce_empty("text")
    hashes = (xxhash64(text).alias("node"), xxhash64(lit(1), text).alias("tie_break"))
    blocks = DocumentBlocks.of(
        docs.select("doc_id", "text", document_key().alias("key"), *hashes),
        config.layout,
    )
    exchange = blocks.census(key_bytes=5, most_count=blocks.documents)

    def hash_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.normalized(block["text"])
        in_bounds = words.window_fits(config.shingle_words)
        return (
            words.window_hashes(config.shingle_words)[in_bounds],
            words.owners[in_bounds],
        )

    def report_shingles(block: pa.Table, _: None) -> pa.Table:
        fingerprints, doc_indices = hash_shingles(block)
        return exchange.report(block, exchange.keys(fingerprints), doc_indices)

    def sketch_block(num_docs: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints, doc_indices, term_freqs = count_occurrences(*hash_shingles(block))
        doc_freqs = exchange.shared(responses).counts_of(exchange.keys(fingerprints))
        weights = config.weights(term_freqs, doc_freqs, num_docs)
        sketches = _sketch_texts(
            len(block), fingerprints, doc_indices, weights, doc_freqs > 1, config
        )
        columns = [
            block["key"],
            block["node"],
            block["tie_break"],
            pa.array(sketches, _SKETCH_TYPE),
        ]
        return pa.table(columns, schema=_SKETCH_ROW_SCHEMA)

    return blocks.apply(
        partial(sketch_block, blocks.documents),
        from_arrow_schema(_SKETCH_ROW_SCHEMA),
        exchange.take(blocks, report_shingles),
    )


def _sketch_texts(
    num_docs: int,
    keys: np.ndarray,
    doc_indices: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    config: SimilarityConfig,
) -> list[dict | None]:
    """Build LSH bands and a sparse vector for each document with enough shared shingle weight to reach the threshold."""
    total_weights = np.bincount(doc_indices, weights, num_docs)
    shared_weights = np.bincount(doc_indices, weights * is_shared, num_docs)
    entries = np.flatnonzero(
        (shared_weights >= (config.threshold - _ROUNDING_TOLERANCE) * total_weights)[
            doc_indices
        ]
    )
    entries = entries[np.argsort(doc_indices[entries], kind="stable")]
    sketches: list[dict | None] = [None] * num_docs
    for doc_entries in np.split(entries, find_run_starts(doc_indices[entries]))[1:]:
        doc_index = doc_indices[doc_entries[0]]
        shared_entries = doc_entries[is_shared[doc_entries]]
        signature = compute_minhash_signature(
            keys[doc_entries], weights[doc_entries], config.bands * config.band_rows
        )
        sketches[doc_index] = {
            "own_share": 1 - shared_weights[doc_index] / total_weights[doc_index],
            "total": total_weights[doc_index],
            "bands": hash_bands(signature, config.bands),
            # Comparisons are pairwise, so 32-bit keys are enough to distinguish shingles.
            "keys": keys[shared_entries].astype(np.uint32).tobytes(),
            "weights": weights[shared_entries].tobytes(),
        }
    return sketches


def _build_similarity_edges(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return verified edges (``node``, ``root``) that connect every pair of similar documents sharing a bucket."""
    candidates = checkpoint(
        _split_cells(
            _find_candidates(sketches, config.threshold), "home", config.tile_bytes
        )
    )
    tile = xxhash64("home", "part").alias("tile")
    tile_assignments = candidates.select(
        tile, explode(array("node", "home")).alias("node")
    ).distinct()
    edges = checkpoint(
        _compare_within_tiles(
            tile_assignments.withColumn("label", col("node")),
            sketches,
            config.threshold,
        )
    )

    node_columns = ["node", "label", "home", "bytes", "total", "reach"]
    labelled = candidates.join(edges, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    bucket_members = labelled.select(
        *node_columns, tile, explode("buckets").alias("bucket")
    )
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("tile") != F.max("tile")
    )
    unresolved_buckets = (
        bucket_members.groupBy("bucket")
        .agg(is_unresolved.alias("is_divided"))
        .where("is_divided")
    )
    unresolved_docs = (
        join_lookup(bucket_members, unresolved_buckets, ["bucket"])
        .groupBy(node_columns)
        .agg(collect_list("bucket").alias("buckets"))
    )
    unresolved_docs, metrics = checkpoint_with_metrics(
        unresolved_docs, texts=count("*")
    )
    if not metrics["texts"]:
        return edges
    return edges.union(
        _compare_within_tiles(
            _assign_remaining_tiles(unresolved_docs, config.tile_bytes),
            sketches,
            config.threshold,
        )
    )


def _find_candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, shared ``buckets``, ``home`` and sketch size in ``bytes`` for documents that share a bucket.

    ``total`` is the document's total weight. ``reach`` is an upper bound on the weight of a similar document,
    assuming it contains all of this document's non-unique shingles.
    """
    total_weight = col("sketch.total")
    unique_fraction = col("sketch.own_share")
    stats = {
        "bytes": octet_length("sketch.keys")
        + octet_length("sketch.weights")
        + _SKETCH_OVERHEAD,
        "total": total_weight,
        "reach": total_weight
        * (
            (1 - unique_fraction) * (1 + threshold) / threshold
            - 1
            + _ROUNDING_TOLERANCE
        ),
    }
    docs_with_stats = sketches.select(
        "node",
        unique_fraction,
        "sketch.bands",
        *(stats[name].alias(name) for name in stats),
    )
    bucket_members = docs_with_stats.withColumn("bucket", explode("bands"))
    representative = F.min(struct("own_share", "node")).alias("centre")
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(representative, count("*").alias("texts"))
        .where("texts > 1")
    )
    grouped_by_node = join_lookup(bucket_members, shared_buckets, ["bucket"]).groupBy(
        "node", *stats
    )
    return grouped_by_node.agg(
        collect_list("bucket").alias("buckets"), F.min("centre").node.alias("home")
    )


def _split_cells(docs: DataFrame, cell_column: str, tile_bytes: int) -> DataFrame:
    """Hash-partition each cell into ``parts`` partitions of about ``tile_bytes``, adding each row's ``part`` index."""
    partition_counts = docs.groupBy(cell_column).agg(
        ceil(F.sum("bytes") / tile_bytes).alias("parts")
    )
    return join_lookup(docs, partition_counts, [cell_column]).withColumn(
        "part", pmod("node", "parts")
    )


def _assign_remaining_tiles(unresolved_docs: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each document to one tile per partition of every cell with a possible match in one of its buckets.

    A cell groups documents by ``home`` and by whether they are already connected to it. A connected cell
    does not need to be compared with itself.
    """
    cell = struct("home", (col("label") == col("home")).alias("is_settled"))
    partitioned_docs = _split_cells(
        unresolved_docs.withColumn("cell", cell), "cell", tile_bytes
    )
    bucket_members = partitioned_docs.withColumn("bucket", explode("buckets"))
    cell_bounds = bucket_members.groupBy(
        "bucket", col("cell").alias("other"), col("parts").alias("other_parts")
    ).agg(F.min("total").alias("lightest"), F.max("reach").alias("furthest"))
    may_match = expr(
        "(cell != other OR NOT cell.is_settled) AND lightest <= reach AND total <= furthest"
    )
    pairs = join_lookup(bucket_members, cell_bounds, ["bucket"]).where(may_match)
    pairs = pairs.select(
        "node", "label", "cell", "part", "other", "other_parts"
    ).distinct()
    pairs = pairs.withColumn(
        "other_part", explode(sequence(lit(0), col("other_parts") - 1))
    )
    partition_keys = xxhash64("cell", "part"), xxhash64("other", "other_part")
    return pairs.select(
        xxhash64(least(*partition_keys), greatest(*partition_keys)).alias("tile"),
        "node",
        "label",
    )


def _compare_within_tiles(
    tile_assignments: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Connect similar documents that share a band in each ``tile``, skipping pairs already connected by ``label``."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("own_share", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        )
        vectors = SparseVectors(
            [np.frombuffer(buffer, np.uint32) for buffer in tile["keys"].to_numpy()],
            [
                np.frombuffer(buffer, np.float32)
                for buffer in tile["weights"].to_numpy()
            ],
            tile["total"].to_numpy(),
        )
        _, first_indices, label_indices = np.unique(
            tile["label"].to_numpy(), return_index=True, return_inverse=True
        )
        roots = first_indices[label_indices]
        # Start with the most representative document so its matches need not be compared with each other.
        for i in range(len(nodes) - 1):
            candidates = np.flatnonzero(roots[i:] != roots[i]) + i
            matches = vectors.similar(
                i, candidates[(bands[candidates] == bands[i]).any(axis=1)], threshold
            )
            if len(matches):
                merged_roots = np.append(roots[matches], roots[i])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        reassigned = first_indices[roots[first_indices] != first_indices]
        return pa.table({"node": nodes[reassigned], "root": nodes[roots[reassigned]]})

    tiled_sketches = join_lookup(tile_assignments, sketches, ["node"]).select(
        "tile", "node", "label", "sketch.*"
    )
    return tiled_sketches.groupBy("tile").applyInArrow(
        find_edges, "node bigint, root bigint"
    )
