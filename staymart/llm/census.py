"""Determine which word n-grams in a corpus occur in more than one document.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several times its size.
Instead, documents are partitioned into *blocks* of a few megabytes. Each block emits a *report* of its distinct
fingerprints, packed into one row per *bucket* of the fingerprint range. Each bucket aggregates the reports and
responds with only the fingerprints found in multiple documents. Per-occurrence ids and positions are not
shuffled: each block recomputes them from its own texts.

Blocks and buckets scale in number rather than size. To keep packed rows from shrinking to a single fingerprint,
the fan-out is bounded and reports are tree-aggregated over as many *hops* as needed: a relay merges the reports
of a group of blocks for a wide key range and forwards the result as if it were one block. Even a fingerprint
that occurs in every document therefore reaches its bucket only once per sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode_outer,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from staymart.llm.words import find_run_starts
from staymart.llm.workers import ship_library
from staymart.operators.joins import broadcast_if_small
from staymart.storage.scratch import checkpoint_with_metrics

_ROW_OVERHEAD = 64
_BUNDLES_PER_BLOCK = 4
_PACKET_SCHEMA = "block bigint, bucket bigint, size bigint, keys binary, counts binary, first_ids binary"


@dataclass(frozen=True)
class BlockLayout:
    """The target text size of a block and the maximum number of rows in its report."""

    block_bytes: int = 4 << 20
    fan_out: int = 1 << 16


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into blocks. All passes of a query reuse one shuffle of the texts."""

    rows: DataFrame
    count: int
    documents: int
    layout: BlockLayout

    @classmethod
    def of(cls, docs: DataFrame, layout: BlockLayout) -> DocumentBlocks:
        """Partition ``docs`` by a hash of ``doc_id`` and ``text``. Computes the total text size first.

        Rows with enough duplicates to skew a block are spread across multiple blocks.
        """
        spark = docs.sparkSession
        ship_library(spark)
        bundle_bytes = layout.block_bytes / _BUNDLES_PER_BLOCK
        is_hot = (col("rows") > 1) & (col("bytes") > bundle_bytes)
        hash_stats = docs.groupBy(_row_hash().alias("lot")).agg(
            F.count("*").alias("rows"), F.sum(_row_bytes()).alias("bytes")
        )
        hash_stats, metrics = checkpoint_with_metrics(
            hash_stats,
            documents=F.sum("rows"),
            bytes=F.sum("bytes"),
            hot=count_if(is_hot),
        )
        num_blocks = max(
            math.ceil((metrics["bytes"] or 0) / layout.block_bytes),
            spark.sparkContext.defaultParallelism,
        )
        if metrics["hot"]:
            hot_keys = broadcast_if_small(
                hash_stats.filter(is_hot).select("lot"), metrics["hot"]
            )
            partitioned = _partition_skewed_docs(
                docs, hot_keys, bundle_bytes, num_blocks
            )
        else:
            partitioned = docs.withColumn(
                "block", pmod(_row_hash(), lit(num_blocks))
            ).repartition("block")
        return cls(partitioned, num_blocks, metrics["documents"] or 0, layout)

    def census(
        self, key_bytes: int, most_count: int = 2, with_first_ids: bool = False
    ) -> FingerprintExchange:
        """Create a fingerprint exchange with at least as many buckets as there are blocks."""
        bucket_bits = max(1, (self.count - 1).bit_length())
        hops = math.ceil(bucket_bits / math.log2(self.layout.fan_out))
        return FingerprintExchange(
            hops, math.ceil(bucket_bits / hops), key_bytes, most_count, with_first_ids
        )

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table | None], pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and, if provided, that block's ``responses``."""
        by_block = self.rows.groupBy("block")
        if responses is None:
            return by_block.applyInArrow(lambda docs: func(docs, None), schema)
        return by_block.cogroup(responses.groupBy("block")).applyInArrow(
            lambda docs, response: func(docs, response), schema
        )


def _row_hash() -> Column:
    return xxhash64("doc_id", "text")


def _row_bytes() -> Column:
    return coalesce(octet_length("text").cast("bigint"), lit(0)) + _ROW_OVERHEAD


def _partition_skewed_docs(
    docs: DataFrame, hot_keys: DataFrame, bundle_bytes: float, num_blocks: int
) -> DataFrame:
    """Partition ``docs`` by ``block``, salting rows that match ``hot_keys`` across consecutive blocks.

    Identical rows have no distinguishing value that is stable across task retries. They are therefore counted
    map-side, shuffled as one row per bundle of duplicates, and exploded again in their target blocks.
    """
    hashed_docs = docs.withColumn("lot", _row_hash())
    unskewed = hashed_docs.join(hot_keys, "lot", "left_anti").withColumns(
        {"bundle": lit(0), "copies": lit(1)}
    )
    max_copies = ceil(bundle_bytes / _row_bytes())
    bundles = (
        hashed_docs.join(hot_keys, "lot", "left_semi")
        .groupBy(hashed_docs.columns)
        .count()
        .withColumn(
            "bundle",
            explode_outer(sequence(lit(0), ceil(col("count") / max_copies) - 1)),
        )
        .withColumn(
            "copies", least(max_copies, col("count") - col("bundle") * max_copies)
        )
    )
    block = (pmod("lot", lit(num_blocks)) + col("bundle")) % num_blocks
    assigned = unskewed.unionByName(bundles.drop("count")).select(
        *docs.columns, block.alias("block"), "copies"
    )
    copy_index = explode_outer(sequence(lit(1), "copies"))
    return (
        assigned.repartition("block")
        .withColumn("copy", copy_index)
        .drop("copies", "copy")
    )


class KeyCounts(NamedTuple):
    """Keys with their document counts and, optionally, the minimum document id for each."""

    keys: np.ndarray
    counts: np.ndarray
    first_ids: np.ndarray | None

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each of ``keys`` in ``self.keys``, or -1 if absent."""
        return pc.index_in(keys, pa.array(self.keys)).fill_null(-1).to_numpy()

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each of ``keys``, defaulting to 1 if absent."""
        return np.append(self.counts, 1)[self.places_of(keys)]

    def take(self, indices: np.ndarray) -> KeyCounts:
        return KeyCounts(
            *(None if column is None else column[indices] for column in self)
        )

    def summed(self) -> KeyCounts:
        """Aggregate to one entry per key. The entries must already be sorted by key."""
        starts = find_run_starts(self.keys)
        first_ids = (
            None
            if self.first_ids is None
            else np.minimum.reduceat(self.first_ids, starts)
        )
        return KeyCounts(
            self.keys[starts], np.add.reduceat(self.counts, starts), first_ids
        )


@dataclass(frozen=True)
class FingerprintExchange:
    """A fingerprint shuffle in ``hops`` hops, each resolving another ``hop_bits`` bits of the bucket id.

    A *key* is a fingerprint prefix: the bucket bits followed by ``key_bytes`` more bytes.
    A bucket holds under a million keys at any corpus size, so the collision rate is
    about 1e-4 with four bytes and 1e-6 with five. Eight bytes keep the full fingerprint.

    Document counts are capped at ``most_count``. ``with_first_ids`` also tracks the minimum document id per key,
    and omits a key from a block's responses if the block contains it only in that first document.
    """

    hops: int
    hop_bits: int
    key_bytes: int
    most_count: int
    with_first_ids: bool

    def take(
        self,
        blocks: DocumentBlocks,
        report_func: Callable[[pa.Table, pa.Table | None], pa.Table],
        prior_responses: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``report_func`` on each block and its ``prior_responses``, exchange the reports and return the responses."""
        return self._answers(
            blocks.apply(report_func, _PACKET_SCHEMA, prior_responses), hop=1
        )

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> np.uint64(64 - self._key_bits)

    def report(
        self,
        docs: pa.Table,
        keys: np.ndarray,
        doc_indices: np.ndarray,
        doc_ids: np.ndarray | None = None,
    ) -> pa.Table:
        """Build a block's packed report of document counts per key. ``doc_indices`` gives each key's document."""
        keys, doc_indices, _ = count_occurrences(keys, doc_indices)
        key_counts = KeyCounts(
            keys,
            np.ones(len(keys), np.int64),
            doc_ids[doc_indices] if self.with_first_ids else None,
        ).summed()
        return self._pack(
            np.full(len(key_counts.keys), docs["block"][0].as_py()), key_counts, hop=1
        )

    def shared(self, responses: pa.Table) -> KeyCounts:
        """Decode a block's ``responses`` into counts for its keys that occur in two or more corpus documents."""
        return self._unpack(responses, hop=1)[1]

    @property
    def _key_bits(self) -> int:
        return min(self.hops * self.hop_bits + 8 * self.key_bytes, 64)

    def _answers(self, reports: DataFrame, hop: int) -> DataFrame:
        grouped = reports.withColumn(
            "team", shiftright("block", self.hop_bits)
        ).groupBy("team", "bucket")
        if hop == self.hops:
            return grouped.applyInArrow(
                lambda packets: self._answer(packets, None, hop), _PACKET_SCHEMA
            )
        responses = self._answers(
            grouped.applyInArrow(
                lambda packets: self._relay(packets, hop), _PACKET_SCHEMA
            ),
            hop + 1,
        )
        by_relay = responses.withColumn(
            "relay", shiftright("bucket", self.hop_bits)
        ).groupBy("block", "relay")
        return grouped.cogroup(by_relay).applyInArrow(
            lambda packets, response: self._answer(packets, response, hop),
            _PACKET_SCHEMA,
        )

    def _relay(self, packets: pa.Table, hop: int) -> pa.Table:
        _, partials = self._unpack(packets, hop)
        totals = partials.take(np.argsort(partials.keys)).summed()
        return self._pack(
            np.full(len(totals.keys), packets["team"][0].as_py()), totals, hop + 1
        )

    def _answer(
        self, packets: pa.Table, responses: pa.Table | None, hop: int
    ) -> pa.Table:
        """Return totals for each sender's shared keys. The last hop computes them; relays read them from ``responses``."""
        senders, partials = self._unpack(packets, hop)
        if responses is None:
            totals = partials.take(np.argsort(partials.keys)).summed()
            totals = totals.take(totals.counts > 1)
        else:
            _, totals = self._unpack(responses, hop + 1)
        indices = totals.places_of(partials.keys)
        matched = np.flatnonzero(indices >= 0)
        if self.with_first_ids:
            matched = matched[
                (partials.counts[matched] > 1)
                | (partials.first_ids[matched] > totals.first_ids[indices[matched]])
            ]
        return self._pack(senders[matched], totals.take(indices[matched]), hop)

    def _pack(self, block_ids: np.ndarray, key_counts: KeyCounts, hop: int) -> pa.Table:
        suffix_bits = self._key_bits - hop * self.hop_bits
        buckets = (key_counts.keys >> np.uint64(suffix_bits)).astype(np.int64)
        starts = find_run_starts(block_ids, buckets)
        codec = _BytePlaneCodec(np.diff(starts, append=len(block_ids)))
        null_ids = pa.nulls(len(starts), pa.binary())
        return pa.table(
            {
                "block": block_ids[starts],
                "bucket": buckets[starts],
                "size": codec.sizes,
                "keys": codec.pack(key_counts.keys, suffix_bits),
                "counts": codec.pack(
                    np.minimum(key_counts.counts, self.most_count),
                    self.most_count.bit_length(),
                ),
                "first_ids": (
                    codec.pack(key_counts.first_ids, 64)
                    if self.with_first_ids
                    else null_ids
                ),
            }
        )

    def _unpack(self, packets: pa.Table, hop: int) -> tuple[np.ndarray, KeyCounts]:
        suffix_bits = self._key_bits - hop * self.hop_bits
        codec = _BytePlaneCodec(packets["size"].to_numpy())
        buckets = np.repeat(packets["bucket"].to_numpy().astype(np.uint64), codec.sizes)
        keys = codec.unpack(packets["keys"], suffix_bits).view(
            np.uint64
        ) | buckets << np.uint64(suffix_bits)
        counts = codec.unpack(packets["counts"], self.most_count.bit_length())
        first_ids = (
            codec.unpack(packets["first_ids"], 64) if self.with_first_ids else None
        )
        return np.repeat(packets["block"].to_numpy(), codec.sizes), KeyCounts(
            keys, counts, first_ids
        )


class _BytePlaneCodec:
    """Encodes each run of 64-bit integers as one binary value, grouped by byte position, least significant first.

    The high bytes of sorted keys, counts and ids vary little, so storing them together improves shuffle compression.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self._bounds = np.append(0, np.cumsum(sizes))
        self._run_starts = np.repeat(self._bounds[:-1], sizes)
        self._run_sizes = np.repeat(sizes, sizes)

    def pack(self, values: np.ndarray, bits: int) -> pa.Array:
        width = math.ceil(bits / 8)
        packed = np.empty(len(values) * width, np.uint8)
        for byte, indices in enumerate(self._places(width)):
            packed[indices] = values.view(np.uint8)[byte::8]
        buffers = [
            None,
            pa.py_buffer((self._bounds * width).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.sizes), buffers)

    def unpack(self, column: pa.ChunkedArray, bits: int) -> np.ndarray:
        packed = np.frombuffer(b"".join(column.to_numpy()), np.uint8)
        values = np.zeros(self._bounds[-1], np.int64)
        for byte, indices in enumerate(self._places(math.ceil(bits / 8))):
            values.view(np.uint8)[byte::8] = packed[indices]
        return values

    def _places(self, width: int) -> Iterator[np.ndarray]:
        indices = np.arange(self._bounds[-1]) + self._run_starts * (width - 1)
        for _ in range(width):
            yield indices
            indices += self._run_sizes


def count_occurrences(
    keys: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (key, document index) pairs and their counts, sorted by key. ``doc_indices`` must be non-decreasing."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_indices = doc_indices[order]
    starts = find_run_starts(keys, doc_indices)
    return keys[starts], doc_indices[starts], np.diff(starts, append=len(keys))
