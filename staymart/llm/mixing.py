"""Mix sources according to target weights and partition the result into shuffled shards, using only Spark built-ins.

1. Concatenate each source's documents in random order, once per epoch, until its target is reached.
2. Split that stream into blocks of equal word count, which gives each source an exact block quota.
3. Allocate all quotas across the shards with a tree of hypergeometric splits.
4. Assign each shard its own range of every source's permuted blocks, then shuffle within the shard.

All randomness is derived from hashes of the data and a seed, so reruns and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from staymart.llm.corpus import (
    MAX_DOC_ID,
    WORD_PATTERN,
    document_key,
    to_keyed_docs,
    coalesce_empty,
)
from staymart.llm.hypergeometric import split_among_shards
from staymart.operators.joins import broadcast_if_small, join_lookup
from staymart.storage.scratch import checkpoint, checkpoint_with_metrics

WeightFunction = Callable[[Column, Column], Column]
"""Maps a source's name and zero-based index (in code point order, nulls last) to its weight."""

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_STRIDE = 2**61 - 1


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name, using ``default`` for unlisted and null sources."""
    names = list(weights)
    values = [float(weight) for weight in weights.values()]
    return lambda source, _: coalesce(
        map_from_arrays(lit(names), lit(values))[source], lit(default)
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles through ``weights`` in source order."""
    return lambda _, source_no: lit([float(weight) for weight in weights])[
        source_no % len(weights)
    ]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a weighted mix of ``scale`` times the corpus word count, capped at ``max_epochs`` per source.

    Any source's shortfall is redistributed to the others by weight. Increase ``shard_blocks`` for larger corpora.
    """

    weigh: WeightFunction
    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 4096
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The assignment of documents to shards. Planning shuffles only ids and sizes, not document text."""

    documents: DataFrame
    """One row per input row: ``key``, ``twin`` (index among duplicate rows), ``size`` and source-level statistics."""
    placements: DataFrame
    """One row per sampled copy of a document: ``key``, ``twin``, ``shard`` and ``lot`` (random in-shard sort key)."""

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and first placement per input row."""
        first_placement = F.min(struct("shard", "position")).alias("first")
        doc_usage = (
            _shuffle_within_shards(self.placements)
            .groupBy("key", "twin")
            .agg(count("*").alias("uses"), first_placement)
        )
        return self.documents.join(doc_usage, ["key", "twin"], "left").select(
            nullif(col("key.id"), lit(MAX_DOC_ID)).alias("doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * coalesce("uses", lit(0))).alias("taken"),
            col("first.shard").alias("first_shard"),
            col("first.position").alias("first_position"),
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return the mix with its training order: ``shard``, ``position`` and ``doc`` (a struct of all columns)."""
        unique_docs = to_keyed_docs(docs, "source").dropDuplicates(["key"])
        return _shuffle_within_shards(unique_docs.join(self.placements, "key")).select(
            "shard", "position", "doc"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Build a mix plan for ``docs`` (``doc_id``, ``text``, ``source``). Document size is measured in words.

    Documents are never split, regardless of length, so a source misses its target by at most half a document. Within
    a source, the sample counts of any two documents differ by at most one.

    A null source is treated as a separate source. Null and empty texts have size 0 and are never sampled. Null and
    duplicate ids are allowed. Duplicate rows are separate documents, interchangeable if only other columns differ.
    Empty input produces an empty mix. The list of sources must fit in a single task, but their documents need not.
    """
    word_count = regexp_count(coalesce_empty("text"), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        struct("source").alias("source"),
        word_count.alias("size"),
    )
    duplicate_index = explode(sequence(lit(1), "count")).alias("twin")
    doc_sizes = checkpoint(
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .select(*doc_sizes.columns, duplicate_index)
    )

    sources, metrics = checkpoint_with_metrics(
        _compute_source_targets(doc_sizes, config),
        count=count("*"),
        blocks=F.sum("quota"),
    )
    num_shards = max(1, -(-(metrics["blocks"] or 0) // config.shard_blocks))
    allocations = split_among_shards(sources, metrics["count"], num_shards, config.seed)
    sources = broadcast_if_small(sources, metrics["count"])
    documents = doc_sizes.join(sources, "source")
    # Force sort-merge joins: the split tree expands from one row, so Spark would underestimate and broadcast it.
    shard_assignments = _assign_blocks_to_draws(
        allocations.hint("merge").join(sources, "source_no"), config.seed
    ).hint("merge")
    sort_key = xxhash64("order", "shard").alias("lot")
    placements = _build_source_streams(documents, config).join(
        shard_assignments, ["source_no", "block"]
    )
    return MixPlan(documents, placements.select("key", "twin", "shard", sort_key))


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute ``source_no``, ``source_rows``, ``source_size``, ``target`` (words) and ``quota`` (blocks) per source."""
    name_window = Window.orderBy(col("source.source").asc_nulls_last())
    sources = (
        doc_sizes.groupBy("source")
        .agg(count("*").alias("source_rows"), F.sum("size").alias("source_size"))
        .withColumn("source_no", row_number().over(name_window) - 1)
        .withColumn("weight", config.weigh(col("source.source"), col("source_no")))
        .withColumn("supply", col("source_size") * float(config.max_epochs))
    )
    # Water-filling: sources are exhausted in order of supply per unit weight. For each source, assume all earlier
    # ones are exhausted and divide the remaining budget by the remaining weight. The maximum is the actual level.
    exhaustion_window = Window.orderBy(
        try_divide("supply", "weight").asc_nulls_last(), "source_no"
    )
    global_window = Window.partitionBy()
    exhausted_supply = F.sum("supply").over(exhaustion_window) - col("supply")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(exhaustion_window)
        + col("weight")
    )
    level = try_divide(
        config.scale * F.sum("source_size").over(global_window) - exhausted_supply,
        remaining_weight,
    )
    uncapped_target = col("weight") * coalesce(
        F.max("level").over(global_window), lit(0)
    )
    return (
        sources.withColumn("level", when(col("weight") > 0, level))
        .withColumn("target", least("supply", uncapped_target))
        .withColumn("quota", ceil(col("target") / config.block_words))
        .withColumn("quota_so_far", F.sum("quota").over(Window.orderBy("source_no")))
    )


def _build_source_streams(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Sample documents up to each source's target and compute the ``block`` in which each sample starts.

    To avoid sorting a whole source in one task, its n documents are hashed into about sqrt(n) buckets (``stripe``).
    Offsets within a bucket are then shifted by the total word count of the preceding buckets.
    """
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")))
    samples = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode_outer(epochs))
        .withColumn("order", xxhash64(lit(config.seed), "key", "twin", "epoch"))
        .withColumn("stripe", pmod("order", ceil(sqrt("source_rows"))))
    )
    bucket_keys = ["source_no", "epoch", "stripe"]
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("epoch", "stripe")
    ) - col("words")
    bucket_offsets = (
        samples.groupBy(bucket_keys)
        .agg(F.sum("size").alias("words"))
        .select(*bucket_keys, preceding_words.alias("shift"))
    )
    local_offset = F.sum("size").over(
        Window.partitionBy(bucket_keys).orderBy("order", "key", "twin")
    ) - col("size")
    streams = join_lookup(samples, bucket_offsets, bucket_keys).withColumn(
        "offset", col("shift") + local_offset
    )
    return streams.filter("offset + size / 2 <= target").withColumn(
        "block", expr(f"offset div {config.block_words}")
    )


def _assign_blocks_to_draws(allocations: DataFrame, seed: int) -> DataFrame:
    """Map each draw that a ``shard`` makes from a source to a distinct ``block`` of that source."""
    draws = allocations.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    block = pmod(
        col("draw").cast("decimal(18,0)") * _STRIDE + xxhash64(lit(seed), "source_no"),
        "quota",
    )
    return draws.select("shard", "source_no", block.cast("bigint").alias("block"))


def _shuffle_within_shards(placements: DataFrame) -> DataFrame:
    return placements.withColumn(
        "position", row_number().over(Window.partitionBy("shard").orderBy("lot")) - 1
    )
