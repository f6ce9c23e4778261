"""Co-occurrence counts for items that share an owner."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from staymart.storage.scratch import checkpoint_with_metrics

ITEMS_PER_BLOCK = 64


def count_item_pairs(
    df: DataFrame, owner: str, item: str, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return ``owners_a``, ``owners_b``, ``owners_both`` and ``lift`` per co-occurring pair ``item_a < item_b``.

    To avoid enumerating pairs per owner, each owner's items are collected into a set, owners with the same
    set are counted together, and only the distinct sets are exploded. To keep every set small, items are
    counted first and hashed into blocks of about ``items_per_block``; an owner has one set per block.
    """
    deduped, metrics = checkpoint_with_metrics(
        df.select(owner, item).distinct(), items=approx_count_distinct(item)
    )
    num_blocks = max(1, math.ceil(metrics["items"] / items_per_block))
    sets = deduped.groupBy(owner, pmod(xxhash64(item), lit(num_blocks))).agg(
        sort_array(collect_list(item))
    )
    set_pairs = sets.toDF(owner, "shelf_a", "set_a").join(
        sets.toDF(owner, "shelf_b", "set_b"), owner
    )
    pair_counts = (
        set_pairs.filter("shelf_a <= shelf_b")
        .groupBy("set_a", "set_b", expr("shelf_a < shelf_b AS are_apart"))
        .count()
        .withColumn("one", explode("set_a"))
        .withColumn("other", explode("set_b"))
        .filter("are_apart OR one < other")
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("count").alias("owners_both"))
    )
    owner_counts = deduped.groupBy(item).count()
    num_owners = deduped.select(count_distinct(owner).cast("double")).scalar()
    return (
        pair_counts.join(owner_counts.toDF("item_a", "owners_a"), "item_a")
        .join(owner_counts.toDF("item_b", "owners_b"), "item_b")
        .withColumn(
            "lift",
            col("owners_both")
            * num_owners
            / (col("owners_a").cast("double") * col("owners_b")),
        )
    )
