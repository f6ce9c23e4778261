"""Surrogate key generation and natural key validation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)


class DuplicateKeyError(ValueError):
    """Raised when a table has duplicate values in a key that must be unique."""

    def __init__(
        self, table_name: str, key: str, repeated: int, example: object
    ) -> None:
        super().__init__(
            f"{table_name} repeats {repeated} value(s) of {key}, such as {example}"
        )


def with_dense_keys(
    df: DataFrame,
    output_col: str,
    natural_key: str,
    *,
    most_rows: int,
    first_key: int = 1,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add unique, consecutive surrogate keys as ``output_col``, starting at ``first_key``.

    Rows are hashed by ``natural_key`` into buckets and numbered within each, then offset by the total size
    of the preceding buckets. The keys depend only on the values, so they are deterministic across task
    retries. Rows that share a natural key are numbered in ``then_by`` order.

    ``most_rows``, an upper bound on the row count, only sets the number of buckets: each bucket and the
    broadcast offsets table hold about its square root, which is a million entries for a trillion rows.
    """
    bucketed = df.withColumn(
        "_bucket", pmod(xxhash64(natural_key), lit(math.isqrt(most_rows) + 1))
    )
    rows_before = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select("_bucket", rows_before.alias("_offset"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(natural_key, *then_by)
    )
    return (
        bucketed.withColumn("_place", row_number)
        .join(broadcast(offsets), "_bucket")
        .select(
            (col("_offset") + col("_place") + (first_key - 1)).alias(output_col),
            *df.columns,
        )
    )


def count_unique(df: DataFrame, key: str, table_name: str) -> int:
    """Return the row count of ``df``, raising :class:`DuplicateKeyError` if ``key`` is not unique."""
    is_duplicate = col("count") > 1
    aggs = (count("*"), count_if(is_duplicate), F.min(when(is_duplicate, col(key))))
    key_count, duplicate_count, example = df.groupBy(key).count().agg(*aggs).first()
    if duplicate_count:
        raise DuplicateKeyError(table_name, key, duplicate_count, example)
    return key_count
