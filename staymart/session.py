"""Spark session configuration and helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

T = TypeVar("T")

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even when the next operator could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows sharing a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would prevent skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A load runs many short queries. Disabling per-session class loaders and enlarging the cache avoids
    # recompiling generated code; disabling call-site capture speeds up plan construction.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("staymart").config(
        map={**STARTUP_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the settings that the jobs' query plans rely on, without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first error, if any, is raised, so no writes are still
    in progress when the caller handles it.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame typed by ``columns``, using plan literals to avoid starting a Python worker."""
    row_structs = [struct(*map(lit, row)) for row in rows]
    if not row_structs:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).filter("false")
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    return spark.range(0, 1, 1, 1).select(
        inline(array(*row_structs).cast(f"array<struct<{fields}>>"))
    )
