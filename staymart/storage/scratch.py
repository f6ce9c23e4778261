"""Checkpoint and stage intermediate data in shared storage so that it survives executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` on ``rows`` and compute ``aggregates`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return checkpoint(observed_df), observation.get


@contextmanager
def staged(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Yield a staged copy of ``rows`` that supports partition pruning on ``partition_by``. It is deleted on exit."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    rows.write.parquet(staging_dir, partitionBy=partition_by)
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="staymart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
