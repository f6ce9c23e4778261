"""Utilities for Python functions that run on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from staymart.storage.files import Folder
from staymart.storage.scratch import new_scratch_path

BATCH_BYTES = 1 << 20
"""Approximate batch size for text processing, which bounds worker memory."""

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without installing it. Runs once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{folder.location.rpartition('/')[2]}.zip"
    folder.create(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def balanced_slices(
    sizes: np.ndarray, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split rows of the given sizes into consecutive slices, each exceeding ``batch_bytes`` by at most one row."""
    batch_ids = (np.cumsum(sizes) - sizes) // batch_bytes
    bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, bounds, bounds[1:])


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], payload_column: str
) -> Iterator[dict]:
    """Yield the rows of ``batches`` as dicts, converting them in slices based on the size of ``payload_column``."""
    for batch in batches:
        for row_slice in balanced_slices(byte_lengths(batch[payload_column])):
            yield from batch[row_slice].to_pylist()


def rows_to_batches(
    rows: Iterable[Mapping], schema: pa.Schema, payload_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about ``BATCH_BYTES``. The inverse of :func:`batches_to_rows`."""
    row_overhead = 256
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_column]) + row_overhead
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
